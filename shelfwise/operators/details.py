"""Details-table operators: conform, reject split, order, typed view, top-1 per product, list.

A details row is the 19 text columns of :data:`shelfwise.schemas.DETAILS_COLUMNS`; ``seq``
(arrival of the source response) and ``variant_pos`` travel beside them as order keys because
DataFrames have no row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import try_cast
from shelfwise.operators.numbering import number_rows
from shelfwise.schemas import DETAILS_COLUMNS, LIST_COLUMNS, ORDER_COLUMNS, STAGED_COLUMNS


def conform_details(fields: DataFrame, run_date: str | Column) -> DataFrame:
    """The fixed 19 text columns (plus order keys) from resolved fields.

    ``fields`` carries the shop constants ``retailer_locale`` and ``retailer_locale_name``;
    ``scrape_date`` is the run date, ``yyyy-MM-dd`` text or a column of it; every missing value is ``N/A``.
    """
    cols = []
    for c in DETAILS_COLUMNS:
        if c == "scrape_date":
            cols.append(F.lit(run_date).alias(c))
        elif c in fields.columns:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit("N/A")).alias(c))
        else:
            cols.append(F.lit("N/A").alias(c))
    return fields.select(F.col("seq").cast("bigint"), F.col("variant_pos").cast("int"), *cols)


def split_rejects(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): rows with a ``reject_reason`` leave as one reject per ``seq``."""
    good = fields.filter(F.col("reject_reason").isNull())
    bad = (
        fields.filter(F.col("reject_reason").isNotNull())
        .select("seq", "profile", "url", F.col("reject_reason").alias("reason"))
        .dropDuplicates(["seq"])
    )
    return good, bad


def sort_details(details: DataFrame) -> DataFrame:
    """Ascending by ``product_name`` (code point order), then ``seq``, then ``variant_pos``."""
    return details.orderBy("product_name", "seq", "variant_pos")


def details_with_position(details: DataFrame) -> DataFrame:
    """Sorted details with ``position`` = 1 + rows strictly before (ties share a position)."""
    numbered = number_rows(details, "product_name", "seq", "variant_pos", shared=True)
    return numbered.withColumn("position", F.col("position") + 1)


def first_per_product(details: DataFrame, extra_order: list[str] | None = None) -> DataFrame:
    """One row per (retailer_locale_name, scrape_date, product_url): the smallest name.

    Ties break by ``seq`` then ``variant_pos`` (or ``extra_order``). The rank filter plans as
    a window group limit, which also trims each key map-side, so a product that holds a large
    share of all rows does not pile into one task.
    """
    order = ["product_name"] + (extra_order if extra_order is not None else ORDER_COLUMNS)
    w = Window.partitionBy("retailer_locale_name", "scrape_date", "product_url").orderBy(*order)
    return details.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def product_list(details: DataFrame, extra_order: list[str] | None = None) -> DataFrame:
    """The six-column product list: first row per product URL, ``scrape_date`` as a date."""
    top = first_per_product(details, extra_order)
    return top.select(
        *[c for c in LIST_COLUMNS if c != "scrape_date"],
        F.to_date("scrape_date", "yyyy-MM-dd").alias("scrape_date"),
    )


def _decimal_text(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), try_cast(c, "decimal(12,2)"))


def _flag(c: str) -> Column:
    return F.when(F.col(c) == "Y", F.lit(True)).when(F.col(c) == "N", F.lit(False))


def typed_details(details: DataFrame) -> DataFrame:
    """Typed view: decimal prices, boolean flags, numeric reviews and rating, real dates."""
    rating = F.col("star_rating")
    rating_num = F.when(
        rating.rlike(r"^[+-]?\d+([.,]\d+)?\z"), try_cast(F.replace(rating, F.lit(","), F.lit(".")), "double")
    )
    reviews = F.when(F.col("num_reviews").rlike(r"^[+-]?\d+\z"), try_cast("num_reviews", "bigint"))
    date = F.when(F.col("scrape_date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date("scrape_date", "yyyy-MM-dd"))
    out = [c for c in details.columns]
    replace = {
        "price": _decimal_text(F.col("price")).alias("price"),
        "sale": _flag("sale").alias("on_sale"),
        "sale_price": _decimal_text(F.col("sale_price")).alias("sale_price"),
        "sold_out": _flag("sold_out").alias("sold_out"),
        "num_reviews": reviews.alias("num_reviews"),
        "star_rating": rating_num.alias("star_rating"),
        "scrape_date": date.alias("scrape_date"),
    }
    return details.select(*[replace.get(c, F.col(c)) for c in out])


def current_price(details: DataFrame) -> Column:
    """Sale price when on sale, else price, as a plain decimal number (other text -> null)."""
    txt = F.when(F.col("sale") == "Y", F.col("sale_price")).otherwise(F.col("price"))
    return _decimal_text(txt)


def union_details(*tables: DataFrame) -> DataFrame:
    """All given details tables as one bag of rows, matched by column name."""
    out = None
    for t in tables:
        t = t.select(*DETAILS_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


def staged_order(df: DataFrame) -> DataFrame:
    return df.select(*STAGED_COLUMNS)
