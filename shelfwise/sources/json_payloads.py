"""JSON bodies (uk products, uk and de listings) read into typed columns.

Invalid bodies are kept with ``is_valid = false`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import strip
from shelfwise.sources.responses import utf8_text

UK_LISTING_SCHEMA = T.StructType(
    [
        T.StructField(
            "products",
            T.ArrayType(T.StructType([T.StructField("code", T.StringType()), T.StructField("url", T.StringType())])),
        ),
        T.StructField(
            "pagination",
            T.StructType([T.StructField("currentPage", T.IntegerType()), T.StructField("totalPages", T.IntegerType())]),
        ),
    ]
)
DE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField(
            "listing",
            T.StructType(
                [
                    T.StructField("products", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
                    T.StructField("currentPage", T.IntegerType()),
                    T.StructField("numberOfPages", T.IntegerType()),
                ]
            ),
        )
    ]
)


def json_object(text: Column) -> Column:
    """The top level of a text that is exactly one JSON object, as a map; null otherwise.

    Leading and trailing white space is allowed. Spark's JSON readers stop after the first
    value and accept single quotes, so the text is parsed as the only element of an array:
    any content after the object breaks the array.
    """
    t = strip(text)
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        T.ArrayType(T.MapType(T.StringType(), T.StringType())),
        {"allowSingleQuotes": "false"},
    )
    ok = F.coalesce(t.startswith("{") & t.endswith("}") & (F.size(wrapped) == 1), F.lit(False))
    return F.when(ok, F.try_element_at(wrapped, F.lit(1)))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (leading and trailing space allowed)."""
    return json_object(text).isNotNull()


def parse_json_payloads(responses: DataFrame) -> DataFrame:
    """uk product and listing bodies and de listing bodies, as typed fields.

    ``doc_url`` for uk products; ``item_count``, ``current_page`` and ``total_pages`` for
    listings. Rows whose text is not a JSON object have ``is_valid = false`` and nulls.
    """
    scope = (F.col("status") == 200) & (
        ((F.col("profile") == "uk") & F.col("kind").isin("product", "listing"))
        | ((F.col("profile") == "de") & (F.col("kind") == "listing"))
    )
    base = responses.filter(scope).select("seq", "profile", "kind", utf8_text(F.col("body")).alias("text"))
    valid = is_json_object(F.col("text"))
    uk = F.from_json("text", UK_LISTING_SCHEMA)
    de = F.from_json("text", DE_LISTING_SCHEMA)
    uk_product = (F.col("profile") == "uk") & (F.col("kind") == "product")
    uk_listing = (F.col("profile") == "uk") & (F.col("kind") == "listing")
    de_listing = F.col("profile") == "de"
    doc_url = F.when(uk_product, F.from_json("text", "url string")["url"])
    count = F.when(uk_listing, F.size(uk["products"])).when(de_listing, F.size(de["listing"]["products"]))
    count = F.when(count >= 0, count)
    current = F.when(uk_listing, uk["pagination"]["currentPage"]).when(de_listing, de["listing"]["currentPage"])
    total = F.when(uk_listing, uk["pagination"]["totalPages"]).when(de_listing, de["listing"]["numberOfPages"])
    return base.select(
        "seq",
        valid.alias("is_valid"),
        F.when(valid, doc_url).alias("doc_url"),
        F.when(valid, count).cast("int").alias("item_count"),
        F.when(valid, current).alias("current_page"),
        F.when(valid, total).alias("total_pages"),
    )
