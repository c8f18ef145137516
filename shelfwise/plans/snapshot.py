"""Jobs over staged and published details: finalise a run, upsert the snapshot, publish,
register, CSV and Parquet round trips, and the snapshot analytics.

Every function takes ``(spark, root)`` with ``root`` holding ``staged_details`` and
``published_details``; jobs that write take an output folder, or make a fresh one under the
session's checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import details as D
from shelfwise.operators import snapshot as S
from shelfwise.schemas import DETAILS_COLUMNS, DETAILS_SCHEMA, LIST_SCHEMA, ORDER_COLUMNS, PARTITION_COLUMNS, STAGED_SCHEMA
from shelfwise.session import fresh_dir, written
from shelfwise.sources.catalog import refresh_catalog, register_catalog
from shelfwise.sources.releases import current_days, read_released, release
from shelfwise.sources.responses import read_table
from shelfwise.sources.snapshot import publish, read_published, write_parquet
from shelfwise.sources.staging import read_staging_csv, write_staging_csv


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_details").select(*[f.name for f in STAGED_SCHEMA.fields])


def published(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_details").select(*DETAILS_COLUMNS)


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Published details with the staged retailer-days replaced (no files written)."""
    return S.snapshot_upsert(published(spark, root), staged(spark, root))


# ---- finalise a crawl run ---------------------------------------------------------------


def finalise_staging_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Sort staged details, derive the product list, publish both, return the list.

    Details are written sorted by name then arrival within each retailer-day. Readers see both tables
    change together, and a rerun replaces only the retailer-days present in the staged rows.
    """
    out_root = out_root or fresh_dir(spark, "finalised")
    rows = staged(spark, root)
    details = rows.orderBy(*PARTITION_COLUMNS, "product_name", *ORDER_COLUMNS).select(*DETAILS_COLUMNS)
    release(spark, out_root, {"details": details, "list": D.product_list(rows)}, rows)
    return read_released(spark, out_root, "list", LIST_SCHEMA)


def snapshot_upsert_job(spark: SparkSession, root: str, out_root: str | None = None, table: str | None = None) -> DataFrame:
    """Publish the snapshot, then the staged details over it, and read the result back.

    Only the retailer-day folders present in the staged rows are replaced; a second run
    with the same input leaves the table unchanged. The SQL table, when named, is refreshed.
    """
    out_root = out_root or fresh_dir(spark, "snapshot")
    publish(published(spark, root), f"{out_root}/details")
    publish(staged(spark, root).select(*DETAILS_COLUMNS), f"{out_root}/details")
    if table:
        register_catalog(spark, f"{out_root}/details", table)
        refresh_catalog(spark, table)
    return read_published(spark, f"{out_root}/details", DETAILS_SCHEMA)


def judged_days(published: DataFrame, staged: DataFrame) -> DataFrame:
    """Each staged retailer-day beside its base, the retailer's latest earlier published day, with a reason to hold it back.

    A day is held back if it has fewer than half of the base's products, or if a column is missing in all its rows but in none of
    the base's. Without a base there is no reason.
    """

    def described(rows: DataFrame) -> DataFrame:
        missing = {c: F.sum((F.col(c).isNull() | F.col(c).isin("N/A", "")).cast("long")) for c in DETAILS_COLUMNS}
        return rows.groupBy(*PARTITION_COLUMNS).agg(
            F.countDistinct("product_url").alias("n_products"), F.count("*").alias("n_rows"), F.array(*missing.values()).alias("missing")
        )

    base = described(published).select(
        "retailer_locale_name", F.col("scrape_date").alias("base_date"), F.col("n_products").alias("base_products"), F.col("missing").alias("base_missing")
    )
    days = described(staged)
    # Both sides have one row per retailer and day.
    earlier = days.join(base, "retailer_locale_name").where("base_date < scrape_date")
    base = earlier.groupBy(*PARTITION_COLUMNS).agg(F.max(F.struct("base_date", "base_products", "base_missing")).alias("base"))
    lost = F.exists(F.arrays_zip("missing", "base_missing"), lambda m: (m["missing"] == F.col("n_rows")) & (m["base_missing"] == 0))
    return days.join(base, PARTITION_COLUMNS, "left").select("*", "base.*").select(
        *PARTITION_COLUMNS, "base_date", "n_products", F.coalesce("base_products", F.lit(0)).cast("long").alias("base_products"),
        F.when(2 * F.col("n_products") < F.col("base_products"), "too few products").when(lost, "a column went missing").alias("reason"),
    )


def guarded_publish_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the staged retailer-days that look sound, all at once, and report on every staged day.

    A failed crawl or a changed page layout thereby never replaces good data. Days held back are kept with the
    reason under ``<out_root>/held``. Readers see details and product list change together.
    """
    out_root = out_root or fresh_dir(spark, "guarded")
    before, rows = published(spark, root), staged(spark, root)
    if current_days(spark, out_root).isEmpty():
        release(spark, out_root, {"details": before, "list": D.product_list(before, [])}, before)
    days = written(judged_days(before, rows), "judged-days")
    sound = rows.join(days.where("reason is null"), PARTITION_COLUMNS, "left_semi")
    held = rows.join(days.where("reason is not null").select(*PARTITION_COLUMNS, "reason"), PARTITION_COLUMNS)
    held.write.mode("overwrite").parquet(f"{out_root}/held")
    release(spark, out_root, {"details": sound.select(*DETAILS_COLUMNS), "list": D.product_list(sound)}, sound)
    live = read_released(spark, out_root, "details", DETAILS_SCHEMA).groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n_live_rows"))
    return days.join(live, PARTITION_COLUMNS, "left").select(
        *PARTITION_COLUMNS, "base_date", "n_products", "base_products", F.col("reason").isNull().alias("accepted"),
        F.coalesce("n_live_rows", F.lit(0)).alias("n_live_rows"),
    )


def publish_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rows per retailer-day found under a root after publishing published, then staged twice."""
    out_root = out_root or fresh_dir(spark, "publish")
    publish(published(spark, root), f"{out_root}/details")
    staged19 = staged(spark, root).select(*DETAILS_COLUMNS)
    publish(staged19, f"{out_root}/details")
    publish(staged19, f"{out_root}/details")
    back = read_published(spark, f"{out_root}/details", DETAILS_SCHEMA)
    return back.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))


def register_catalog_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """SQL counts per retailer of a table registered before the staged days were published."""
    out_root = out_root or fresh_dir(spark, "catalog")
    name = f"details_{uuid.uuid4().hex[:10]}"
    publish(published(spark, root), f"{out_root}/details")
    register_catalog(spark, f"{out_root}/details", name)
    publish(staged(spark, root).select(*DETAILS_COLUMNS), f"{out_root}/details")
    refresh_catalog(spark, name)
    return spark.sql(
        f"SELECT retailer_locale_name, count(*) AS n_rows, count(DISTINCT scrape_date) AS n_days "
        f"FROM {name} GROUP BY retailer_locale_name"
    )


def write_parquet_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staged details written as Snappy Parquet to a fresh folder and read back."""
    out = out or fresh_dir(spark, "parquet")
    write_parquet(staged(spark, root), out)
    return spark.read.schema(STAGED_SCHEMA).parquet(out)


def staging_csv_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staged details appended to a fresh staging folder and read back by the staging reader."""
    out = out or fresh_dir(spark, "staging")
    write_staging_csv(staged(spark, root), out)
    return read_staging_csv(spark, out)


# ---- details operators on staged and published rows --------------------------------------


def sort_details(spark: SparkSession, root: str) -> DataFrame:
    return D.details_with_position(staged(spark, root))


def typed_details(spark: SparkSession, root: str) -> DataFrame:
    t = D.typed_details(staged(spark, root))
    return t.select(
        "seq", "variant_pos", "retailer_locale_name", "product_url", "product_name", "price", "on_sale",
        "sale_price", "sold_out", "num_reviews", "star_rating", "scrape_date",
    )


def first_per_product(spark: SparkSession, root: str) -> DataFrame:
    return D.first_per_product(staged(spark, root))


def product_list(spark: SparkSession, root: str) -> DataFrame:
    """The list of the published snapshot; ties on name break by brand, then the other columns."""
    rest = [c for c in DETAILS_COLUMNS if c not in ("product_name", "brand_name")]
    return D.product_list(published(spark, root), ["brand_name", *rest])


def union_details(spark: SparkSession, root: str) -> DataFrame:
    return D.union_details(published(spark, root), staged(spark, root))


def daily_catalogue_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_catalogue_summary(snapshot(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return S.price_changes(snapshot(spark, root))


def new_and_dropped_products(spark: SparkSession, root: str) -> DataFrame:
    return S.new_and_dropped_products(snapshot(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_products(snapshot(spark, root))


def price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return S.price_quantiles_by_category(snapshot(spark, root))


def top_brands_per_retailer(spark: SparkSession, root: str) -> DataFrame:
    return S.top_brands_per_retailer(snapshot(spark, root))


def product_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last listed day and days listed, per retailer and product, over the snapshot."""
    return S.product_lifespans(snapshot(spark, root))


def discount_depth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Discounted rows and their mean and largest discount percent per retailer-day."""
    return S.discount_depth_daily(snapshot(spark, root))


def field_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows with a value, per retailer-day and details column, over the snapshot."""
    return S.field_fill_rates(snapshot(spark, root))


# ---- reference SQL (DuckDB, tables as views by name) used to cross-check the jobs above ----

_DETAILS = ", ".join(DETAILS_COLUMNS)
_STAGED = "seq, variant_pos, " + _DETAILS

# Staged rows exactly as given (the CSV and Parquet round trips must return them).
STAGED_ROWS_SQL = f"SELECT {_STAGED} FROM staged_details"

# Published rows of untouched retailer-days plus every staged row, as a bag.
SNAPSHOT_UPSERT_SQL = f"""
SELECT {_DETAILS} FROM published_details p
WHERE NOT EXISTS (SELECT 1 FROM staged_details s
                  WHERE s.retailer_locale_name = p.retailer_locale_name AND s.scrape_date = p.scrape_date)
UNION ALL
SELECT {_DETAILS} FROM staged_details
"""

# Rows per retailer-day after publishing published, then staged details.
PUBLISH_SNAPSHOT_SQL = f"""
SELECT retailer_locale_name, scrape_date, count(*) AS n_rows FROM ({SNAPSHOT_UPSERT_SQL}) GROUP BY ALL
"""

# Rows and days per retailer of the registered table after both publishes.
REGISTER_CATALOG_SQL = f"""
SELECT retailer_locale_name, count(*) AS n_rows, count(DISTINCT scrape_date) AS n_days
FROM ({SNAPSHOT_UPSERT_SQL}) GROUP BY ALL
"""

# Both tables as one bag of 19-column rows.
UNION_DETAILS_SQL = f"""
SELECT {_DETAILS} FROM published_details UNION ALL SELECT {_DETAILS} FROM staged_details
"""

# Smallest name per retailer, day and url, ties by seq then variant_pos.
FIRST_PER_PRODUCT_SQL = f"""
SELECT {_STAGED} FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer_locale_name, scrape_date, product_url
                                 ORDER BY product_name, seq, variant_pos) AS rn
    FROM staged_details
) WHERE rn = 1
"""

# The product list of a finalised staging run.
FINALISE_STAGING_SQL = f"""
SELECT retailer_locale, retailer_locale_name, brand_name, product_name, product_url,
       CAST(strptime(scrape_date, '%Y-%m-%d') AS DATE) AS scrape_date
FROM ({FIRST_PER_PRODUCT_SQL})
"""

# The product list of the published snapshot; ties on name by brand, then table order.
PRODUCT_LIST_SQL = f"""
SELECT retailer_locale, retailer_locale_name, brand_name, product_name, product_url,
       CAST(strptime(scrape_date, '%Y-%m-%d') AS DATE) AS scrape_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer_locale_name, scrape_date, product_url
                                 ORDER BY product_name, brand_name, {", ".join(c for c in DETAILS_COLUMNS if c not in ("product_name", "brand_name"))}) AS rn
    FROM published_details
) WHERE rn = 1
"""

# Position in the (product_name, seq, variant_pos) order; equal keys share a position.
SORT_DETAILS_SQL = f"""
SELECT {_STAGED}, rank() OVER (ORDER BY product_name, seq, variant_pos) AS position FROM staged_details
"""

_PLAIN_DECIMAL = r"'^[+-]?(\d+\.?\d*|\.\d+)$'"


def _decimal_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_PLAIN_DECIMAL}) THEN TRY_CAST({col} AS DECIMAL(12,2)) END"


# Typed view of staged rows.
TYPED_DETAILS_SQL = f"""
SELECT seq, variant_pos, retailer_locale_name, product_url, product_name,
       {_decimal_sql('price')} AS price,
       CASE sale WHEN 'Y' THEN true WHEN 'N' THEN false END AS on_sale,
       {_decimal_sql('sale_price')} AS sale_price,
       CASE sold_out WHEN 'Y' THEN true WHEN 'N' THEN false END AS sold_out,
       CASE WHEN regexp_matches(num_reviews, '^[+-]?\\d+$') THEN TRY_CAST(num_reviews AS BIGINT) END AS num_reviews,
       CASE WHEN regexp_matches(star_rating, '^[+-]?\\d+([.,]\\d+)?$')
            THEN TRY_CAST(replace(star_rating, ',', '.') AS DOUBLE) END AS star_rating,
       CAST(try_strptime(scrape_date, '%Y-%m-%d') AS DATE) AS scrape_date
FROM staged_details
"""

# Snapshot rows with their current price (sale price when on sale) as a decimal.
PRICED_SNAPSHOT_SQL = f"""
SELECT *, CASE WHEN sale = 'Y' THEN {_decimal_sql('sale_price')} ELSE {_decimal_sql('price')} END AS cur
FROM ({SNAPSHOT_UPSERT_SQL})
"""

# Per retailer-day: rows, distinct products, on sale, sold out, mean current price.
DAILY_CATALOGUE_SUMMARY_SQL = f"""
SELECT retailer_locale_name, scrape_date, count(*) AS n_rows, count(DISTINCT product_url) AS n_products,
       count(*) FILTER (WHERE sale = 'Y') AS n_on_sale, count(*) FILTER (WHERE sold_out = 'Y') AS n_sold_out,
       CAST(avg(cur) AS DOUBLE) AS avg_price
FROM ({PRICED_SNAPSHOT_SQL}) GROUP BY ALL
"""

# Items whose lowest current price of a day differs from their previous listed day.
PRICE_CHANGES_SQL = f"""
WITH d AS (
    SELECT retailer_locale_name, product_url, variant_name, scrape_date, min(cur) AS price
    FROM ({PRICED_SNAPSHOT_SQL}) GROUP BY ALL
), l AS (
    SELECT *, lag(scrape_date) OVER w AS prev_date, lag(price) OVER w AS prev_price FROM d
    WINDOW w AS (PARTITION BY retailer_locale_name, product_url, variant_name ORDER BY scrape_date)
)
SELECT retailer_locale_name, product_url, variant_name, scrape_date, prev_date, prev_price, price,
       CAST(price - prev_price AS DECIMAL(12,2)) AS change
FROM l
WHERE prev_date IS NOT NULL AND price IS NOT NULL AND prev_price IS NOT NULL AND price <> prev_price
"""

# Urls new on a retailer's day, or gone since its previous day.
NEW_AND_DROPPED_PRODUCTS_SQL = f"""
WITH listed AS (SELECT DISTINCT retailer_locale_name, scrape_date, product_url FROM ({SNAPSHOT_UPSERT_SQL})),
days AS (
    SELECT retailer_locale_name, scrape_date,
           lag(scrape_date) OVER (PARTITION BY retailer_locale_name ORDER BY scrape_date) AS prev
    FROM (SELECT DISTINCT retailer_locale_name, scrape_date FROM listed)
)
SELECT d.retailer_locale_name, d.scrape_date, c.product_url, 'new' AS change
FROM days d JOIN listed c ON c.retailer_locale_name = d.retailer_locale_name AND c.scrape_date = d.scrape_date
WHERE d.prev IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM listed p WHERE p.retailer_locale_name = d.retailer_locale_name
      AND p.scrape_date = d.prev AND p.product_url = c.product_url)
UNION ALL
SELECT d.retailer_locale_name, d.scrape_date, p.product_url, 'dropped' AS change
FROM days d JOIN listed p ON p.retailer_locale_name = d.retailer_locale_name AND p.scrape_date = d.prev
WHERE NOT EXISTS (
    SELECT 1 FROM listed c WHERE c.retailer_locale_name = d.retailer_locale_name
      AND c.scrape_date = d.scrape_date AND c.product_url = p.product_url)
"""

# Ten brands with most distinct products per retailer, ties by brand name.
TOP_BRANDS_PER_RETAILER_SQL = f"""
SELECT retailer_locale_name, CAST(rank AS INTEGER) AS rank, brand_name, n_products FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer_locale_name ORDER BY n_products DESC, brand_name) AS rank
    FROM (SELECT retailer_locale_name, brand_name, count(DISTINCT product_url) AS n_products
          FROM ({SNAPSHOT_UPSERT_SQL}) WHERE brand_name <> 'N/A' GROUP BY ALL)
) WHERE rank <= 10
"""

# First and last listed day and days listed per retailer and product.
PRODUCT_LIFESPANS_SQL = f"""
SELECT retailer_locale_name, product_url, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
       count(DISTINCT scrape_date) AS n_days
FROM ({SNAPSHOT_UPSERT_SQL}) GROUP BY ALL
"""

# Rows on sale with both prices readable, and their discount percent, per retailer-day.
DISCOUNT_DEPTH_DAILY_SQL = f"""
WITH p AS (
    SELECT retailer_locale_name, scrape_date, {_decimal_sql('price')} AS price,
           {_decimal_sql('sale_price')} AS sale_price, sale
    FROM ({SNAPSHOT_UPSERT_SQL})
), d AS (
    SELECT retailer_locale_name, scrape_date,
           CAST((price - sale_price) * 100 / price AS DOUBLE) AS pct
    FROM p WHERE sale = 'Y' AND price > 0 AND sale_price IS NOT NULL
)
SELECT retailer_locale_name, scrape_date, count(*) AS n_discounted, avg(pct) AS avg_discount_pct,
       max(pct) AS max_discount_pct
FROM d GROUP BY ALL
"""

# Rows, rows with 'N/A' or empty text, and the fill rate per retailer-day and column.
FIELD_FILL_RATES_SQL = f"""
WITH u AS (
    UNPIVOT (SELECT retailer_locale_name, scrape_date, {", ".join(S.FILL_RATE_COLUMNS)} FROM ({SNAPSHOT_UPSERT_SQL}))
    ON {", ".join(S.FILL_RATE_COLUMNS)} INTO NAME column_name VALUE v
)
SELECT retailer_locale_name, scrape_date, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE v IN ('N/A', '')) AS n_missing,
       1 - (count(*) FILTER (WHERE v IN ('N/A', ''))) / count(*) AS fill_rate
FROM u GROUP BY ALL
"""

# Staged retailer-days beside the retailer's latest earlier published day, and what readers see after a guarded publish.
GUARDED_PUBLISH_SQL = """
WITH rows_of AS (
    SELECT 'published' AS kind, retailer_locale_name, scrape_date, product_url, {columns} AS texts FROM published_details
    UNION ALL SELECT 'staged', retailer_locale_name, scrape_date, product_url, {columns} FROM staged_details
), cells AS (
    SELECT kind, retailer_locale_name, scrape_date, generate_subscripts(texts, 1) AS nth, unnest(texts) AS text FROM rows_of
), filled AS (
    SELECT kind, retailer_locale_name, scrape_date, nth, count(*) FILTER (WHERE text NOT IN ('N/A', '')) AS n, count(*) AS n_rows FROM cells GROUP BY ALL
), days AS (
    SELECT kind, retailer_locale_name, scrape_date, count(DISTINCT product_url) AS n_products, count(*) AS n_rows FROM rows_of GROUP BY ALL
), pairs AS (
    SELECT s.*, (SELECT max(p.scrape_date) FROM days p WHERE p.kind = 'published' AND p.retailer_locale_name = s.retailer_locale_name
                 AND p.scrape_date < s.scrape_date) AS base_date
    FROM days s WHERE s.kind = 'staged'
), judged AS (
    SELECT s.*, coalesce(b.n_products, 0) AS base_products,
           b.n_products IS NULL OR (2 * s.n_products >= b.n_products AND NOT EXISTS (
               SELECT 1 FROM filled f JOIN filled g ON f.retailer_locale_name = g.retailer_locale_name AND f.nth = g.nth
               WHERE f.kind = 'staged' AND f.retailer_locale_name = s.retailer_locale_name AND f.scrape_date = s.scrape_date AND f.n = 0
                 AND g.kind = 'published' AND g.scrape_date = s.base_date AND g.n = g.n_rows)) AS accepted
    FROM pairs s LEFT JOIN days b ON b.kind = 'published' AND b.retailer_locale_name = s.retailer_locale_name AND b.scrape_date = s.base_date
)
SELECT j.retailer_locale_name, j.scrape_date, j.base_date, j.n_products, j.base_products, j.accepted,
       CASE WHEN j.accepted THEN j.n_rows ELSE coalesce(p.n_rows, 0) END AS n_live_rows
FROM judged j LEFT JOIN days p ON p.kind = 'published' AND p.retailer_locale_name = j.retailer_locale_name AND p.scrape_date = j.scrape_date
""".format(columns=f"[{', '.join(DETAILS_COLUMNS)}]")
