"""Crawl run reports: fetch outcomes, late arrivals, rejects per day, price tracking series.

Order-dependent reports (late arrivals, price changes between fetches) avoid one global or
one per-key window: rows are cut into bounded blocks (by ``seq`` range or by time bucket),
ordered inside each block, and the running state of earlier blocks comes from a small table
with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.time import utc_date


def fetch_outcomes_daily(responses: DataFrame) -> DataFrame:
    """Fetches per shop, kind, UTC day and status, with requests, empty and undecodable bodies."""
    body = F.col("body")
    return responses.groupBy("profile", "kind", utc_date("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("request_id").alias("n_requests"),
        F.sum((body.isNull() | (F.length(body) == 0)).cast("bigint")).alias("n_empty"),
        F.sum((body.isNotNull() & ~F.coalesce(F.is_valid_utf8(body), F.lit(False))).cast("bigint")).alias("n_bad_utf8"),
    )


def late_arrivals(responses: DataFrame, threshold_seconds: int = 3600, block_size: int = 1 << 16) -> DataFrame:
    """Responses fetched more than ``threshold_seconds`` before an earlier-arriving response.

    For each row, ``m`` is the largest ``fetched_at`` among rows with a smaller ``seq``. Rows
    are grouped into blocks of ``block_size`` consecutive ``seq`` values (``seq`` is unique,
    so a block holds at most that many rows); a window inside each block gives the running
    maximum, and the maximum of all earlier blocks comes from a one-row-per-block table.
    """
    rows = responses.select("seq", "profile", "fetched_at", F.floor(F.col("seq") / block_size).alias("block"))
    per_block = rows.groupBy("block").agg(F.max("fetched_at").alias("block_max"))
    before = per_block.select(
        "block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_blocks_max"),
    )
    inside = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("in_block_max", F.max("fetched_at").over(inside)).join(before, "block", "left")
    m = F.greatest(F.col("in_block_max"), F.col("prev_blocks_max"))
    lag_us = F.unix_micros(m) - F.unix_micros(F.col("fetched_at"))
    return ranked.filter(lag_us > threshold_seconds * 1_000_000).select(
        "seq", "profile", "fetched_at", F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def rejects_daily(fields_by_shop: list[DataFrame]) -> DataFrame:
    """Product payloads and rejects per shop and UTC fetch day, with the reject rate.

    Each input is a shop field table (one row per ``seq`` at ``variant_pos`` 0, rejects
    included).
    """
    per_seq = None
    for f in fields_by_shop:
        part = f.filter(F.col("variant_pos") == 0).select("seq", "profile", "fetched_at", "reject_reason")
        per_seq = part if per_seq is None else per_seq.unionByName(part)
    return (
        per_seq.groupBy("profile", utc_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.sum(F.col("reject_reason").isNotNull().cast("bigint")).alias("n_rejected"),
        )
        .withColumn("reject_rate", F.col("n_rejected") / F.col("n_payloads"))
    )


def ordered_changes(
    obs: DataFrame, keys: list[str], value: str, ts: str = "fetched_at", tie: str = "seq", bucket_seconds: int = 3600
) -> DataFrame:
    """Observations whose ``value`` differs from the previous one of the same key.

    Order is ``ts`` then ``tie``. The first observation of a key is always kept, with a null
    ``prev_value``. A key observed very often (a polled page) is split into time buckets; the
    previous value across a bucket border comes from a one-row-per-(key, bucket) table.
    """
    b = F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).alias("_bucket")
    rows = obs.select(*keys, ts, tie, value, b)
    last_in_bucket = rows.groupBy(*keys, "_bucket").agg(F.max(F.struct(ts, tie, value)).alias("_last"))
    prev_bucket = last_in_bucket.select(
        *keys,
        "_bucket",
        F.lag(F.col("_last")[value]).over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"),
        F.lag(F.col("_last")[tie]).over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry_seen"),
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, tie)
    with_prev = rows.select(
        "*",
        F.lag(value).over(w).alias("_in"),
        F.row_number().over(w).alias("_rn"),
    ).join(prev_bucket, [*keys, "_bucket"], "left")
    first_in_bucket = F.col("_rn") == 1
    prev = F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_in"))
    has_prev = ~first_in_bucket | F.col("_carry_seen").isNotNull()
    return with_prev.filter(~has_prev | ~F.col(value).eqNullSafe(prev)).select(
        *keys, tie, ts, F.when(has_prev, prev).alias("prev_value"), F.col(value).alias("value")
    )


def price_track_series(fields_by_shop: dict[str, DataFrame], bucket_seconds: int = 3600) -> DataFrame:
    """Each fetch at which a product's (or de variant's) current price text changes.

    Current = sale price when on sale, else price, as normalised text (``N/A`` is a value).
    """
    obs = None
    for profile, f in fields_by_shop.items():
        vid = F.col("variant_id") if profile == "de" else F.lit("")
        part = f.filter(F.col("reject_reason").isNull()).select(
            "product_url",
            vid.alias("variant_id"),
            "seq",
            "fetched_at",
            F.when(F.col("sale") == "Y", F.col("sale_price")).otherwise(F.col("price")).alias("current"),
        )
        obs = part if obs is None else obs.unionByName(part)
    out = ordered_changes(obs, ["product_url", "variant_id"], "current", bucket_seconds=bucket_seconds)
    return out.select(
        "product_url", "variant_id", "seq", "fetched_at", F.col("prev_value").alias("prev_price"), F.col("value").alias("price")
    )
