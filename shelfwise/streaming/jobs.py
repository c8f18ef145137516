"""Structured Streaming jobs: details as responses arrive, request dedup, ledger status,
and the hourly crawl monitor.

Each job reads its landed table as a file stream (:func:`shelfwise.streaming.sinks.stream_table`),
keeps its progress in a checkpoint folder, and writes through an idempotent sink, so a stop
and restart neither loses nor repeats rows. ``trigger(availableNow=True)`` processes what has
landed and stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.details import conform_details, product_list, split_rejects
from shelfwise.operators.ledger import FINAL_STATUSES
from shelfwise.operators.requests import with_fingerprint
from shelfwise.plans.catalogue import latest_fetch_day, shop_fields
from shelfwise.profiles import shop_profiles
from shelfwise.schemas import REJECTS_SCHEMA, STAGED_SCHEMA
from shelfwise.session import fresh_dir
from shelfwise.sources.responses import read_table
from shelfwise.streaming import sinks


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ---- details as product responses arrive --------------------------------------------------


def _first_run_date(spark: SparkSession, data_root: str, out: str) -> str:
    """The run date of the stream's first start; a restart keeps it, whatever landed since."""
    first = spark.createDataFrame([(latest_fetch_day(spark, data_root),)], "run_date string")
    first.write.mode("ignore").parquet(f"{out}/_run")
    return spark.read.parquet(f"{out}/_run").first()["run_date"]


def stream_details(
    spark: SparkSession, landing: str, data_root: str, out: str, run_date: str | None = None, files_per_trigger: int | None = None
) -> None:
    """Append details (and rejects, as a side output) for each micro-batch of responses.

    Shop rules look at one response at a time, so each micro-batch is processed on its own;
    requests and shop profiles are static tables joined to the stream.
    """
    schema = read_table(spark, data_root, "crawl_responses").schema
    requests = read_table(spark, data_root, "crawl_requests")
    profiles = shop_profiles(spark, data_root)
    run_date = run_date or _first_run_date(spark, data_root, out)
    stream = sinks.stream_table(spark, landing, "crawl_responses", schema, files_per_trigger)
    sinks.ensure_table(spark, f"{out}/details", STAGED_SCHEMA)
    sinks.ensure_table(spark, f"{out}/rejects", REJECTS_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        products = batch.filter(F.col("kind") == "product")
        # Only the requests this batch answers: a range filter on request_id lets the Parquet
        # scan skip row groups instead of reading the whole request table every batch.
        lo, hi = products.agg(F.min("request_id"), F.max("request_id")).first()
        batch_requests = requests.filter(F.col("request_id").between(lo, hi)) if lo is not None else requests.limit(0)
        # Each shop's pages are parsed once per batch; details and rejects both read them.
        parsed = [
            shop_fields(products, batch_requests, profiles, p).persist(StorageLevel.MEMORY_AND_DISK)
            for p in ("dk", "de", "uk")
        ]
        details, rejects = None, None
        for fields in parsed:
            good, bad = split_rejects(fields)
            d = conform_details(good, run_date)
            details = d if details is None else details.unionByName(d)
            rejects = bad if rejects is None else rejects.unionByName(bad)
        sinks.write_batch(details, f"{out}/details", batch_id)
        sinks.write_batch(rejects, f"{out}/rejects", batch_id)
        for fields in parsed:
            fields.unpersist()

    _run(stream.writeStream.foreachBatch(each_batch), f"{out}/_checkpoint")


def stream_details_job(spark: SparkSession, data_root: str, out: str | None = None, run_date: str | None = None) -> DataFrame:
    """Stream the landed responses to a details sink, then return the product lists.

    The list is computed from the accumulated sink exactly as the batch jobs compute it.
    """
    out = out or fresh_dir(spark, "stream-details")
    stream_details(spark, data_root, data_root, out, run_date)
    details = sinks.read_batches(spark, f"{out}/details", STAGED_SCHEMA)
    return product_list(details)


# ---- request dedup ---------------------------------------------------------------------------

_REQUEST_COLS = ["request_id", "profile", "kind", "method", "url", "request_body"]
_DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("fingerprint", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("request_body", T.StringType()),
    ]
)


def stream_request_dedup(spark: SparkSession, landing: str, data_root: str, out: str, files_per_trigger: int | None = None) -> None:
    """Emit each GET fingerprint once per run, as the earliest request of its first micro-batch; POSTs pass.

    Spark's keyed state holds, per fingerprint, its earliest request and the first and last micro-batch that brought it.
    A fingerprint is new exactly if both are the same. A batch reads and writes only the state of its own fingerprints,
    and a request queued very many times is reduced to one row per task before the shuffle. State lies on the executors'
    disks and in the checkpoint, not in memory. A restart goes on from there, and a batch that runs again replaces its own folder.
    """
    schema = read_table(spark, data_root, "crawl_requests").schema
    requests = with_fingerprint(sinks.stream_table(spark, landing, "crawl_requests", schema, files_per_trigger))
    # Within a micro-batch the current time is one value, which a batch that runs again gets back.
    gets = requests.filter(F.col("method") == "GET").withColumn("batch_time", F.current_timestamp()).groupBy("fingerprint").agg(
        F.min(F.struct("queued_at", *_REQUEST_COLS)).alias("r"), F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")
    )
    new = gets.filter(F.col("first_seen") == F.col("last_seen")).select("fingerprint", "r.*").drop("queued_at")
    posts = requests.filter(F.col("method") != "GET").select("fingerprint", *_REQUEST_COLS)
    sinks.ensure_table(spark, f"{out}/requests", _DEDUP_SCHEMA)
    with sinks.state_on_disk(spark):
        _run(
            new.unionByName(posts).writeStream.outputMode("update").foreachBatch(
                lambda batch, batch_id: sinks.write_batch(batch, f"{out}/requests", batch_id)
            ),
            f"{out}/_checkpoint",
        )


def stream_request_dedup_job(spark: SparkSession, data_root: str, out: str | None = None) -> DataFrame:
    """Stream the landed requests through the dedup and return everything emitted."""
    out = out or fresh_dir(spark, "stream-dedup")
    stream_request_dedup(spark, data_root, data_root, out)
    return read_emitted_requests(spark, out)


def read_emitted_requests(spark: SparkSession, out: str) -> DataFrame:
    """The requests a dedup stream has emitted so far (committed micro-batches only)."""
    return sinks.read_batches(spark, f"{out}/requests", _DEDUP_SCHEMA).select(*_REQUEST_COLS)


# ---- latest job status -----------------------------------------------------------------------

STATUS_KEYS = ["job_name"]
_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def stream_latest_job_status(spark: SparkSession, landing: str, data_root: str, out: str, files_per_trigger: int | None = None) -> None:
    """Keep one row per job with its latest final status, upserted as events stream in.

    The aggregation state (latest ``(ts, event_id, status)`` per job) lives in the query
    checkpoint, so redelivered and late events are absorbed; each micro-batch's changed jobs
    are added to a change log, from which :func:`sinks.keyed_table` reads the latest.
    """
    schema = read_table(spark, data_root, "job_events").schema
    stream = sinks.stream_table(spark, landing, "job_events", schema, files_per_trigger)
    latest = (
        stream.filter(F.col("status").isin(*FINAL_STATUSES))
        .groupBy("job_name")
        .agg(F.max(F.struct("ts", "event_id", "status")).alias("m"))
        .select("job_name", F.col("m.status").alias("status"), F.col("m.ts").alias("ts"))
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, batch_id, f"{out}/state", STATUS_KEYS, _STATUS_SCHEMA)

    _run(latest.writeStream.outputMode("update").foreachBatch(each_batch), f"{out}/_checkpoint")


def stream_latest_job_status_job(spark: SparkSession, data_root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "stream-ledger")
    stream_latest_job_status(spark, data_root, data_root, out)
    return sinks.keyed_table(spark, f"{out}/state", STATUS_KEYS, _STATUS_SCHEMA)


# ---- hourly crawl monitor --------------------------------------------------------------------

HOURLY_KEYS = ["profile", "window_start"]
_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_fetches", T.LongType()),
        T.StructField("n_ok", T.LongType()),
    ]
)


def fetches_per_hour(spark: SparkSession, landing: str, data_root: str, out: str, files_per_trigger: int | None = None) -> None:
    """Fetches and successes per shop and UTC hour of ``fetched_at``, late rows included.

    No watermark: a row landing days late still counts in its own hour. The window state
    grows with shops x hours of crawl (small); a deployment that may drop very late rows can
    add ``withWatermark`` to bound it.
    """
    schema = read_table(spark, data_root, "crawl_responses").schema
    stream = sinks.stream_table(spark, landing, "crawl_responses", schema, files_per_trigger)
    hourly = (
        stream.groupBy("profile", F.window("fetched_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_fetches"), F.sum((F.col("status") == 200).cast("bigint")).alias("n_ok"))
        .select("profile", F.col("w.start").alias("window_start"), "n_fetches", "n_ok")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert(batch, batch_id, f"{out}/state", HOURLY_KEYS, _HOURLY_SCHEMA)

    _run(hourly.writeStream.outputMode("update").foreachBatch(each_batch), f"{out}/_checkpoint")


def fetches_per_hour_stream(spark: SparkSession, data_root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "stream-hourly")
    fetches_per_hour(spark, data_root, data_root, out)
    return sinks.keyed_table(spark, f"{out}/state", HOURLY_KEYS, _HOURLY_SCHEMA)


# ---- reference SQL (DuckDB, tables as views by name) used to cross-check the jobs above ----

# Fetches and successes per shop and UTC clock hour of fetch time.
FETCHES_PER_HOUR_SQL = """
SELECT profile, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
       count(*) AS n_fetches, count(*) FILTER (WHERE status = 200) AS n_ok
FROM crawl_responses GROUP BY ALL
"""
