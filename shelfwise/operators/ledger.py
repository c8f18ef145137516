"""Run ledger: final status per job key, statuses of one date, the notification digest.

Job keys are ``<shop>-<yyyyMMdd>``. Only events whose status is exactly ``SUCCEEDED`` or
``FAILED`` decide a job's final status; redelivered events (same ``event_id``) change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINAL_STATUSES = ("SUCCEEDED", "FAILED")
# Heading of the run notification.
DEFAULT_HEADING = "Scrapy Batch Job Ran and the result is:"


def latest_job_status(events: DataFrame) -> DataFrame:
    """Per job key, the final status with the latest ``ts`` (ties: highest ``event_id``).

    ``max`` over a struct aggregates partially on the map side, so a job with very many
    events does not gather them in one task.
    """
    final = events.filter(F.col("status").isin(*FINAL_STATUSES))
    return (
        final.groupBy("job_name")
        .agg(F.max(F.struct("ts", "event_id", "status")).alias("m"))
        .select("job_name", F.col("m.status").alias("status"), F.col("m.ts").alias("ts"))
    )


def statuses_for_date(latest: DataFrame, run_date: str) -> DataFrame:
    """Jobs whose key contains ``run_date`` (yyyyMMdd); ``name`` is the text before the first -."""
    return (
        latest.filter(F.col("job_name").contains(run_date))
        .select("job_name", F.substring_index("job_name", "-", 1).alias("name"), "status")
        .filter((F.col("name") != "") & F.col("status").isNotNull() & (F.col("status") != ""))
    )


def status_digest(statuses: DataFrame, heading: str = DEFAULT_HEADING) -> DataFrame:
    """One row: the heading, then a ``name: status`` line per job in code point order.

    The digest is one message for one date, so its size is the number of jobs of that date
    (one per shop and run), not the size of the ledger.
    """
    lines = F.array_sort(F.collect_list(F.concat("name", F.lit(": "), "status")))
    return statuses.agg(lines.alias("lines")).select(
        F.concat(
            F.lit(heading),
            F.when(F.size("lines") > 0, F.concat(F.lit("\n"), F.array_join("lines", "\n"))).otherwise(F.lit("")),
        ).alias("digest")
    )


def job_attempts_summary(events: DataFrame) -> DataFrame:
    """Per job key: distinct events, failures, first and last event time, final status."""
    is_final = F.col("status").isin(*FINAL_STATUSES)
    return events.groupBy("job_name").agg(
        F.countDistinct("event_id").alias("n_events"),
        F.countDistinct(F.when(F.col("status") == "FAILED", F.col("event_id"))).alias("n_failed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(is_final, F.struct("ts", "event_id", "status"))).alias("_final"),
    ).select("job_name", "n_events", "n_failed", "first_ts", "last_ts", F.col("_final.status").alias("final_status"))
