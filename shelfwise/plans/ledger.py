"""Run-ledger jobs: final statuses, one date's digest, attempt summaries.

Every function takes ``(spark, root)`` with ``root`` holding ``job_events``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import ledger as G
from shelfwise.sources.responses import read_table



def latest_event_day(spark: SparkSession, root: str) -> str:
    """``yyyyMMdd`` of the latest UTC day in the run ledger (today if it is empty).

    The digest date used when none is given: the day of the most recent ledger event.
    """
    from pyspark.sql import functions as F

    from shelfwise.functions.time import utc_date

    day = events(spark, root).agg(F.max(utc_date("ts"))).first()[0]
    return (day or _dt.datetime.now(_dt.timezone.utc).date()).strftime("%Y%m%d")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def latest_job_status(spark: SparkSession, root: str) -> DataFrame:
    return G.latest_job_status(events(spark, root))


def statuses_for_date(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    run_date = run_date or latest_event_day(spark, root)
    return G.statuses_for_date(G.latest_job_status(events(spark, root)), run_date)


def status_digest(
    spark: SparkSession, root: str, run_date: str | None = None, heading: str = G.DEFAULT_HEADING
) -> DataFrame:
    return G.status_digest(statuses_for_date(spark, root, run_date), heading)


def run_status_digest_job(
    spark: SparkSession, root: str, run_date: str | None = None, heading: str = G.DEFAULT_HEADING
) -> DataFrame:
    """The notification text listing each job's final status for ``run_date``."""
    return status_digest(spark, root, run_date, heading)


def job_attempts_summary(spark: SparkSession, root: str) -> DataFrame:
    return G.job_attempts_summary(events(spark, root))


# ---- reference SQL (DuckDB, tables as views by name) used to cross-check the jobs above ----

# Final status per job key: latest ts among exact SUCCEEDED/FAILED events, ties by event_id.
LATEST_JOB_STATUS_SQL = """
SELECT job_name, status, ts
FROM (
    SELECT job_name, status, ts,
           row_number() OVER (PARTITION BY job_name ORDER BY ts DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT event_id, ts, job_name, status FROM job_events
          WHERE status IN ('SUCCEEDED', 'FAILED'))
)
WHERE rn = 1
"""

# Final statuses of the jobs of the latest ledger day, with the shop name before the first '-'.
STATUSES_FOR_DATE_SQL = f"""
SELECT job_name, split_part(job_name, '-', 1) AS name, status
FROM ({LATEST_JOB_STATUS_SQL})
WHERE contains(job_name, (SELECT strftime(max(CAST(timezone('UTC', ts) AS DATE)), '%Y%m%d') FROM job_events))
  AND split_part(job_name, '-', 1) <> '' AND status <> ''
"""

# The notification text: heading, then sorted 'name: status' lines.
STATUS_DIGEST_SQL = f"""
SELECT '{G.DEFAULT_HEADING}' || coalesce(
    string_agg(chr(10) || name || ': ' || status, '' ORDER BY name || ': ' || status), '') AS digest
FROM ({STATUSES_FOR_DATE_SQL})
"""

# Per job key: distinct events, distinct failures, first and last ts, final status.
JOB_ATTEMPTS_SUMMARY_SQL = f"""
SELECT e.job_name,
       count(DISTINCT e.event_id) AS n_events,
       count(DISTINCT CASE WHEN e.status = 'FAILED' THEN e.event_id END) AS n_failed,
       min(e.ts) AS first_ts,
       max(e.ts) AS last_ts,
       any_value(l.status) AS final_status
FROM job_events e LEFT JOIN ({LATEST_JOB_STATUS_SQL}) l ON e.job_name = l.job_name
GROUP BY e.job_name
"""
