"""Day and hour reports give UTC results whatever the session time zone is."""

from __future__ import annotations

import pytest

from helpers import duckdb_rows, spark_rows
from shelfwise.plans import crawl, ledger
from shelfwise.streaming import jobs


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job,sql",
    [
        (crawl.fetch_outcomes_daily, crawl.FETCH_OUTCOMES_DAILY_SQL),
        (crawl.late_arrivals, crawl.LATE_ARRIVALS_SQL),
        (ledger.latest_job_status, ledger.LATEST_JOB_STATUS_SQL),
        (jobs.fetches_per_hour_stream, jobs.FETCHES_PER_HOUR_SQL),
    ],
    ids=["fetch_outcomes_daily", "late_arrivals", "latest_job_status", "fetches_per_hour"],
)
def test_results_do_not_follow_the_session_time_zone(pacific, sf001, job, sql):
    assert spark_rows(job(pacific, sf001)) == duckdb_rows(sf001, sql)
