"""Streaming jobs fed in several landed files, stopped and restarted, end equal to batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from helpers import duckdb_rows, spark_rows
from shelfwise.operators.details import product_list
from shelfwise.plans import crawl, ledger
from shelfwise.plans.catalogue import all_shops_catalogue_job
from shelfwise.schemas import STAGED_SCHEMA
from shelfwise.streaming import jobs, sinks


def land(src_dir: str, name: str, dest: str, order: list[str], parts: int) -> list:
    """Split a landed table into ``parts`` files in ``order``; returns the pieces."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def write_piece(piece, dest: str, name: str, i: int) -> None:
    pq.write_table(piece, os.path.join(dest, f"{name}-{i:03d}.parquet"))


@pytest.fixture()
def landing(workdir):
    path = os.path.join(workdir, "landing")
    os.makedirs(path)
    return path


def test_details_stream_restarts_to_batch_result(spark, sf001, landing, workdir):
    out = os.path.join(workdir, "out")
    pieces = land(sf001, "crawl_responses", landing, ["seq"], 3)
    for i, piece in enumerate(pieces):
        write_piece(piece, landing, "crawl_responses", i)
        jobs.stream_details(spark, landing, sf001, out)  # each call resumes from the checkpoint
    jobs.stream_details(spark, landing, sf001, out)  # nothing new: no change
    streamed = product_list(sinks.read_batches(spark, f"{out}/details", STAGED_SCHEMA))
    batch = all_shops_catalogue_job(spark, sf001, out_root=os.path.join(workdir, "batch"))
    assert spark_rows(streamed) == spark_rows(batch)


def test_request_dedup_stream_restarts(spark, sf001, landing, workdir):
    out = os.path.join(workdir, "out")
    for i, piece in enumerate(land(sf001, "crawl_requests", landing, ["queued_at", "request_id"], 3)):
        write_piece(piece, landing, "crawl_requests", i)
        jobs.stream_request_dedup(spark, landing, sf001, out)
    got = jobs.read_emitted_requests(spark, out)
    assert spark_rows(got) == duckdb_rows(sf001, crawl.DEDUP_REQUESTS_FULL_SQL)


def test_latest_status_stream_absorbs_late_and_repeated_events(spark, sf001, landing, workdir):
    out = os.path.join(workdir, "out")
    for i, piece in enumerate(land(sf001, "job_events", landing, ["event_id"], 2)):
        write_piece(piece, landing, "job_events", i)
        jobs.stream_latest_job_status(spark, landing, sf001, out)
    write_piece(land(sf001, "job_events", landing, ["event_id"], 1)[0], landing, "job_events", 9)  # redelivery
    jobs.stream_latest_job_status(spark, landing, sf001, out)
    got = sinks.keyed_table(spark, f"{out}/state", jobs.STATUS_KEYS, jobs._STATUS_SCHEMA)
    assert spark_rows(got) == duckdb_rows(sf001, ledger.LATEST_JOB_STATUS_SQL)


def test_hourly_monitor_counts_late_rows_once(spark, sf001, landing, workdir):
    out = os.path.join(workdir, "out")
    for i, piece in enumerate(land(sf001, "crawl_responses", landing, ["seq"], 2)):
        write_piece(piece, landing, "crawl_responses", i)
        jobs.fetches_per_hour(spark, landing, sf001, out)
    jobs.fetches_per_hour(spark, landing, sf001, out)
    got = sinks.keyed_table(spark, f"{out}/state", jobs.HOURLY_KEYS, jobs._HOURLY_SCHEMA)
    assert spark_rows(got) == duckdb_rows(sf001, jobs.FETCHES_PER_HOUR_SQL)


def test_a_change_log_holds_changes_and_now_and_then_the_whole_table(spark, workdir, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_EVERY", 3)
    schema, expected = spark.createDataFrame([], "k int, v int").schema, {}
    for batch_id in range(8):
        changed = {batch_id: 0, batch_id // 2: batch_id}
        expected |= changed
        for _ in range(1 + batch_id % 2):  # some batches run again
            sinks.upsert(spark.createDataFrame(list(changed.items()), schema), batch_id, workdir, ["k"], schema)
        assert dict(tuple(r) for r in sinks.keyed_table(spark, workdir, ["k"], schema).collect()) == expected
    sizes = [spark.read.parquet(f"{workdir}/batch_id={i}").count() for i in range(8)]
    assert sizes == [1, 2, 2, 4, 2, 2, 7, 2]
