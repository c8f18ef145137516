"""Request dedup against requests already seen, in one table and in a stream."""

from __future__ import annotations

import os

from shelfwise.operators.requests import dedup_requests, with_fingerprint
from shelfwise.streaming import jobs

COLUMNS = "request_id bigint, profile string, kind string, method string, url string, request_body string, queued_at timestamp"


def requests(spark, *rows):
    """Made-up requests from ``(request_id, method, url, hour)``."""
    frame = spark.createDataFrame([(i, "dk", "product", m, u, None, f"2026-11-01 {h:02d}:00:00") for i, m, u, h in rows], COLUMNS.replace("timestamp", "string"))
    return frame.withColumn("queued_at", frame["queued_at"].cast("timestamp"))


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_known_requests_are_filtered_where_they_are_read(spark, workdir):
    known = requests(spark, *((i, "GET", f"https://shop/p/{i}?a=1&b=2", 0) for i in range(2000)))
    with_fingerprint(known).select("fingerprint").write.parquet(f"{workdir}/seen")
    new = requests(
        spark, (1, "GET", "https://shop/p/7?b=2&a=1#top", 1), (2, "GET", "https://shop/p/new", 2), (3, "GET", "https://shop/p/new#x", 1),
        (4, "POST", "https://shop/p/7?a=1&b=2", 1), (5, "GET", None, 3),
    )
    new.write.parquet(f"{workdir}/new")
    seen, new = spark.read.parquet(f"{workdir}/seen"), spark.read.parquet(f"{workdir}/new")
    kept = dedup_requests(new, seen)
    assert sorted(r["request_id"] for r in kept.collect()) == [3, 4, 5]
    assert "BroadcastHashJoin [fingerprint" in plan(kept)
    # Made-up limits, so that small tables are treated like large ones.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        kept = dedup_requests(new, seen)
        assert "might_contain" in plan(kept)
        assert sorted(r["request_id"] for r in kept.collect()) == [3, 4, 5]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_stream_emits_each_get_once_over_batches_and_restarts(spark, workdir):
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    os.makedirs(landing)
    requests(spark).write.parquet(f"{landing}/crawl_requests.parquet")
    pieces = [
        [(1, "GET", "https://shop/a", 5), (2, "GET", "https://shop/a#x", 3), (3, "POST", "https://shop/a", 1)],
        [(4, "GET", "https://shop/a", 1), (5, "GET", "https://shop/b", 9), (6, "POST", "https://shop/a", 1)],
        [(7, "GET", "https://shop/b", 1), (8, "GET", "https://shop/c", 2), (9, "GET", "https://shop/c", 2)],
    ]
    for i, piece in enumerate(pieces[:2]):
        # One file each, so that a piece is one micro-batch.
        requests(spark, *piece).coalesce(1).write.parquet(f"{landing}/crawl_requests-{i}.parquet")
    jobs.stream_request_dedup(spark, landing, landing, out, files_per_trigger=1)
    requests(spark, *pieces[2]).write.parquet(f"{landing}/crawl_requests-2.parquet")
    for _ in range(2):
        jobs.stream_request_dedup(spark, landing, landing, out)
    assert sorted(r["request_id"] for r in jobs.read_emitted_requests(spark, out).collect()) == [2, 3, 5, 6, 8]

    # A run that stopped after writing its last batch, but before noting it as done, repeats that batch.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    jobs.stream_request_dedup(spark, landing, landing, out)
    assert os.path.exists(f"{commits}/{last}")
    assert sorted(r["request_id"] for r in jobs.read_emitted_requests(spark, out).collect()) == [2, 3, 5, 6, 8]
