"""Order-dependent reports against brute-force Python on random made-up fetch logs.

Small block and bucket sizes force the carried state across blocks and buckets to be used.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import bag
from shelfwise.operators.reports import late_arrivals, ordered_changes

T0 = dt.datetime(2026, 11, 1)


def fetch_log(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        # mostly in order, some rows hours or days late, some equal times
        lag = rnd.choice([0, 0, 0, 0, 30, 5000, 90000])
        at = T0 + dt.timedelta(seconds=seq * 600 - lag)
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c"])  # one item holds most rows
        price = rnd.choice(["9.99", "9.99", "8.50", "N/A"])
        rows.append((seq, "dk", at, key, price))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_late_arrivals_match_running_maximum(spark, seed):
    rows = fetch_log(seed)
    df = spark.createDataFrame(rows, "seq bigint, profile string, fetched_at timestamp, item string, price string")
    got = bag(late_arrivals(df, block_size=16).collect())
    want, m = [], None
    for seq, profile, at, _, _ in sorted(rows):
        if m is not None and (m - at).total_seconds() > 3600:
            want.append((seq, profile, at, int((m - at).total_seconds() // 1)))
        m = at if m is None else max(m, at)
    assert got == bag(want)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_price_changes_between_fetches(spark, seed):
    rows = fetch_log(seed)
    df = spark.createDataFrame(rows, "seq bigint, profile string, fetched_at timestamp, item string, price string")
    got = bag(ordered_changes(df, ["item"], "price", bucket_seconds=1800).select("item", "seq", "prev_value", "value").collect())
    want = []
    for item in {r[3] for r in rows}:
        prev, first = None, True
        for seq, _, at, _, price in sorted((r for r in rows if r[3] == item), key=lambda r: (r[2], r[0])):
            if first or price != prev:
                want.append((item, seq, None if first else prev, price))
            prev, first = price, False
    assert got == bag(want)
