"""Approximate snapshot reports checked against exact answers within their stated tolerances."""

from __future__ import annotations

import math

import pytest

from helpers import duckdb_rows
from shelfwise.plans import snapshot


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_products_within_tolerance(spark, folder):
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_rows(folder, f"""
            SELECT retailer_locale_name, scrape_date, count(DISTINCT product_url)
            FROM ({snapshot.SNAPSHOT_UPSERT_SQL}) GROUP BY ALL""")
    }
    got = {(r[0], r[1]): r[2] for r in snapshot.approx_distinct_products(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_price_quantiles_within_rank_tolerance(spark, folder):
    rows = duckdb_rows(folder, f"""
        WITH s AS ({snapshot.SNAPSHOT_UPSERT_SQL})
        SELECT retailer_locale_name, product_category,
               CAST(CASE WHEN sale = 'Y' THEN CASE WHEN regexp_matches(sale_price, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$')
                                                  THEN TRY_CAST(sale_price AS DECIMAL(12,2)) END
                         ELSE CASE WHEN regexp_matches(price, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$')
                                   THEN TRY_CAST(price AS DECIMAL(12,2)) END END AS DOUBLE) AS p
        FROM s""")
    groups: dict = {}
    for r, c, p in rows:
        if p is not None:
            groups.setdefault((r, c), []).append(p)
    got = {(r[0], r[1]): r for r in snapshot.price_quantiles_by_category(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (key, col, v)
