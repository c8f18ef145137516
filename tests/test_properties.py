"""Properties over the landed sf0.01 tables: every payload is accounted for, keys are unique,
operators are idempotent and independent of partitioning, and only HTML shops run Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from shelfwise.operators.details import first_per_product
from shelfwise.operators.requests import dedup_requests
from shelfwise.plans import catalogue
from shelfwise.plans.catalogue import parsed_shop_fields, shop_fields, shop_tables
from shelfwise.profiles import shop_profiles
from shelfwise.sources.responses import read_table


@pytest.mark.parametrize("profile", ["dk", "de", "uk"])
def test_every_payload_gives_rows_or_a_reject(spark, sf001, profile):
    tables = shop_tables(parsed_shop_fields(spark, sf001, profile), "2026-11-30")
    payloads = {
        r["seq"] for r in read_table(spark, sf001, "crawl_responses")
        .filter((F.col("profile") == profile) & (F.col("kind") == "product") & (F.col("status") == 200))
        .select("seq").collect()
    }
    accepted = {r["seq"] for r in tables.details.select("seq").distinct().collect()}
    rejected = {r["seq"] for r in tables.rejects.select("seq").collect()}
    assert accepted | rejected == payloads
    assert not accepted & rejected


def test_list_keys_are_unique(spark, sf001, workdir):
    listing = catalogue.all_shops_catalogue_job(spark, sf001, out_root=workdir)
    assert listing.count() == listing.select("retailer_locale_name", "product_url").distinct().count() > 0


def test_dedup_is_idempotent(spark, sf001):
    requests = read_table(spark, sf001, "crawl_requests")
    once = dedup_requests(requests).drop("fingerprint")
    twice = dedup_requests(once).drop("fingerprint")
    assert spark_rows(once) == spark_rows(twice)


def test_top_row_per_product_ignores_partitioning(spark, sf001):
    staged = read_table(spark, sf001, "staged_details")
    base = spark_rows(first_per_product(staged))
    for n in (1, 3, 17):
        assert spark_rows(first_per_product(staged.repartition(n))) == base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_html_shops_run_python(spark, sf001):
    responses = read_table(spark, sf001, "crawl_responses")
    requests = read_table(spark, sf001, "crawl_requests")
    profiles = shop_profiles(spark, sf001)
    plans = {p: _plan(shop_fields(responses, requests, profiles, p)) for p in ("dk", "de", "uk")}
    assert "MapInArrow" in plans["dk"] and "MapInArrow" in plans["de"]
    assert "MapInArrow" not in plans["uk"] and "Python" not in plans["uk"]


@pytest.mark.parametrize("n", [1, 3])
def test_limit_per_parent_keeps_n_smallest_positions(spark, sf001, n):
    import pyarrow.parquet as pq

    from shelfwise.operators.requests import limit_per_parent

    rows = pq.read_table(f"{sf001}/crawl_requests.parquet").to_pylist()
    by_parent: dict = {}
    for r in rows:
        if r["parent_request_id"] is not None:
            by_parent.setdefault(r["parent_request_id"], set()).add(r["pos"])
    keep = {p: sorted(v)[:n] for p, v in by_parent.items()}
    want = {r["request_id"] for r in rows if r["parent_request_id"] is None or r["pos"] in keep[r["parent_request_id"]]}
    got = {r["request_id"] for r in limit_per_parent(read_table(spark, sf001, "crawl_requests"), n).collect()}
    assert got == want


from hypothesis import given, settings
from hypothesis import strategies as st

PARAM = st.tuples(st.sampled_from(["a", "b", "page", "sort", "Q"]), st.sampled_from(["1", "2", "x", ""]))


@settings(max_examples=30, deadline=None)
@given(st.lists(PARAM, min_size=1, max_size=5, unique=True), st.randoms(), st.sampled_from(["", "#top", "#x?y=1"]))
def test_request_identity_ignores_query_order_and_fragment(spark, params, rnd, fragment):
    from pyspark.sql import functions as F

    from shelfwise.operators.requests import canonical_url

    query = [f"{k}={v}" for k, v in params]
    shuffled = list(query)
    rnd.shuffle(shuffled)
    urls = [f"https://s.example/Path/?{'&'.join(query)}", f"https://s.example/Path/?{'&'.join(shuffled)}{fragment}",
            f"https://s.example/path/?{'&'.join(query)}"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    a, b, lower = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert a == b
    assert a != lower  # path case still matters
