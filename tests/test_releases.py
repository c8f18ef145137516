"""Readers see a retailer's day as it was before a release or after it, in all tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, spark_rows
from shelfwise.plans import snapshot
from shelfwise.schemas import DETAILS_COLUMNS, DETAILS_SCHEMA
from shelfwise.sources.catalog import register_release
from shelfwise.sources.releases import read_released, release, release_name


def details(spark, *rows):
    """Made-up details rows from ``(retailer, day, name)``."""
    values = [tuple({"retailer_locale_name": r, "scrape_date": d, "product_name": n}.get(c, "x") for c in DETAILS_COLUMNS) for r, d, n in rows]
    return spark.createDataFrame(values, DETAILS_SCHEMA)


def seen(spark, root, table="details"):
    rows = read_released(spark, root, table, DETAILS_SCHEMA)
    assert rows.columns == DETAILS_COLUMNS
    return sorted((r["retailer_locale_name"], r["scrape_date"], r["product_name"]) for r in rows.collect())


def test_a_run_stopped_between_two_tables_changes_nothing(spark, workdir):
    assert seen(spark, workdir) == []
    old = [("O'Neil's 100%", "2026-11-01", "a"), ("B", "2026-11-01", "b")]
    release(spark, workdir, {"details": details(spark, *old), "list": details(spark, *old)}, details(spark, *old))
    new = details(spark, ("B", "2026-11-01", "c"), ("B", "2026-11-02", "d"))
    broken = new.selectExpr("*", "raise_error('made-up failure') as price2").drop("price").withColumnRenamed("price2", "price")
    with pytest.raises(Exception, match="made-up failure"):
        release(spark, workdir, {"details": new, "list": broken}, new)
    assert seen(spark, workdir) == seen(spark, workdir, "list") == sorted(old)
    release(spark, workdir, {"details": new, "list": new}, [("B", "2026-11-01"), ("B", "2026-11-02"), ("O'Neil's 100%", "2026-11-01")])
    assert seen(spark, workdir) == seen(spark, workdir, "list") == [("B", "2026-11-01", "c"), ("B", "2026-11-02", "d")]


def test_the_sql_table_gains_only_what_was_released(spark, workdir):
    name = "test_released_details"

    def days():
        return sorted(tuple(r) for r in spark.sql(f"SELECT retailer_locale_name, scrape_date, product_name FROM {name}").collect())

    first = [("O'Neil's 100%", "2026-11-01", "a"), ("B", "2026-11-01", "b")]
    release(spark, workdir, {"details": details(spark, *first)}, details(spark, *first))
    register_release(spark, workdir, name)
    assert days() == sorted(first)
    release(spark, workdir, {"details": details(spark, ("A", "2026-11-02", "unseen"))}, [("A", "2026-11-02")])
    started = release_name()
    release(spark, workdir, {"details": details(spark, ("B", "2026-11-01", "c"))}, [("B", "2026-11-01"), ("O'Neil's 100%", "2026-11-01")])
    register_release(spark, workdir, name, since=started)
    assert days() == [("B", "2026-11-01", "c")]
    register_release(spark, workdir, name)
    assert days() == [("A", "2026-11-02", "unseen"), ("B", "2026-11-01", "c")]


def test_broken_days_are_held_back(spark, sf001, workdir):
    assert spark_rows(snapshot.guarded_publish_job(spark, sf001)) == duckdb_rows(sf001, snapshot.GUARDED_PUBLISH_SQL)
    base = [("A", "2026-11-01", str(i)) for i in range(4)]
    few = details(spark, ("A", "2026-11-02", "1"))
    products = details(spark, *base).withColumn("product_url", F.col("product_name"))
    assert snapshot.judged_days(products, few).first()["reason"] == "too few products"
    lost = details(spark, ("A", "2026-11-02", "1")).replace("x", "N/A", ["price"])
    assert snapshot.judged_days(details(spark, *base), lost).first()["reason"] == "a column went missing"
    assert snapshot.judged_days(details(spark, *base), details(spark, ("A", "2026-11-01", ""))).first()["reason"] is None
