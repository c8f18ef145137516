"""The daily workflow: shops run independently, statuses go to the ledger, SQL sees the output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import shelfwise.plans.catalogue as catalogue
from shelfwise.plans.fields import product_names


def test_failed_shop_does_not_block_others(spark, sf001, workdir, monkeypatch):
    real = catalogue.run_shop_job

    def flaky(spark_, data_root, profile, *args, **kwargs):
        if profile == "de":
            raise RuntimeError("made-up failure for the test")
        return real(spark_, data_root, profile, *args, **kwargs)

    monkeypatch.setattr(catalogue, "run_shop_job", flaky)
    listing = catalogue.all_shops_catalogue_job(spark, sf001, out_root=workdir, table="workflow_test_details")
    shops = {r["retailer_locale_name"] for r in listing.select("retailer_locale_name").distinct().collect()}
    names = {r["profile"]: r["retailer_locale_name"] for r in spark.read.parquet(f"{sf001}/shop_profiles.parquet").collect()}
    assert shops == {names["dk"], names["uk"]}

    ledger = spark.read.parquet(os.path.join(workdir, "ledger"))
    final = {
        r["job_name"].split("-")[0]: r["status"]
        for r in ledger.filter(F.col("status") != "RUNNING").collect()
    }
    assert sorted(final.values()) == ["FAILED", "SUCCEEDED", "SUCCEEDED"]
    assert ledger.filter(F.col("status") == "RUNNING").count() == 3

    sql = spark.sql("SELECT DISTINCT retailer_locale_name AS r FROM workflow_test_details").collect()
    assert {r["r"] for r in sql} == shops


def test_workflow_with_no_accepted_pages_leaves_empty_tables(spark, sf001, workdir, monkeypatch):
    monkeypatch.setattr(catalogue, "run_shop_job", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("made-up")))
    listing = catalogue.all_shops_catalogue_job(spark, sf001, out_root=workdir, table="workflow_empty_details")
    assert listing.count() == 0
    assert listing.columns == ["retailer_locale", "retailer_locale_name", "brand_name", "product_name", "product_url", "scrape_date"]


def test_shops_are_parsed_at_the_same_time(spark, sf001, monkeypatch):
    from threading import Barrier

    real, together = catalogue.parsed_shop_fields, Barrier(3, timeout=60)

    def waiting(*args):
        together.wait()
        return real(*args)

    monkeypatch.setattr(catalogue, "parsed_shop_fields", waiting)
    names = product_names(spark, sf001)
    assert {r["profile"] for r in names.select("profile").distinct().collect()} == {"dk", "de", "uk"}
