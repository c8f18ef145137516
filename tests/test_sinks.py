"""Staging CSV, partitioned publishing and the SQL catalogue on small made-up rows."""

from __future__ import annotations

import glob
import os

from helpers import spark_rows
from shelfwise.schemas import DETAILS_COLUMNS, DETAILS_SCHEMA, STAGED_COLUMNS, STAGED_SCHEMA
from shelfwise.sources.catalog import register_catalog, table_location, qualified, refresh_catalog
from shelfwise.sources.snapshot import publish, read_published
from shelfwise.sources.staging import read_staging_csv, write_staging_csv

ODD_TEXTS = ["N/A", "", "  padded  ", 'say "hi", then', "line one\nline two\r\nthree", "Ærø café ✓", ",", '"']


def staged_rows(spark, day="2026-11-30", retailer="Nordva DK"):
    rows = []
    for i, text in enumerate(ODD_TEXTS):
        vals = {c: text for c in DETAILS_COLUMNS}
        vals.update(retailer_locale_name=retailer, scrape_date=day)
        rows.append((i, 0, *[vals[c] for c in DETAILS_COLUMNS]))
    return spark.createDataFrame(rows + rows[:2], STAGED_SCHEMA)  # repeated rows stay repeated


def test_staging_csv_round_trip_keeps_every_text(spark, workdir):
    df = staged_rows(spark)
    path = os.path.join(workdir, "staging")
    write_staging_csv(df, path)
    back = read_staging_csv(spark, path)
    assert back.columns == STAGED_COLUMNS
    assert spark_rows(back) == spark_rows(df)
    for part in glob.glob(f"{path}/*.csv"):
        with open(part, "rb") as fh:
            head = fh.read(3)
        assert head == b"\xef\xbb\xbf" or os.path.getsize(part) == 0, part
    write_staging_csv(df, path)  # append mode: a second write adds rows
    assert read_staging_csv(spark, path).count() == 2 * df.count()


def test_publish_replaces_only_touched_days(spark, workdir):
    root = os.path.join(workdir, "details")
    a = staged_rows(spark, "2026-11-29").select(*DETAILS_COLUMNS)
    b = staged_rows(spark, "2026-11-30").select(*DETAILS_COLUMNS)
    publish(a.unionByName(b), root)
    publish(b.limit(3), root)
    back = read_published(spark, root, DETAILS_SCHEMA)
    assert back.columns == DETAILS_COLUMNS
    counts = {r["scrape_date"]: r["count"] for r in back.groupBy("scrape_date").count().collect()}
    assert counts == {"2026-11-29": a.count(), "2026-11-30": 3}


def test_catalogue_follows_new_days_and_new_roots(spark, workdir):
    first, second = os.path.join(workdir, "one"), os.path.join(workdir, "two")
    publish(staged_rows(spark, "2026-11-29").select(*DETAILS_COLUMNS), first)
    register_catalog(spark, first, "test_details_catalogue")
    publish(staged_rows(spark, "2026-11-30").select(*DETAILS_COLUMNS), first)
    refresh_catalog(spark, "test_details_catalogue")
    n = spark.sql("SELECT count(DISTINCT scrape_date) AS d FROM test_details_catalogue").first()["d"]
    assert n == 2
    publish(staged_rows(spark, "2026-12-01").select(*DETAILS_COLUMNS), second)
    register_catalog(spark, second, "test_details_catalogue")
    assert table_location(spark, "test_details_catalogue") == qualified(spark, second)
    days = [r["scrape_date"] for r in spark.sql("SELECT DISTINCT scrape_date FROM test_details_catalogue").collect()]
    assert days == ["2026-12-01"]
