"""Each landed file is processed once, however many land after it."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwise.plans.catalogue import parsed_shop_fields, shop_fields
from shelfwise.profiles import shop_profiles
from shelfwise.sources.increments import derived


def land(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_a_further_file_is_the_only_one_read(spark, workdir):
    table, store, read = f"{workdir}/numbers.parquet", f"{workdir}/store", []

    def squares(rows):
        read.append(sorted(os.path.basename(f) for f in rows.inputFiles()))
        return rows.select("id", (F.col("id") * F.col("id")).alias("square"))

    def put(name, first, last):
        spark.range(first, last).toPandas().to_parquet(os.path.join(table, name))

    def results():
        return sorted(r["square"] for r in derived(spark, table, store, squares).collect())

    os.makedirs(table)
    put("a.parquet", 0, 3)
    put("b.parquet", 3, 5)
    assert results() == [0, 1, 4, 9, 16] and results() == [0, 1, 4, 9, 16]
    put("c.parquet", 5, 7)
    assert results() == [0, 1, 4, 9, 16, 25, 36]
    assert read == [["a.parquet", "b.parquet"], ["c.parquet"]]

    # A changed file takes those along that were processed with it; the others stay.
    put("a.parquet", 10, 12)
    assert results() == [9, 16, 25, 36, 100, 121]
    os.remove(f"{table}/c.parquet")
    assert results() == [9, 16, 100, 121]
    assert read[2:] == [["a.parquet", "b.parquet"]]


def test_unfinished_parts_are_ignored_and_the_last_of_two_writers_counts(spark, workdir):
    table, store = f"{workdir}/numbers.parquet", f"{workdir}/store"
    spark.range(4).coalesce(1).write.parquet(table)
    assert derived(spark, table, store, lambda rows: rows).count() == 4
    part = next(p for p in os.listdir(store) if p != "none")
    # A made-up run that stopped before its manifest, and one that processed the same file at the same time.
    shutil.copytree(f"{store}/{part}/rows", f"{store}/9-stopped/rows")
    shutil.copytree(f"{store}/{part}", f"{store}/9-twin")
    files = spark.read.parquet(f"{store}/{part}/files").withColumn("part", F.lit("9-twin"))
    shutil.rmtree(f"{store}/9-twin/files")
    files.write.parquet(f"{store}/9-twin/files")
    spark.range(1).write.parquet(f"{table}/more")
    rows = derived(spark, table, store, lambda rows: rows)
    assert sorted(r["id"] for r in rows.collect()) == [0, 0, 1, 2, 3]
    assert any("9-twin" in f for f in rows.inputFiles()) and not any(part in f for f in rows.inputFiles())


def test_landing_a_file_parses_only_its_pages(spark, sf0001, workdir):
    pages = pq.read_table(f"{sf0001}/crawl_responses.parquet")
    for name in ("crawl_requests", "shop_profiles"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{workdir}/{name}.parquet")
    landed, half = f"{workdir}/crawl_responses.parquet", len(pages) // 2
    land(landed, "first.parquet", pages.slice(0, half))
    before = {p: set(parsed_shop_fields(spark, workdir, p).inputFiles()) for p in ("dk", "de", "uk")}
    land(landed, "second.parquet", pages.slice(half))
    requests = spark.read.parquet(f"{sf0001}/crawl_requests.parquet")
    late = set(pages.slice(half)["seq"].to_pylist())
    for profile, old in before.items():
        fields = parsed_shop_fields(spark, workdir, profile)
        files = set(fields.inputFiles())
        assert old < files
        added = [f for f in files - old if "crawl_requests" not in f]
        assert {r["seq"] for r in spark.read.parquet(*added).select("seq").collect()} <= late
        whole = shop_fields(spark.read.parquet(landed), requests, shop_profiles(spark, sf0001), profile)
        assert fields.columns == whole.columns
        assert fields.exceptAll(whole).count() == whole.exceptAll(fields).count() == 0
