"""Product families and day-by-day catalogues on small made-up crawls."""

from __future__ import annotations

import datetime as dt

import shops as S
from pyspark.sql import functions as F
from shelfwise.plans.catalogue import dk_catalogue_job, incremental_catalogue_job
from shelfwise.streaming.jobs import stream_details_job

DK = "https://dk.test.example"


def _page(name, hrefs=()):
    items = "".join(f'<li><a href="{h}">x</a></li>' for h in hrefs)
    variants = f'<div data-js="productPage:variants:truncate"><ul class="product-page__variants-list">{items}</ul></div>'
    return S.dk_page(brand="B", title=[name], current="1 kr.").replace("</body>", (variants if hrefs else "") + "</body>")


def _land(spark, folder, rows, days):
    pages = [(seq, seq, "dk", "product", url, 200, text) for seq, url, text in rows]
    day = F.element_at(F.create_map(*(F.lit(x) for pair in days.items() for x in pair)), F.col("seq").cast("int"))
    S.responses(spark, pages).withColumn("fetched_at", day).write.mode("append").parquet(f"{folder}/crawl_responses.parquet")
    requests = [(seq, "dk", "product", "GET", url, None, None, 0, None) for seq, url, _ in rows]
    S.requests(spark, requests).write.mode("append").parquet(f"{folder}/crawl_requests.parquet")


def test_a_new_day_is_built_alone_and_an_emptied_day_is_cleared(spark, workdir):
    out = f"{workdir}/out"
    S.profiles(spark).write.parquet(f"{workdir}/shop_profiles.parquet")
    first, second = dt.datetime(2026, 11, 1, 9), dt.datetime(2026, 11, 2, 9)

    def run():
        rows = incremental_catalogue_job(spark, workdir, out, table="test_by_day").collect()
        return sorted((str(r["scrape_date"]), r["product_name"]) for r in rows)

    def files(day):
        return set(spark.read.parquet(f"{out}/details").where(F.col("scrape_date") == day).select("_metadata.file_name").distinct().toPandas()["file_name"])

    _land(spark, workdir, [(1, f"{DK}/p/a", _page("Old")), (2, f"{DK}/p/broken", b"\xff")], {1: first, 2: first})
    assert run() == [("2026-11-01", "B Old")]
    before = files("2026-11-01")
    _land(spark, workdir, [(3, f"{DK}/p/a", _page("New"))], {3: second})
    assert run() == [("2026-11-01", "B Old"), ("2026-11-02", "B New")]
    assert files("2026-11-01") == before
    assert spark.table("test_by_day").select("scrape_date").distinct().count() == 2
    assert spark.read.parquet(f"{out}/rejects").select(F.col("scrape_date").cast("string"), "seq").collect() == [("2026-11-01", 2)]
    # The first day's pages are landed anew, all unreadable: its products go, the second day stays.
    kept = spark.read.parquet(f"{workdir}/crawl_responses.parquet").where("seq > 1").toPandas()
    spark.createDataFrame(kept, S.RESPONSE_SCHEMA).write.mode("overwrite").parquet(f"{workdir}/crawl_responses.parquet")
    spark.catalog.refreshByPath(workdir)
    assert run() == [("2026-11-02", "B New")]
    spark.sql("DROP TABLE test_by_day")


def test_reruns_replace_the_day_and_restarts_keep_the_run_date(spark, workdir):
    S.profiles(spark).write.parquet(f"{workdir}/shop_profiles.parquet")
    _land(spark, workdir, [(1, f"{DK}/p/a", _page("Old"))], {1: dt.datetime(2026, 11, 1, 9)})
    out = f"{workdir}/out"
    assert dk_catalogue_job(spark, workdir, "2026-11-01", out).count() == 1
    assert stream_details_job(spark, workdir, f"{workdir}/stream").count() == 1
    _land(spark, workdir, [(2, f"{DK}/p/b", _page("New"))], {2: dt.datetime(2026, 11, 2, 9)})
    streamed = stream_details_job(spark, workdir, f"{workdir}/stream").collect()
    assert sorted((str(r["scrape_date"]), r["product_url"][-1]) for r in streamed) == [("2026-11-01", "a"), ("2026-11-01", "b")]
    bad = [(3, 3, "dk", "product", f"{DK}/p/a", 200, b"\xff")]
    S.responses(spark, bad).write.mode("overwrite").parquet(f"{workdir}/crawl_responses.parquet")
    spark.catalog.refreshByPath(workdir)
    assert dk_catalogue_job(spark, workdir, "2026-11-01", out).count() == 0
