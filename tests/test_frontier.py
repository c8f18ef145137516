"""The crawl frontier on a small made-up crawl landed as tables in a folder."""

from __future__ import annotations

import os
from random import Random

import shops as S
from shelfwise.operators import reach
from shelfwise.plans.crawl import crawl_frontier_job
from shelfwise.session import written

DK = "https://dk.test.example"


def test_frontier_follows_landed_links_level_by_level(spark, workdir):
    grid = ('<div class="ProductList__Grid-sc-1"><a class="ProductItem__AnchorOverlay-sc-1wmia3i-1" href="/p/a-1"></a>'
            '<a class="ProductItem__AnchorOverlay-sc-1wmia3i-1" href="/p/b-2"></a>'
            '<a class="ProductItem__AnchorOverlay-sc-1wmia3i-1" href="/p/a-1"></a></div>')
    variants = ('<div data-js="productPage:variants:truncate"><ul class="product-page__variants-list">'
                '<li><a href="/p/a-1">1</a></li><li><a href="/p/a-3">3</a></li></ul></div>')
    page_a = S.dk_page(brand="B", title=["A"], current="1 kr.").replace("</body>", variants + "</body>")
    page_b = S.dk_page(brand="B", title=["B"], current="1 kr.")
    # the landed listing request has its query reordered and a fragment: the same request
    listing_url = f"{DK}/hud?page=1&sort=name_asc&pagesize=36#top"
    requests = [
        (1, "dk", "listing", "GET", listing_url, None, None, 0, None),
        (2, "dk", "product", "GET", f"{DK}/p/a-1", None, 1, 0, None),
        (3, "dk", "product", "GET", f"{DK}/p/b-2", None, 1, 1, None),
    ]
    responses = [
        (1, 1, "dk", "listing", listing_url, 200, grid),
        (2, 2, "dk", "product", f"{DK}/p/a-1", 200, page_a),
        (3, 3, "dk", "product", f"{DK}/p/b-2", 503, None),
        (4, 3, "dk", "product", f"{DK}/p/b-2", 200, page_b),
    ]
    profiles = S.profiles(spark).filter("profile = 'dk'")
    S.requests(spark, requests).write.parquet(os.path.join(workdir, "crawl_requests.parquet"))
    S.responses(spark, responses).write.parquet(os.path.join(workdir, "crawl_responses.parquet"))
    profiles.write.parquet(os.path.join(workdir, "shop_profiles.parquet"))

    got = sorted((r["depth"], r["kind"], r["url"]) for r in crawl_frontier_job(spark, workdir, crawls=("crawl",)).collect())
    assert got == [
        (0, "listing", f"{DK}/hud?sort=name_asc&pagesize=36&page=1"),
        (1, "listing", f"{DK}/hud?page=2&sort=name_asc&pagesize=36#top"),
        (1, "product", f"{DK}/p/a-1"),
        (1, "product", f"{DK}/p/b-2"),
        (2, "product", f"{DK}/p/a-3"),  # '/p/a-1' is the page's own URL; a-3 was never fetched
    ]


def test_a_long_listing_takes_few_rounds(spark, workdir, monkeypatch):
    n, rounds = 40, []
    monkeypatch.setattr(reach, "written", lambda table, name: rounds.append(name) or written(table, name))

    def url(page):
        return f"{DK}/hud?sort=name_asc&pagesize=36&page={page}"

    def grid(page):
        last = '<a data-js-tracking-value="next" class="paging__link--hidden"></a>' if page == n else ""
        return f'<div class="ProductList__Grid-sc-1"><a class="ProductItem__AnchorOverlay-sc-1wmia3i-1" href="/p/{page}"></a></div>{last}'

    pages = range(1, n + 1)
    S.requests(spark, [(i, "dk", "listing", "GET", url(i), None, None, 0, None) for i in pages]).write.parquet(f"{workdir}/crawl_requests.parquet")
    S.responses(spark, [(i, i, "dk", "listing", url(i), 200, grid(i)) for i in pages]).write.parquet(f"{workdir}/crawl_responses.parquet")
    S.profiles(spark).filter("profile = 'dk'").write.parquet(f"{workdir}/shop_profiles.parquet")
    got = {r["url"]: r["depth"] for r in crawl_frontier_job(spark, workdir, crawls=("crawl",)).collect()}
    assert got == {url(i): i - 1 for i in pages} | {f"{DK}/p/{i}": i for i in pages}
    assert len(rounds) <= 16


def test_depths_equal_a_plain_search(spark):
    random = Random(2)
    links = {(random.randrange(60), random.randrange(60)) for _ in range(70)} | {(i, i + 1) for i in range(100, 160)} | {(3, 100), (160, 100), (5, 5)}
    starts, expected, depth = {0, 1, 2, 3}, {}, 0
    level = starts
    while level:
        expected |= dict.fromkeys(level, depth)
        level, depth = {b for a, b in links if a in level} - expected.keys(), depth + 1
    frame = spark.createDataFrame(sorted(links), "parent int, child int")
    chains = frame.where("parent >= 100 or parent = 5")
    found = reach.depths(frame, spark.createDataFrame([(s,) for s in starts], "node int"), chains)
    assert {r["node"]: r["depth"] for r in found.collect()} == expected
