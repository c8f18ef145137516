"""Link discovery on made-up index, listing and product pages."""

from __future__ import annotations

import json

import pytest

import shops as S
from shelfwise.operators import links as L
from shelfwise.plans.catalogue import shop_fields
from shelfwise.profiles import with_profile

DK, DE, UK = "https://dk.test.example", "https://de.test.example", "https://uk.test.example"


@pytest.fixture(scope="module")
def crawl(spark):
    de_index = ('<div class="crossroad-brands"><ul class="reset"><li><a href="/bä-bä/">Bä</a>'
                '<li><a href="/zona/">Zona</a></ul></div>')
    uk_index = ('<ul><li><a class="az-brands__list-letter-group-brand-item-link" href="/b/acme-labs/1016"> Acme Labs </a>'
                '<li><a class="az-brands__list-letter-group-brand-item-link" href="/b/bä/1020">Bä</a></ul>')
    brand_page = '<html><script>var d = {"page":"brand","category": [563], "x": [1]};</script></html>'
    empty_cat = '<html><script>var d = {"category": [], "x": [7]};</script></html>'
    grid = ('<div class="ProductList__Grid-sc-3z"><div class="tile"><a class="ProductItem__AnchorOverlay-sc-1wmia3i-1 q" href="/a/x-1"></a>'
            '<div class="tile"><a class="ProductItem__AnchorOverlay-sc-1wmia3i-1 q"></a>'
            '<div class="tile"><a class="ProductItem__AnchorOverlay-sc-1wmia3i-1 q" href="/a/y%20z"></a></div>'
            '<a class="paging__link" data-js-tracking-value="next" href="?page=2">next</a>')
    last = ('<div class="ProductList__Grid-sc-3z"></div>'
            '<a class="paging__link paging__link--hidden" data-js-tracking-value="next">next</a>')
    variants = ('<div data-js="productPage:variants:truncate"><ul class="product-page__variants-list">'
                '<li><a href="/a-1">1</a></li><li><a href="/a-2">2</a></li><li><span>none</span></li></ul></div>')
    product = S.dk_page(brand="B", title=["T"], current="1 kr.") .replace("</body>", variants + "</body>")
    de_list = {"listing": {"products": [{"url": "/p/one/p-1/"}, {"name": "no url"}, {"url": "/p/one/p-1/"}],
                           "currentPage": 1, "numberOfPages": 3}}
    uk_list = {"products": [{"code": "11", "url": "/x/p/11"}, {"url": "/x/p/12"}], "pagination": {"currentPage": 0, "totalPages": 1}}
    rows = [
        (1, 1, "de", "brand_index", f"{DE}/marken/", 200, de_index),
        (2, 2, "uk", "brand_index", f"{UK}/brands", 200, uk_index),
        (3, 3, "de", "brand_page", f"{DE}/bä-bä/", 200, brand_page),
        (4, 4, "de", "brand_page", f"{DE}/zona/", 200, empty_cat),
        (5, 5, "dk", "listing", f"{DK}/hud?sort=name_asc&pagesize=36&page=1", 200, grid),
        (6, 6, "dk", "listing", f"{DK}/hud?sort=name_asc&pagesize=36&page=2", 200, last),
        (7, 7, "de", "listing", f"{DE}/api/listing/v2", 200, de_list),
        (8, 8, "uk", "listing", f"{UK}/api/v2/search?currentPage=0&categoryCode=x", 200, uk_list),
        (9, 9, "dk", "product", f"{DK}/a-10", 200, product),
        (10, 10, "dk", "product", f"{DK}/a-2", 200, product),
        (11, 11, "de", "listing", f"{DE}/api/listing/v2", 200, '{"listing": {"products": [{"url": "/t'),
    ]
    reqs = [(r[1], r[2], r[3], "GET", r[4], None, None, 0, None) for r in rows]
    reqs[2] = (3, "de", "brand_page", "GET", f"{DE}/bä-bä/", None, 1, 0, (None, "bä-bä", None, None, None))
    reqs[6] = (7, "de", "listing", "POST", f"{DE}/api/listing/v2",
               json.dumps({"urlPart": "bä-bä", "pageSize": 24, "filterString": "1-3-563"}), 3, 0, None)
    reqs[9] = (10, "dk", "product", "GET", f"{DK}/a-2", None, 9, 1, (None, None, None, None, True))
    return S.responses(spark, rows), S.requests(spark, reqs), S.profiles(spark)


def test_brand_links(crawl):
    responses, _, profiles = crawl
    got = sorted(tuple(r) for r in L.brand_links(responses, profiles).collect())
    assert got == [
        (1, 0, "de", f"{DE}/bä-bä/", "bä-bä", None, None),
        (1, 1, "de", f"{DE}/zona/", "zona", None, None),
        (2, 0, "uk", f"{UK}/b/acme-labs/1016", None, "Acme Labs", "acme-labs/1016"),
        (2, 1, "uk", f"{UK}/b/bä/1020", None, "Bä", "bä/1020"),
    ]


def test_listing_requests(crawl):
    responses, requests, profiles = crawl
    got = {(r["profile"], r["parent_seq"], r["pos"]): r for r in L.listing_requests(responses, requests, profiles).collect()}
    assert got[("dk", None, 0)]["url"] == f"{DK}/hud?sort=name_asc&pagesize=36&page=1"
    de = got[("de", 3, 0)]
    assert de["method"] == "POST" and de["url"] == f"{DE}/api/listing/v2"
    assert json.loads(de["request_body"]) == {"urlPart": "bä-bä", "pageSize": 24, "filterString": "1-3-563"}
    assert ("de", 4, 0) not in got  # an empty category list gives no request
    assert got[("uk", 2, 0)]["url"] == (
        f"{UK}/api/v2/search?fields=FULL&currentPage=0&pageSize=60&categoryCode=acme-labs%2F1016&lang=en_GB&curr=GBP"
    )


def test_grid_anchors_keep_positions(crawl):
    responses, _, profiles = crawl
    got = sorted(tuple(r) for r in L.product_links_html(L.dk_listings(responses), profiles).collect())
    assert got == [(5, 0, f"{DK}/a/x-1"), (5, 2, f"{DK}/a/y%20z")]


def test_json_listing_items(crawl):
    responses, _, profiles = crawl
    got = sorted(tuple(r) for r in L.product_links_json(responses, profiles).collect())
    assert got == [
        (7, 0, "de", f"{DE}/p/one/p-1/"),
        (7, 2, "de", f"{DE}/p/one/p-1/"),
        (8, 0, "uk", f"{UK}/api/v2/products/11?fields=FULL&lang=en_GB&curr=GBP"),
    ]


def test_variant_links_skip_own_url_and_variant_pages(spark, crawl):
    responses, requests, profiles = crawl
    dk = shop_fields(responses, requests, profiles, "dk")
    dk = with_profile(dk.drop("retailer_locale", "retailer_locale_name"), profiles, ["base_url"])
    got = sorted(tuple(r) for r in L.variant_links(dk, requests).collect())
    # '/a-1' is contained in '/a-10' and skipped; page 10 was itself a variant request
    assert got == [(9, 1, f"{DK}/a-2")]


def test_next_pages(crawl):
    responses, requests, _ = crawl
    got = {r["parent_seq"]: r for r in L.next_page_requests(L.dk_listings(responses), responses, requests).collect()}
    assert set(got) == {5, 7}
    assert got[5]["url"] == f"{DK}/hud?sort=name_asc&pagesize=36&page=2" and got[5]["page"] == 2
    assert json.loads(got[7]["request_body"])["filterString"] == "2-3-563"
