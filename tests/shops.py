"""Builders of small landed crawl tables for shop tests. All pages and documents are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)
CONTEXT = T.StructType(
    [
        T.StructField("brand_name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("is_variant", T.BooleanType()),
    ]
)
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("request_body", T.StringType()),
        T.StructField("parent_request_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("context", CONTEXT),
        T.StructField("queued_at", T.TimestampType()),
    ]
)
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("retailer_locale", T.StringType()),
        T.StructField("retailer_locale_name", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("listing_page_size", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("seed_urls", T.ArrayType(T.StringType())),
    ]
)

T0 = dt.datetime(2026, 11, 30, 8, 0, 0)


def profiles(spark):
    rows = [
        ("dk", "Nordva", "Nordva DK", "https://dk.test.example", 36, "DKK", "da", ["https://dk.test.example/hud"]),
        ("de", "Lindo", "Lindo DE", "https://de.test.example", 24, "EUR", "de", ["https://de.test.example/marken/"]),
        ("uk", "Tally", "Tally UK", "https://uk.test.example", 60, "GBP", "en", ["https://uk.test.example/brands"]),
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def body(x) -> bytes | None:
    if x is None or isinstance(x, bytes):
        return x
    if isinstance(x, (dict, list)):
        x = json.dumps(x)
    return x.encode("utf-8")


def responses(spark, rows):
    """rows: (seq, request_id, profile, kind, url, status, body)."""
    out = [
        (seq, rid, prof, kind, url, status, T0 + dt.timedelta(minutes=seq), body(b))
        for seq, rid, prof, kind, url, status, b in rows
    ]
    return spark.createDataFrame(out, RESPONSE_SCHEMA)


def requests(spark, rows):
    """rows: (request_id, profile, kind, method, url, body, parent, pos, context-tuple-or-None)."""
    out = [r + (T0,) for r in rows]
    return spark.createDataFrame(out, REQUEST_SCHEMA)


def dk_page(brand=None, title=(), before=None, current=None, action="Læg i kurv", rating=None, based_on=None,
            crumbs=(), tags=None, label=None, sections=()):
    parts = ["<!DOCTYPE html><html><head><script>var t = \"</p><br>\";</script></head><body>"]
    if crumbs:
        parts.append('<div class="Breadcrumbs__Items-sc-1">' + " &gt; ".join(
            f'<a href="/c{i}"><span>{c}</span></a>' if c is not None else f'<a href="/c{i}"></a>'
            for i, c in enumerate(crumbs)) + "</div>")
    if brand is not None:
        parts.append(f'<div class="PageTitleNameRenderer__Brand-sc-ohshxm-1"><a href="/b">{brand}</a></div>')
    parts.append('<h1 class="PageTitleNameRenderer__Title-sc-ohshxm-2 x">' + "".join(f"<span>{t}</span>" for t in title) + "</h1>")
    parts.append('<div class="Price-sc-77x">')
    if before is not None:
        parts.append(f'<span class="HorizontalPriceModule__StyledPriceBefore-sc-1">{before}</span>')
    if current is not None:
        parts.append(f'<span class="HorizontalPriceModule__StyledPrice-sc-93lexh-0 x">{current}</span>')
    parts.append("</div>")
    if action is not None:
        parts.append(f'<div class="PDPProductActionRenderer__StyledProductActionRenderer-sc-1puad6u-0"><button><span>{action}</span></button></div>')
    if rating is not None:
        parts.append(f'<div id="anchorReviews"><div class="ratingOverview__AverageRating-sc-9a"><b>{rating}</b></div>'
                     f'<div class="ratingOverview__BasedOn-sc-9b">{based_on}</div></div>')
    if tags is not None:
        parts.append('<div class="Highlights__HighlightContainer-sc-1">' + "".join(
            f'<div class="Tag__Wrapper-sc-2">{t}</div>' for t in tags) + "</div>")
    if label is not None:
        parts.append(f'<span class="selection__current-text">{label}</span>')
    for title_, inner in sections:
        parts.append(f'<div class="ProductAccordionItem__Accordion-sc-5t"><p class="Text__TextElement-sc-5u">{title_}</p>{inner}</div>')
    parts.append("</body></html>")
    return "".join(parts)


def de_page(primary, secondary, variants, state, picker="color", crumbs=("Start", " Parfum "), selected="50 ml",
            description="&lt;p&gt;Soft &amp; \\\"light\\\"&lt;/p&gt;"):
    """variants: ids; state: dict id -> dict of variant fields (serialised compactly)."""
    items = "".join(
        f'<li data-testid="color-picker-item-{i}"><a id="pd-variant-x-{v}" href="#">{v}</a></li>' for i, v in enumerate(variants)
    ) if picker == "color" else ""
    tiles = ('<div id="pdVariantsTile"><ul>' + "".join(f'<li><a id="pd-variant-{v}">{v}</a></li>' for v in variants)
             + "</ul></div>") if picker == "size" else ""
    hidden = f'<input type="hidden" name="productId" value="{variants[0]}">' if picker == "hidden" else ""
    cache = {f"Variant:{k}": v for k, v in state.items()}
    blob = json.dumps({"description": "PLACEHOLDER", "aggregateRating": {"ratingValue": 4.5, "ratingCount": 12}, "cache": cache},
                      separators=(",", ":")).replace('"PLACEHOLDER"', '"' + description + '"')
    return (
        "<!doctype html><html><body>"
        '<div class="styled__BreadcrumbWrapper-sc-8k">'
        + "".join(f'<a class="styled__BreadcrumbLink-sc-8l" href="/">{c}</a>' for c in crumbs)
        + "</div>"
        f'<h1><span class="sc-3sotvb-4 a">{primary}</span><span class="sc-3sotvb-5 b">{secondary}</span></h1>'
        f'<div id="pdSelectedVariant"><div class="ihLyFa"><span>{selected}</span></div></div>'
        f"<ul>{items}</ul>{tiles}<form>{hidden}</form>"
        f'<script id="__APOLLO_STATE__" type="application/json">{blob}</script></body></html>'
    )
