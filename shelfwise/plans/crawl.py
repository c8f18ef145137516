"""Crawl-level jobs over landed requests and responses: links, dedup, context, reports and
the level-by-level crawl frontier.

Every function takes ``(spark, root)`` with ``root`` holding ``crawl_requests``,
``crawl_responses`` and ``shop_profiles``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import links as L
from shelfwise.operators import reports as R
from shelfwise.operators import requests as Q
from shelfwise.operators.reach import depths
from shelfwise.plans.catalogue import parsed_shop_fields, parsed_shops
from shelfwise.profiles import shop_profiles, with_profile
from shelfwise.session import written
from shelfwise.sources.json_payloads import parse_json_payloads as _parse_json
from shelfwise.sources.responses import decode_responses as _decode
from shelfwise.sources.responses import read_table


def _tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "crawl_responses"),
        read_table(spark, root, "crawl_requests"),
        shop_profiles(spark, root),
    )


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    return _decode(read_table(spark, root, "crawl_responses"))


def parse_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _parse_json(read_table(spark, root, "crawl_responses"))


def brand_links(spark: SparkSession, root: str) -> DataFrame:
    responses, _, profiles = _tables(spark, root)
    return L.brand_links(responses, profiles)


def listing_requests(spark: SparkSession, root: str) -> DataFrame:
    responses, requests, profiles = _tables(spark, root)
    return L.listing_requests(responses, requests, profiles)


def product_links_html(spark: SparkSession, root: str) -> DataFrame:
    responses, _, profiles = _tables(spark, root)
    return L.product_links_html(L.dk_listings(responses), profiles)


def product_links_json(spark: SparkSession, root: str) -> DataFrame:
    responses, _, profiles = _tables(spark, root)
    return L.product_links_json(responses, profiles)


def variant_links(spark: SparkSession, root: str) -> DataFrame:
    _, requests, profiles = _tables(spark, root)
    dk = parsed_shop_fields(spark, root, "dk")
    dk = with_profile(dk.drop("retailer_locale", "retailer_locale_name"), profiles, ["base_url"])
    return L.variant_links(dk, requests)


def next_page_requests(spark: SparkSession, root: str) -> DataFrame:
    responses, requests, _ = _tables(spark, root)
    return L.next_page_requests(L.dk_listings(responses), responses, requests)


def unfetched_links(spark: SparkSession, root: str) -> DataFrame:
    responses, _, profiles = _tables(spark, root)
    return L.unfetched_links(responses, profiles)


def dedup_requests(spark: SparkSession, root: str) -> DataFrame:
    kept = Q.dedup_requests(read_table(spark, root, "crawl_requests"))
    return kept.select("request_id", "method", "url")


def attach_context(spark: SparkSession, root: str) -> DataFrame:
    responses, requests, _ = _tables(spark, root)
    return Q.attach_context(responses, requests)


def limit_per_parent(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return Q.limit_per_parent(read_table(spark, root, "crawl_requests"), n)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    responses, requests, _ = _tables(spark, root)
    return Q.failed_requests(requests, responses)


def fetch_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.fetch_outcomes_daily(read_table(spark, root, "crawl_responses"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return R.late_arrivals(read_table(spark, root, "crawl_responses"))


def rejects_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.rejects_daily(list(parsed_shops(spark, root).values()))


def price_track_series(spark: SparkSession, root: str) -> DataFrame:
    return R.price_track_series(parsed_shops(spark, root))


# ---- crawl frontier ----------------------------------------------------------------------


def _children(responses: DataFrame, requests: DataFrame, profiles: DataFrame, dk_fields: DataFrame) -> DataFrame:
    """Every link any landed response yields: (parent seq, profile, kind, method, url, body, onward).

    ``onward`` marks links from a listing page to the next one.
    """
    no_body = F.lit(None).cast("string")
    grids = written(L.dk_listings(responses), "listings")

    def pages(links: DataFrame, kind: str, parent: str = "parent_seq", url: str = "url", profile=F.col("profile")) -> DataFrame:
        return links.select(
            F.col(parent).alias("parent_seq"), profile.alias("profile"), F.lit(kind).alias("kind"), F.lit("GET").alias("method"),
            F.col(url).alias("url"), no_body.alias("request_body"),
        )

    def listings(links: DataFrame) -> DataFrame:
        return links.select("parent_seq", "profile", F.lit("listing").alias("kind"), "method", "url", "request_body")

    dk = with_profile(dk_fields.drop("retailer_locale", "retailer_locale_name"), profiles, ["base_url"])
    next_pages = listings(L.next_page_requests(grids, responses, requests)).withColumn("onward", F.lit(True))
    return (
        listings(L.listing_requests(responses, requests, profiles).filter(F.col("parent_seq").isNotNull()))
        .unionByName(pages(L.de_brand_links(responses, profiles), "brand_page", "seq", "brand_url"))
        .unionByName(pages(L.product_links_html(grids, profiles), "product", profile=F.lit("dk")))
        .unionByName(pages(L.product_links_json(responses, profiles), "product"))
        .unionByName(pages(L.variant_links(dk, requests), "product", profile=F.lit("dk")))
        .withColumn("onward", F.lit(False))
        .unionByName(next_pages)
    )


def _identified(links: DataFrame) -> DataFrame:
    return links.withColumn("fingerprint", Q.fingerprint("method", "request_body", "url", by_meaning=True))


def crawl_frontier_job(spark: SparkSession, root: str, crawls: tuple[str, ...] = ("crawl", "discovery")) -> DataFrame:
    """Every request a crawl issues, with its depth: the fewest links that lead to it from the seeds.

    ``crawls`` names the landed crawls: ``<name>_requests`` and ``<name>_responses`` of each are
    read together. Depth 0 is the shop seeds (dk listing pages, de and uk brand indexes). Requests are
    compared by meaning: escapes in URLs and the layout of JSON bodies don't count. Chains of listing
    pages are followed several pages at a time, so a long listing takes few rounds.
    """
    from shelfwise.plans.catalogue import shop_fields

    profiles = shop_profiles(spark, root)

    def landed(table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (read_table(spark, root, f"{crawl}_{table}") for crawl in crawls))

    responses, requests = landed("responses"), landed("requests")
    dk_fields = reduce(
        DataFrame.unionByName,
        (
            parsed_shop_fields(spark, root, "dk") if crawl == "crawl"
            else shop_fields(read_table(spark, root, f"{crawl}_responses"), requests, profiles, "dk")
            for crawl in crawls
        ),
    )
    fetched = (
        responses.filter(F.col("status") == 200)
        .select(F.col("seq").alias("parent_seq"), "request_id")
        .join(_identified(requests).select("request_id", F.col("fingerprint").alias("parent_fp")), "request_id")
        .drop("request_id")
    )
    # A page fetched many times (a polled bestseller) yields the same children each time: keep
    # one edge per (parent, child), chosen by partial aggregation before the shuffle.
    first = F.min(F.struct("url", "profile", "kind", "method", "request_body")).alias("r")
    edges = (
        _identified(_children(responses, requests, profiles, dk_fields))
        .join(fetched, "parent_seq")
        .groupBy("parent_fp", "fingerprint")
        .agg(first, F.max("onward").alias("onward"))
        .select("parent_fp", "fingerprint", "r.*", "onward")
    )
    edges = written(edges, "links")
    indexes = profiles.filter(F.col("profile").isin("de", "uk")).select(
        "profile",
        F.lit("brand_index").alias("kind"),
        F.lit("GET").alias("method"),
        F.explode("seed_urls").alias("url"),
        F.lit(None).cast("string").alias("request_body"),
    )
    seeds = L.seed_listings(profiles).select("profile", F.lit("listing").alias("kind"), "method", "url", "request_body")
    seeds = _identified(seeds.unionByName(indexes)).groupBy("fingerprint").agg(first)
    links = edges.select(F.col("parent_fp").alias("parent"), F.col("fingerprint").alias("child"), "onward")
    depth = depths(links, seeds.select(F.col("fingerprint").alias("node")), links.where("onward"))
    linked = edges.select("fingerprint", F.struct("url", "profile", "kind", "method", "request_body").alias("r"))
    issued = (
        seeds.unionByName(linked).groupBy("fingerprint").agg(F.min("r").alias("r"))
        .join(depth, F.col("fingerprint") == F.col("node")).select("r.*", "depth")
    )
    body = F.to_json(F.from_json("request_body", "urlPart string, pageSize int, filterString string"))
    return issued.select("profile", "kind", "method", Q.url_key("url").alias("url_key"), body.alias("request_body"), "url", "depth")


# ---- reference SQL (DuckDB, tables as views by name) used to cross-check the jobs above ----

# A body is valid when it decodes as UTF-8; its text drops exactly one leading U+FEFF.
_UTF8_OK = "(body IS NOT NULL AND try(decode(body)) IS NOT NULL)"
_TEXT = f"""CASE WHEN {_UTF8_OK} THEN
    CASE WHEN starts_with(decode(body), chr(65279)) THEN substr(decode(body), 2) ELSE decode(body) END
END"""

# Every response as text without one leading BOM, with its UTF-8 validity.
DECODE_RESPONSES_SQL = f"""
SELECT seq, {_TEXT} AS text, {_UTF8_OK} AS is_valid_utf8 FROM crawl_responses
"""

# uk product and listing, de listing bodies: validity, document url, item count and pages.
PARSE_JSON_PAYLOADS_SQL = f"""
WITH t AS (
    SELECT seq, profile, kind, {_TEXT} AS text FROM crawl_responses
    WHERE status = 200 AND ((profile = 'uk' AND kind IN ('product', 'listing'))
                            OR (profile = 'de' AND kind = 'listing'))
), v AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS ok FROM t
)
SELECT seq, ok AS is_valid,
       CASE WHEN ok AND profile = 'uk' AND kind = 'product' THEN json_extract_string(text, '$.url') END AS doc_url,
       CAST(CASE WHEN NOT ok THEN NULL
                 WHEN profile = 'uk' AND kind = 'listing' THEN json_array_length(text, '$.products')
                 WHEN profile = 'de' THEN json_array_length(text, '$.listing.products') END AS INTEGER) AS item_count,
       CAST(CASE WHEN NOT ok THEN NULL
                 WHEN profile = 'uk' AND kind = 'listing' THEN json_extract(text, '$.pagination.currentPage')
                 WHEN profile = 'de' THEN json_extract(text, '$.listing.currentPage') END AS INTEGER) AS current_page,
       CAST(CASE WHEN NOT ok THEN NULL
                 WHEN profile = 'uk' AND kind = 'listing' THEN json_extract(text, '$.pagination.totalPages')
                 WHEN profile = 'de' THEN json_extract(text, '$.listing.numberOfPages') END AS INTEGER) AS total_pages
FROM v
"""

# Fetches per shop, kind, UTC day and status.
FETCH_OUTCOMES_DAILY_SQL = f"""
SELECT profile, kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day, status,
       count(*) AS n_responses,
       count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE body IS NULL OR octet_length(body) = 0) AS n_empty,
       count(*) FILTER (WHERE body IS NOT NULL AND NOT {_UTF8_OK}) AS n_bad_utf8
FROM crawl_responses
GROUP BY ALL
"""

# Requests without a status-200 response, with attempts and the status of the last fetch.
FAILED_REQUESTS_SQL = """
WITH r AS (
    SELECT request_id, status,
           count(*) OVER (PARTITION BY request_id) AS n,
           max(CASE WHEN status = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY request_id) AS ok,
           row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM crawl_responses
)
SELECT q.request_id, q.profile, q.kind, q.url, coalesce(r.n, 0) AS n_attempts, r.status AS last_status
FROM crawl_requests q LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON q.request_id = r.request_id
WHERE coalesce(r.ok, 0) = 0
"""

# Each response with its request's context fields.
ATTACH_CONTEXT_SQL = """
SELECT s.seq, s.request_id, q.context.brand_name AS brand_name, q.context.slug AS slug,
       q.context.category AS category, q.context.page AS page, q.context.is_variant AS is_variant
FROM crawl_responses s JOIN crawl_requests q ON s.request_id = q.request_id
"""

# With no limit every request is kept.
LIMIT_PER_PARENT_SQL = """
SELECT request_id, parent_request_id, pos, url FROM crawl_requests
"""

# Request identity: method, body and url without fragment, query pairs sorted.
_URL0 = "split_part(url, '#', 1)"
_QUERY = f"CASE WHEN strpos({_URL0}, '?') > 0 THEN substr({_URL0}, strpos({_URL0}, '?') + 1) END"
_PARAMS = f"list_sort(list_filter(string_split({_QUERY}, '&'), lambda x: x <> ''))"
_CANONICAL = f"""CASE WHEN {_QUERY} IS NOT NULL AND len({_PARAMS}) > 0
    THEN split_part({_URL0}, '?', 1) || '?' || array_to_string({_PARAMS}, '&')
    ELSE split_part({_URL0}, '?', 1) END"""

# First GET per request identity (earliest queued_at, then lowest request_id), all POSTs.
DEDUP_REQUESTS_FULL_SQL = f"""
SELECT request_id, profile, kind, method, url, request_body FROM (
    SELECT *, row_number() OVER (
        PARTITION BY method, coalesce(request_body, ''), {_CANONICAL}
        ORDER BY queued_at, request_id) AS rn
    FROM crawl_requests WHERE method = 'GET'
) WHERE rn = 1
UNION ALL
SELECT request_id, profile, kind, method, url, request_body FROM crawl_requests WHERE method <> 'GET'
"""

DEDUP_REQUESTS_SQL = f"""
SELECT request_id, method, url FROM ({DEDUP_REQUESTS_FULL_SQL})
"""

# Responses fetched more than an hour before the latest fetch time of earlier arrivals.
LATE_ARRIVALS_SQL = """
WITH w AS (
    SELECT seq, profile, fetched_at,
           max(fetched_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM crawl_responses
)
SELECT seq, profile, fetched_at, CAST((epoch_us(m) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM w WHERE epoch_us(m) - epoch_us(fetched_at) > 3600000000
"""

# One product request per JSON listing item: de by url, uk by code.
PRODUCT_LINKS_JSON_SQL = f"""
WITH t AS (
    SELECT s.seq, s.profile, p.base_url, {_TEXT.replace('body', 's.body')} AS text
    FROM crawl_responses s JOIN shop_profiles p ON s.profile = p.profile
    WHERE s.status = 200 AND s.kind = 'listing' AND s.profile IN ('de', 'uk')
), v AS (
    SELECT * FROM t WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END
), items AS (
    SELECT seq, profile, base_url,
           unnest(CASE WHEN profile = 'de' THEN json_extract(text, '$.listing.products[*]')
                       ELSE json_extract(text, '$.products[*]') END) AS item,
           unnest(range(CAST(coalesce(CASE WHEN profile = 'de' THEN json_array_length(text, '$.listing.products')
                                           ELSE json_array_length(text, '$.products') END, 0) AS BIGINT))) AS pos
    FROM v
)
SELECT seq AS parent_seq, CAST(pos AS INTEGER) AS pos, profile,
       CASE WHEN profile = 'de' THEN base_url || json_extract_string(item, '$.url')
            ELSE base_url || '/api/v2/products/' || json_extract_string(item, '$.code')
                 || '?fields=FULL&lang=en_GB&curr=GBP' END AS url
FROM items
WHERE (profile = 'de' AND json_extract_string(item, '$.url') IS NOT NULL)
   OR (profile = 'uk' AND json_extract_string(item, '$.code') IS NOT NULL)
"""
