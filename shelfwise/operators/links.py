"""Link discovery: from landed responses, the requests a crawl issues next.

Every function reads a table of responses (and, where the request's context or URL matters,
the request table) and returns one row per discovered link with its parent response ``seq``
and its 0-based position in the parent, so a crawl can be re-run level by level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import profiles as P
from shelfwise.functions.text import first_match, strip
from shelfwise.sources.html import extract_html
from shelfwise.sources.json_payloads import DE_LISTING_SCHEMA, UK_LISTING_SCHEMA, is_json_object
from shelfwise.sources.responses import payloads

LINK_KEYS = ["seq", "request_id", "profile", "url"]


def _constants(profiles: DataFrame, cols: list[str]) -> DataFrame:
    return profiles.select("profile", *cols)


def de_brand_links(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per brand link on de brand index pages, with the brand's slug."""
    de = extract_html(payloads(responses, "de", "brand_index"), P.DE_BRAND_INDEX_FIELDS, keep=LINK_KEYS)
    de = de.select("seq", "profile", F.posexplode("hrefs").alias("pos", "href")).filter(F.col("href").isNotNull())
    return de.join(_constants(profiles, ["base_url"]), "profile").select(
        "seq",
        "pos",
        "profile",
        F.concat("base_url", "href").alias("brand_url"),
        F.replace(F.col("href"), F.lit("/"), F.lit("")).alias("slug"),
        F.lit(None).cast("string").alias("brand_name"),
        F.lit(None).cast("string").alias("code"),
    )


def uk_brand_links(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per brand link on uk brand index pages, with the brand's name and code."""
    uk = extract_html(payloads(responses, "uk", "brand_index"), P.UK_BRAND_INDEX_FIELDS, keep=LINK_KEYS)
    uk = uk.select("seq", "profile", F.posexplode("links").alias("pos", "a")).filter(F.col("a.href").isNotNull())
    return uk.join(_constants(profiles, ["base_url"]), "profile").select(
        "seq",
        "pos",
        "profile",
        F.concat("base_url", "a.href").alias("brand_url"),
        F.lit(None).cast("string").alias("slug"),
        strip(F.col("a.text")).alias("brand_name"),
        F.substring_index(F.concat("base_url", "a.href"), "/b/", -1).alias("code"),
    )


def brand_links(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per brand link on de and uk brand index pages."""
    return de_brand_links(responses, profiles).unionByName(uk_brand_links(responses, profiles))


def seed_listings(profiles: DataFrame) -> DataFrame:
    """The first listing request of each dk category seed."""
    dk = profiles.filter(F.col("profile") == "dk").select(
        "profile",
        F.lit(None).cast("bigint").alias("parent_seq"),
        F.posexplode("seed_urls").alias("pos", "seed"),
        "listing_page_size",
    )
    query = F.concat(F.lit("?sort=name_asc&pagesize="), F.col("listing_page_size").cast("string"), F.lit("&page=1"))
    return dk.select(
        "profile",
        "parent_seq",
        "pos",
        F.lit("GET").alias("method"),
        F.concat("seed", query).alias("url"),
        F.lit(None).cast("string").alias("request_body"),
    )


def listing_requests(responses: DataFrame, requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """The first listing request per dk seed, de brand page and uk brand link."""
    consts = profiles.select("profile", "base_url", "listing_page_size")
    pages = payloads(responses, "de", "brand_page").join(
        requests.select("request_id", F.col("context.slug").alias("slug")), "request_id", "left"
    )
    pages = pages.join(consts.select("profile", "base_url", "listing_page_size"), "profile")
    # The text up to the next ']' after the first '"category": [' (none when empty).
    category = first_match(F.col("text"), r'(?U)"category":\s\[([^\]]+)\]')
    de = pages.filter(category.isNotNull()).select(
        "profile",
        F.col("seq").alias("parent_seq"),
        F.lit(0).alias("pos"),
        F.lit("POST").alias("method"),
        F.concat("base_url", F.lit(P.DE_LISTING_PATH)).alias("url"),
        F.to_json(
            F.struct(
                F.col("slug").alias("urlPart"),
                F.col("listing_page_size").alias("pageSize"),
                F.concat(F.lit("1-3-"), category).alias("filterString"),
            )
        ).alias("request_body"),
    )
    links = uk_brand_links(responses, profiles)
    links = links.join(consts.select("profile", "base_url", "listing_page_size"), "profile")
    uk = links.select(
        "profile",
        F.col("seq").alias("parent_seq"),
        "pos",
        F.lit("GET").alias("method"),
        F.concat(
            "base_url",
            F.lit("/api/v2/search?fields=FULL&currentPage=0&pageSize="),
            F.col("listing_page_size").cast("string"),
            F.lit("&categoryCode="),
            F.url_encode("code"),
            F.lit("&lang=en_GB&curr=GBP"),
        ).alias("url"),
        F.lit(None).cast("string").alias("request_body"),
    )
    return seed_listings(profiles).unionByName(de).unionByName(uk)


def dk_listings(responses: DataFrame) -> DataFrame:
    """dk listing pages with the fields that links are read from."""
    return extract_html(payloads(responses, "dk", "listing"), P.DK_LISTING_FIELDS, keep=LINK_KEYS)


def product_links_html(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """One product link per grid anchor of :func:`dk_listings` pages, in document order."""
    return (
        listings.select("seq", "profile", F.posexplode("product_hrefs").alias("pos", "href"))
        .filter(F.col("href").isNotNull())
        .join(_constants(profiles, ["base_url"]), "profile")
        .select(F.col("seq").alias("parent_seq"), "pos", F.concat("base_url", "href").alias("url"))
    )


def product_links_json(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """One product link per item of de and uk JSON listings."""
    lists = payloads(responses, None, "listing").filter(F.col("profile").isin("de", "uk") & is_json_object(F.col("text")))
    lists = lists.join(_constants(profiles, ["base_url"]), "profile")
    de = lists.filter(F.col("profile") == "de").select(
        "seq", "profile", "base_url", F.posexplode(F.from_json("text", DE_LISTING_SCHEMA)["listing"]["products"]).alias("pos", "item")
    )
    de = de.filter(F.col("item.url").isNotNull()).select(
        F.col("seq").alias("parent_seq"), "pos", "profile", F.concat("base_url", "item.url").alias("url")
    )
    uk = lists.filter(F.col("profile") == "uk").select(
        "seq", "profile", "base_url", F.posexplode(F.from_json("text", UK_LISTING_SCHEMA)["products"]).alias("pos", "item")
    )
    uk = uk.filter(F.col("item.code").isNotNull()).select(
        F.col("seq").alias("parent_seq"),
        "pos",
        "profile",
        F.concat(
            "base_url", F.lit("/api/v2/products/"), F.col("item.code"), F.lit("?fields=FULL&lang=en_GB&curr=GBP")
        ).alias("url"),
    )
    return de.unionByName(uk)


def variant_links(dk_fields: DataFrame, requests: DataFrame) -> DataFrame:
    """Sibling variant links of dk product pages that were not themselves variant requests.

    Uses the first main variant list, else the first colour swatch list; an href contained in
    the page's own URL is skipped. ``dk_fields`` is the output of the dk field pipeline.
    """
    ctx = requests.select("request_id", F.col("context.is_variant").alias("is_variant"))
    pages = dk_fields.join(ctx, "request_id", "left").filter(~F.coalesce(F.col("is_variant"), F.lit(False)))
    first_list = F.coalesce(
        F.try_element_at(F.col("variant_lists"), F.lit(1))["hrefs"],
        F.try_element_at(F.col("swatch_lists"), F.lit(1))["hrefs"],
    )
    out = pages.select("seq", "url", "base_url", F.posexplode(first_list).alias("pos", "li"))
    href = F.col("li.href")
    return out.filter(href.isNotNull() & (F.instr(F.col("url"), href) == 0)).select(
        F.col("seq").alias("parent_seq"), "pos", F.concat("base_url", href).alias("url")
    )


def next_page_requests(listings: DataFrame, responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The next listing page of each listing response, unless it is the last page.

    ``listings`` are the :func:`dk_listings` of ``responses``; de and uk listings are read from their JSON.
    """
    req = requests.select("request_id", F.col("url").alias("req_url"), "request_body")
    dk = listings.join(req, "request_id", "left")
    page = first_match(F.col("req_url"), r"[?&]page=(\d+)").cast("int")
    dk = dk.filter((F.col("hidden_next") == 0) & page.isNotNull()).select(
        F.col("seq").alias("parent_seq"),
        "profile",
        F.lit("GET").alias("method"),
        F.regexp_replace("req_url", r"([?&])page=\d+", F.concat(F.lit("$1page="), (page + 1).cast("string"))).alias("url"),
        F.lit(None).cast("string").alias("request_body"),
        (page + 1).alias("page"),
    )
    lists = payloads(responses, None, "listing").filter(F.col("profile").isin("de", "uk") & is_json_object(F.col("text")))
    lists = lists.join(req, "request_id", "left")
    de_doc = F.from_json("text", DE_LISTING_SCHEMA)["listing"]
    cur, total = de_doc["currentPage"], de_doc["numberOfPages"]
    filt = first_match(F.col("request_body"), r'"filterString"\s*:\s*"[^"-]*-3-([^"]*)"')
    new_filter = F.concat((cur + 1).cast("string"), F.lit("-3-"), filt)
    de = lists.filter(
        (F.col("profile") == "de") & cur.isNotNull() & total.isNotNull() & (total != 0) & (total != cur) & filt.isNotNull()
    ).select(
        F.col("seq").alias("parent_seq"),
        "profile",
        F.lit("POST").alias("method"),
        F.col("req_url").alias("url"),
        F.regexp_replace(
            "request_body", r'("filterString"\s*:\s*")[^"]*(")', F.concat(F.lit("$1"), new_filter, F.lit("$2"))
        ).alias("request_body"),
        (cur + 1).alias("page"),
    )
    pag = F.from_json("text", UK_LISTING_SCHEMA)["pagination"]
    ucur, utotal = pag["currentPage"], pag["totalPages"]
    uk = lists.filter(
        (F.col("profile") == "uk") & ucur.isNotNull() & utotal.isNotNull() & (utotal != 0) & (utotal != ucur + 1)
    ).select(
        F.col("seq").alias("parent_seq"),
        "profile",
        F.lit("GET").alias("method"),
        F.regexp_replace(
            "req_url", r"([?&])currentPage=\d+", F.concat(F.lit("$1currentPage="), (ucur + 1).cast("string"))
        ).alias("url"),
        F.lit(None).cast("string").alias("request_body"),
        (ucur + 1).alias("page"),
    )
    return dk.unionByName(de).unionByName(uk)


def unfetched_links(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Discovered product links that no product response has fetched (exact URL text)."""
    found = product_links_html(dk_listings(responses), profiles).select("url", "parent_seq").unionByName(
        product_links_json(responses, profiles).select("url", "parent_seq")
    )
    fetched = responses.filter(F.col("kind") == "product").select("url").distinct()
    return (
        found.groupBy("url")
        .agg(F.countDistinct("parent_seq").alias("n_parents"))
        .join(fetched, "url", "left_anti")
        .select("url", F.col("n_parents").cast("bigint"))
    )
