"""Per-operator views of the shop pipelines: names, URLs, prices, sizes, sections, variants.

Each function takes ``(spark, root)`` where ``root`` holds the landed tables, runs the shop
pipelines (:func:`shelfwise.plans.catalogue.shop_fields`) and projects the columns one rule
produces. Rows are accepted product payloads only, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.sizes import size_from_text as size_pattern
from shelfwise.functions.sizes import size_from_unit_price as unit_price_size
from shelfwise.functions.text import title_case
from shelfwise.operators.de import brand_from_url as de_brand
from shelfwise.operators.de import clean_description
from shelfwise.operators.details import conform_details
from shelfwise.operators.dk import dk_pages, section_route
from shelfwise.operators.uk import entry_route, key_label, parse_uk_documents
from shelfwise.plans.catalogue import latest_fetch_day, parsed_shops
from shelfwise.sources.responses import read_table


def all_fields(spark: SparkSession, root: str, profiles: tuple = ("dk", "de", "uk")) -> dict[str, DataFrame]:
    """Each shop's parsed fields (pages are parsed once per landed input, then reused)."""
    return parsed_shops(spark, root, profiles)


def _accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _per_seq(df: DataFrame) -> DataFrame:
    return _accepted(df).filter(F.col("variant_pos") == 0)


def product_names(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_per_seq(f[p]).select("seq", "profile", "brand_name", "product_name") for p in ("dk", "de", "uk")])


def brand_from_url(spark: SparkSession, root: str) -> DataFrame:
    de = all_fields(spark, root, ("de",))["de"]
    return _per_seq(de).select("seq", de_brand(F.col("url")).alias("brand_name"))


def canonical_product_url(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_per_seq(f[p]).select("seq", "product_url") for p in ("dk", "de", "uk")])


def resolve_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price texts before number normalisation."""
    f = all_fields(spark, root)
    dk = _accepted(f["dk"]).select(
        "seq",
        "variant_pos",
        F.when(F.col("raw_price") != "", F.col("raw_price")).otherwise(F.lit("N/A")).alias("price"),
        "sale",
        F.when(F.col("sale") == "Y", F.col("raw_sale_price")).otherwise(F.lit("N/A")).alias("sale_price"),
    )
    de = _accepted(f["de"]).select("seq", "variant_pos", "price", "sale", "sale_price")
    uk = _accepted(f["uk"]).select(
        "seq",
        "variant_pos",
        F.coalesce(F.col("raw_price"), F.lit("N/A")).alias("price"),
        F.when(F.col("raw_sale_price").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("sale"),
        F.coalesce(F.col("raw_sale_price"), F.lit("N/A")).alias("sale_price"),
    )
    return _union([dk, de, uk])


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_accepted(f[p]).select("seq", "variant_pos", "price", "sale_price") for p in ("dk", "de", "uk")])


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_accepted(f[p]).select("seq", "variant_pos", "sold_out") for p in ("dk", "de", "uk")])


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_per_seq(f[p]).select("seq", "num_reviews", "star_rating") for p in ("dk", "de", "uk")])


def category_path(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_per_seq(f[p]).select("seq", "product_category") for p in ("dk", "de", "uk")])


def product_tags(spark: SparkSession, root: str) -> DataFrame:
    return _per_seq(all_fields(spark, root, ("dk",))["dk"]).select("seq", "tags")


def size_from_text(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union(
        [_per_seq(f[p]).select("seq", size_pattern(F.col("product_name"), p).alias("product_size")) for p in ("dk", "de", "uk")]
    )


def size_from_unit_price(spark: SparkSession, root: str) -> DataFrame:
    uk = all_fields(spark, root, ("uk",))["uk"]
    return _accepted(uk).select(
        "seq", unit_price_size(F.col("current_price_text"), F.col("unit_price")).alias("product_size")
    )


def resolve_size(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_accepted(f[p]).select("seq", "variant_pos", "profile", "product_size") for p in ("dk", "de", "uk")])


def resolve_variant_name(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_accepted(f[p]).select("seq", "variant_pos", "profile", "variant_name") for p in ("dk", "de", "uk")])


def extract_ingredients(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union(
        [_accepted(f[p]).select("seq", "variant_pos", "full_ingredients", "key_ingredients") for p in ("dk", "de", "uk")]
    )


def spec_pairs(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union(
        [_accepted(f[p]).select("seq", "variant_pos", F.col("spec_lines").alias("lines")) for p in ("dk", "de", "uk")]
    )


def clean_markup(spark: SparkSession, root: str) -> DataFrame:
    de = all_fields(spark, root, ("de",))["de"]
    return (
        _per_seq(de)
        .filter(F.col("description_raw").isNotNull())
        .select("seq", clean_description(F.col("description_raw")).alias("description"))
    )


def assemble_description(spark: SparkSession, root: str) -> DataFrame:
    f = all_fields(spark, root)
    return _union([_accepted(f[p]).select("seq", "variant_pos", "profile", "descriptions") for p in ("dk", "de", "uk")])


def explode_variants(spark: SparkSession, root: str) -> DataFrame:
    de = all_fields(spark, root, ("de",))["de"]
    return _accepted(de).select("seq", "variant_pos", "variant_id", "variant_type")


def variant_state(spark: SparkSession, root: str) -> DataFrame:
    de = all_fields(spark, root, ("de",))["de"]
    return _accepted(de).select(
        "seq", "variant_pos", "label", "web_id", "state", F.col("raw_price").alias("price"), "original_price"
    )


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """One row per rejected product payload (any profile) with its reason."""
    f = all_fields(spark, root)
    rej = [
        f[p].filter(F.col("reject_reason").isNotNull()).select("seq", "profile", "url", F.col("reject_reason").alias("reason"))
        for p in ("dk", "de", "uk")
    ]
    return _union(rej).dropDuplicates(["seq"])


def _details(spark: SparkSession, root: str, *profiles: str) -> DataFrame:
    run_date = latest_fetch_day(spark, root)
    return _union([conform_details(_accepted(f), run_date) for f in all_fields(spark, root, profiles).values()])


def details_dk(spark: SparkSession, root: str) -> DataFrame:
    return _details(spark, root, "dk")


def details_de(spark: SparkSession, root: str) -> DataFrame:
    return _details(spark, root, "de")


def details_uk(spark: SparkSession, root: str) -> DataFrame:
    return _details(spark, root, "uk")


def conform_details_all(spark: SparkSession, root: str) -> DataFrame:
    """The 19-column details of all three shops, one row per accepted variant."""
    return _details(spark, root, "dk", "de", "uk")


def route_sections(spark: SparkSession, root: str) -> DataFrame:
    """How each titled section (dk) or information entry (uk) is routed, and its output key."""
    responses = read_table(spark, root, "crawl_responses")
    dk = dk_pages(responses).select("seq", F.lit("dk").alias("profile"), F.posexplode("sections").alias("pos", "s"))
    uk = parse_uk_documents(responses, None).select(
        "seq", F.lit("uk").alias("profile"), F.posexplode("doc.productInformation.entry").alias("pos", "e")
    )
    title = title_case(F.col("e.key"))
    return (
        dk.select("seq", "profile", "pos", F.col("s.title").alias("key"), section_route(F.col("s.title")).alias("route"))
        .unionByName(uk.where("e is not null").select("seq", "profile", "pos", key_label(title).alias("key"), entry_route(title).alias("route")))
    )


# HTML page kinds and the profile field lists that read them.
HTML_SPECS = (
    ("dk", "product", "DK_PRODUCT_FIELDS"),
    ("dk", "listing", "DK_LISTING_FIELDS"),
    ("de", "product", "DE_PRODUCT_FIELDS"),
    ("de", "brand_index", "DE_BRAND_INDEX_FIELDS"),
    ("uk", "brand_index", "UK_BRAND_INDEX_FIELDS"),
)


def _as_texts(field, c):
    """One extracted column as an array of strings (nested records as JSON objects)."""
    k = field.kind
    if k == "nested":
        return F.transform(F.coalesce(c, F.array()), lambda x: F.to_json(x))
    if k in ("texts", "each_text") or k.startswith("each_attr:"):
        return F.coalesce(c, F.array().cast("array<string>"))
    if k == "count":
        return F.array(c.cast("string"))
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(F.array(c))


def extract_html(spark: SparkSession, root: str) -> DataFrame:
    """Every HTML page of every shop read with its profile's field list, one row per field.

    Columns: the page (seq, profile, kind), the field name, its kind (first text, all texts,
    attribute, count or nested records) and its values as text (nested records as JSON).
    """
    from shelfwise import profiles as P
    from shelfwise.sources.html import extract_html as extract
    from shelfwise.sources.responses import payloads

    responses = read_table(spark, root, "crawl_responses")
    out = None
    for profile, kind, spec_name in HTML_SPECS:
        spec = getattr(P, spec_name)
        pages = extract(payloads(responses, profile, kind), spec, keep=["seq", "profile", "kind"])
        entries = F.array(*[
            F.struct(F.lit(f.name).alias("field"), F.lit(f.kind).alias("field_kind"), _as_texts(f, F.col(f.name)).alias("values"))
            for f in spec
        ])
        part = pages.select("seq", "profile", "kind", F.explode(entries).alias("e")).select("seq", "profile", "kind", "e.*")
        out = part if out is None else out.unionByName(part)
    return out
