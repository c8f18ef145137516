"""uk shop: product JSON documents -> resolved product fields, all in JVM expressions.

One row per response ``seq`` (a uk document describes one variant). Presence of keys is read
from the document's top level as a map and from map-typed fields, because a parsed struct cannot tell a missing
key from a null value and several shop rules depend on that difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import profiles as P
from shelfwise.functions.sizes import size_from_text, size_from_unit_price
from shelfwise.functions.text import contains_text, na, strip, title_case, try_cast
from shelfwise.sources.json_payloads import json_object
from shelfwise.sources.responses import payloads

_MAP = T.MapType(T.StringType(), T.StringType())
UK_DOC_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("shortDescription", T.StringType()),
        T.StructField("contentUnitPrice", T.StringType()),
        T.StructField("categoryNameHierarchy", T.StringType()),
        T.StructField("price", _MAP),
        T.StructField("productInformation", T.StructType([T.StructField("entry", T.ArrayType(_MAP))])),
        T.StructField("baseOptions", T.ArrayType(T.StructType([T.StructField("selected", _MAP)]))),
        T.StructField("bazaarVoiceReviewSummary", _MAP),
    ]
)
_QUALIFIERS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def key_label(title: Column) -> Column:
    out = F.when(F.lit(False), F.lit(None))
    for part, label in P.UK_KEY_LABELS:
        out = out.when(contains_text(title, part), F.lit(label))
    return out.otherwise(title)


def entry_route(title: Column) -> Column:
    """Where an information entry goes, by its title-cased key.

    ``dropped``, ``ingredients``, ``specification`` (dimensions) or ``description``.
    """
    key = key_label(title)
    dimension = F.lit(False)
    for name in P.UK_DIMENSION_KEYS:
        dimension = dimension | contains_text(key, name)
    return (
        F.when(contains_text(title, "Uses"), "dropped")
        .when(contains_text(key, "Ingredients"), "ingredients")
        .when(dimension, "specification")
        .otherwise("description")
    )


def parse_uk_documents(responses: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Decoded uk product responses with the parsed document and the request's brand."""
    docs = payloads(responses, "uk", "product", keep_undecodable=True)
    if requests is not None:
        ctx = requests.select("request_id", F.col("context.brand_name").alias("ctx_brand"))
        docs = docs.join(ctx, "request_id", "left")
    else:
        docs = docs.withColumn("ctx_brand", F.lit(None).cast("string"))
    # The top level is a column of its own: both uses below then share one parse.
    return docs.withColumn("top", json_object(F.col("text"))).select(
        "seq",
        "request_id",
        "profile",
        "url",
        "fetched_at",
        "ctx_brand",
        F.col("text").isNotNull().alias("decoded"),
        F.col("top").isNotNull().alias("is_valid"),
        F.map_keys("top").alias("keys"),
        F.from_json("text", UK_DOC_SCHEMA).alias("doc"),
    )


def with_request_brand(fields: DataFrame, requests: DataFrame) -> DataFrame:
    """uk fields with each page's brand taken from its request."""
    brands = requests.select("request_id", F.col("context.brand_name").alias("ctx_brand"))
    joined = fields.join(brands, "request_id", "left")
    return joined.select(*(na(strip(F.col("ctx_brand"))).alias(c) if c == "brand_name" else c for c in fields.columns))


def _truthy(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def uk_fields(docs: DataFrame) -> DataFrame:
    """Every product field of a uk document, plus ``reject_reason`` (null when accepted).

    ``docs`` comes from :func:`parse_uk_documents` with the shop's ``base_url`` attached.
    Shared parts (the selected option, qualifiers, entries, prices) are computed in earlier
    projections so each is evaluated once per row.
    """
    d = F.col("doc")

    def has_key(k: str) -> Column:
        return F.coalesce(F.array_contains(F.col("keys"), k), F.lit(False))

    # Stage 1: the parts every rule reads.
    selected = F.try_element_at(d["baseOptions"], F.lit(1))["selected"]
    s1 = docs.select(
        "*",
        selected.alias("selected"),
        F.coalesce(d["productInformation"]["entry"], F.array().cast(T.ArrayType(_MAP))).alias("entries"),
        d["shortDescription"].alias("short"),
        d["contentUnitPrice"].alias("unit_price"),
    )
    sel = F.col("selected")
    s2 = s1.select(
        "*",
        F.from_json(sel["stock"], "stockLevel bigint")["stockLevel"].alias("stock_level"),
        F.coalesce(F.from_json(sel["variantOptionQualifiers"], _QUALIFIERS), F.array().cast(_QUALIFIERS)).alias("quals"),
        F.transform(
            F.col("entries"),
            lambda e: F.struct(
                e["key"].alias("raw_key"), e["value"].alias("raw_value"), title_case(e["key"]).alias("title"),
            ),
        ).alias("titled"),
    )

    # Stage 2: prices (an old value means a sale, without comparing the two) and entries.
    pm = d["price"]
    on_sale = _has(pm, "formattedOldValue")
    raw_price = F.when(on_sale, pm["formattedOldValue"]).otherwise(pm["formattedValue"])
    raw_sale = F.when(on_sale, F.coalesce(pm["formattedValue"], F.lit("N/A")))
    kept = F.filter(F.col("titled"), lambda e: entry_route(e["title"]) != "dropped")
    s3 = s2.select(
        "*",
        raw_price.alias("raw_price"),
        raw_sale.alias("raw_sale"),
        F.transform(
            kept,
            lambda e: F.struct(
                key_label(e["title"]).alias("key"),
                entry_route(e["title"]).alias("route"),
                F.replace(
                    F.regexp_replace(e["raw_value"], r"(?d)(?<=/p/)(.*?/.*?)/", ""), F.col("short"), F.lit("")
                ).alias("value"),
            ),
        ).alias("items"),
    )
    s4 = s3.select(
        "*",
        F.when(_truthy(F.col("raw_sale")) & (F.col("raw_sale") != "N/A"), F.col("raw_sale")).otherwise(F.col("raw_price")).alias("size_price"),
    )
    s5 = s4.select(
        "*",
        size_from_unit_price(F.col("size_price"), F.replace(F.col("unit_price"), F.lit("£"), F.lit(""))).alias(
            "size_by_option"
        ),
        size_from_unit_price(F.col("size_price"), F.col("unit_price")).alias("size_by_unit_price"),
        F.replace(
            F.regexp_substr(sel["url"], F.lit(r"(?U)(?<=-)\d+-?\w+(?=-?/p/)")), F.lit("-"), F.lit(" ")
        ).alias("curve"),
    )

    reason = (
        F.when(~F.col("decoded"), F.lit("body is not valid UTF-8"))
        .when(~F.col("is_valid"), F.lit("body is not a JSON object"))
        .when(~has_key("url") | d["url"].isNull(), F.lit("missing url"))
        .when(~has_key("name"), F.lit("missing name"))
        .when(~has_key("productInformation"), F.lit("missing productInformation"))
        .when(~has_key("shortDescription") | F.col("short").isNull(), F.lit("missing shortDescription"))
        .when(sel.isNull() | ~_has(sel, "stock") | F.col("stock_level").isNull(), F.lit("missing stock level"))
        .when(~_has(sel, "variantOptionQualifiers"), F.lit("missing variantOptionQualifiers"))
    )

    def routed(route: str) -> Column:
        return F.filter("items", lambda e: e["route"] == route)

    ingr = routed("ingredients")
    active = F.filter(ingr, lambda e: contains_text(e["value"], P.UK_ACTIVE_LABEL))
    full = F.filter(ingr, lambda e: ~contains_text(e["value"], P.UK_ACTIVE_LABEL))
    key_ingredients = strip(
        F.replace(F.try_element_at(active, F.lit(-1))["value"], F.lit(P.UK_ACTIVE_LABEL + ":"), F.lit(""))
    )
    full_ingredients = strip(F.regexp_replace(F.try_element_at(full, F.lit(-1))["value"], r"(?d)<.*?>", " "))
    spec = F.transform(routed("specification"), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    parts = F.concat(
        F.array(F.col("short")),
        F.transform(routed("description"), lambda e: F.concat(e["key"], F.lit("\n"), e["value"])),
        F.array(F.concat(F.lit("Product Specification:\n "), F.array_join(spec, ", "))),
    )
    descriptions = F.regexp_replace(
        F.replace(strip(F.array_join(parts, "\n ")), F.lit(P.UK_JUNK_TOKEN), F.lit("")), r"(?d)<.*?>", ""
    )

    rp, rs = F.col("raw_price"), F.col("raw_sale")
    price = F.when(_truthy(rp), strip(F.replace(rp, F.lit("£"), F.lit("")))).otherwise(F.lit("N/A"))
    sale_price = F.when(_truthy(rs), strip(F.replace(rs, F.lit("£"), F.lit("")))).otherwise(F.lit("N/A"))
    sale = F.when(rs.isNotNull(), F.lit("Y")).otherwise(F.lit("N"))

    # Size over qualifiers, the last success winning; then unit price; then the name.
    by_qualifier = F.aggregate(
        F.col("quals"),
        F.lit(None).cast("string"),
        lambda acc, q: F.when((q["name"] == "Base Curve") & F.col("curve").isNotNull(), F.col("curve"))
        .when((q["name"] == "Size") & (q["value"] != "0EA") & contains_text(F.col("unit_price"), "each"), q["value"])
        .when(
            (q["name"] == "Size") & (q["value"] != "0EA") & F.col("size_by_option").isNotNull(),
            F.col("size_by_option"),
        )
        .otherwise(acc),
    )
    size = F.coalesce(
        F.when(_truthy(by_qualifier), by_qualifier),
        F.col("size_by_unit_price"),
        size_from_text(d["name"], "uk"),
    )
    is_color = F.exists(F.col("quals"), lambda q: q["name"] == "Color")
    variant = F.when(is_color, F.try_element_at(F.col("quals"), F.lit(1))["value"])
    variant_name = F.when(_truthy(variant), F.replace(variant, F.lit("#N/A"), F.lit("N/A"))).otherwise(F.lit("N/A"))

    bv = d["bazaarVoiceReviewSummary"]
    bv_ok = _has(bv, "numberOfReviews") & _has(bv, "averageRating")
    n_rev = F.when(bv_ok, bv["numberOfReviews"])
    rating = try_cast(F.when(bv_ok, bv["averageRating"]), "double")
    num_reviews = F.when(F.coalesce(try_cast(n_rev, "double") != 0, F.lit(False)), n_rev).otherwise(F.lit("N/A"))
    star_rating = F.when(
        F.coalesce(rating != 0, F.lit(False)), F.call_function("format_number", rating, F.lit("0.0"))
    ).otherwise(F.lit("N/A"))

    cat = d["categoryNameHierarchy"]
    pieces = F.split(cat, "/")
    category = F.when(cat.isNull(), F.lit("N/A")).otherwise(F.array_join(F.slice(pieces, 1, F.size(pieces) - 1), " > "))

    return s5.select(
        "seq",
        F.lit(0).alias("variant_pos"),
        "request_id",
        "profile",
        "url",
        "fetched_at",
        reason.alias("reject_reason"),
        na(strip(F.col("ctx_brand"))).alias("brand_name"),
        F.coalesce(d["name"], F.lit("")).alias("product_name"),
        F.concat(F.col("base_url"), F.lit("/p/"), F.substring_index(d["url"], "/p/", -1)).alias("product_url"),
        descriptions.alias("descriptions"),
        na(full_ingredients).alias("full_ingredients"),
        na(key_ingredients).alias("key_ingredients"),
        price.alias("price"),
        sale.alias("sale"),
        sale_price.alias("sale_price"),
        F.when(F.col("stock_level") > 0, F.lit("N")).otherwise(F.lit("Y")).alias("sold_out"),
        na(size).alias("product_size"),
        variant_name.alias("variant_name"),
        num_reviews.alias("num_reviews"),
        star_rating.alias("star_rating"),
        F.lit("N/A").alias("tags"),
        category.alias("product_category"),
        d["url"].alias("doc_url"),
        F.col("unit_price"),
        d["price"]["formattedValue"].alias("current_price_text"),
        F.col("raw_price"),
        F.col("raw_sale").alias("raw_sale_price"),
        spec.alias("spec_lines"),
        "retailer_locale",
        "retailer_locale_name",
    )
