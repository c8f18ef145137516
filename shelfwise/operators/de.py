"""de shop: HTML pages with embedded JSON state -> one row of fields per variant.

Page-level fields (names, breadcrumbs, selected-variant text, rating, description) and the
state split into one slice per ``"Variant:<id>":`` key are computed once per page; the page
text is then dropped, variant ids are exploded, and each variant reads its own slice only, so
a later variant's optional fields never leak into an earlier one.

The state is read as text, the way the shop's page embeds it: numbers keep their written form
(``19.90`` stays ``19.90``), which a JSON parser would not preserve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import profiles as P
from shelfwise.functions.sizes import size_from_text
from shelfwise.functions.text import all_matches, first_match, na, strip, title_case
from shelfwise.sources.html import extract_html
from shelfwise.sources.responses import payloads

PAGE_KEYS = ["seq", "request_id", "profile", "url", "fetched_at", "decoded"]


def de_pages(responses: DataFrame) -> DataFrame:
    """de product responses (status 200) with page fields extracted; text kept for the state."""
    p = payloads(responses, "de", "product", keep_undecodable=True).withColumn("decoded", F.col("text").isNotNull())
    return extract_html(p, P.DE_PRODUCT_FIELDS, keep=PAGE_KEYS, keep_text=True)


def _truthy(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def brand_from_url(url: Column) -> Column:
    """Brand from the URL path: drop the last piece; piece 4 if 7 remain, else piece 3."""
    pieces = F.split(url, "/")
    kept = F.slice(pieces, 1, F.size(pieces) - 1)
    piece = F.when(F.size(kept) == 7, F.get(kept, 4)).otherwise(F.get(kept, 3))
    return title_case(F.translate(piece, "-_", "  "))


def canonical_de_url(url: Column) -> Column:
    """Everything before the first ``/p-<digits>``; the URL itself when there is none."""
    return F.get(F.split(url, r"/p-\d+", 2), 0)


def clean_description(raw: Column) -> Column:
    """Unescape brackets, drop quotes, tags -> newline, strip, newline runs -> newline + space."""
    t = F.replace(F.replace(raw, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<"))
    t = F.replace(t, F.lit('"'), F.lit(""))
    t = F.regexp_replace(t, r"(?d)<.*?>", "\n")
    return F.regexp_replace(strip(t), r"\n+", "\n ")


def variant_ids(color_items: Column, size_items: Column, product_input: Column, text: Column) -> tuple[Column, Column, Column]:
    """(ids, type, ok): colour picker, else size tiles, else the hidden input, else the text."""
    colors = F.coalesce(color_items, F.array())
    sizes = F.coalesce(size_items, F.array())
    def from_items(items: Column) -> Column:
        return F.transform(items, lambda i: F.substring_index(i["anchor_id"], "-", -1))

    fallback = F.when(_truthy(product_input), F.array(product_input)).otherwise(
        F.array(first_match(text, r"productId=(\d+)&"))
    )
    ids = F.when(F.size(colors) > 0, from_items(colors)).when(F.size(sizes) > 0, from_items(sizes)).otherwise(fallback)
    vtype = F.when(F.size(colors) > 0, F.lit("Color")).when(F.size(sizes) > 0, F.lit("Size"))
    ok = F.size(ids) > 0
    ok = ok & ~F.exists(ids, lambda x: x.isNull())
    return ids, vtype, ok


def de_page_fields(pages: DataFrame) -> DataFrame:
    """One row per page: page-level fields, variant ids and the state slices; no page text."""
    text = F.col("text")
    wrappers = F.coalesce(F.col("breadcrumb_wrappers"), F.array())
    links = F.try_element_at(wrappers, F.lit(1))["links"]
    category = F.when(F.size(wrappers) == 0, F.lit("N/A")).when(
        F.exists(links, lambda x: x.isNull()), F.lit("N/A")
    ).otherwise(F.array_join(F.transform(links, lambda x: strip(x)), " > "))
    primary = F.coalesce(strip(F.col("primary_name")), F.lit(""))
    secondary = F.coalesce(strip(F.col("secondary_name")), F.lit(""))
    selected = strip(F.array_join(F.coalesce(F.col("selected_nodes"), F.array()), ""))
    tokens = F.split(selected, " ")
    rating_obj = first_match(text, r'(?d)"aggregateRating":(.*?)\}')
    rating = first_match(rating_obj, r'(?d)"ratingValue":(.*?),')
    count = first_match(rating_obj, r'(?d)"ratingCount":(.*?)$')
    both = rating.isNotNull() & count.isNotNull()
    ids, vtype, ids_ok = variant_ids(F.col("color_items"), F.col("size_items"), F.col("product_id_input"), text)
    # A variant's state ends at the next variant key; the last one ends with the script that holds the state.
    pieces = F.split(text, '"Variant:')
    chunks = F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda c: F.struct(
            F.substring_index(c, '":', 1).alias("id"),
            F.substring_index(F.substr(c, F.length(F.substring_index(c, '":', 1)) + 3), "</script", 1).alias("state"),
        ),
    )
    return pages.select(
        "seq",
        "request_id",
        "profile",
        "url",
        "fetched_at",
        "decoded",
        "base_url",
        "retailer_locale",
        "retailer_locale_name",
        na(brand_from_url(F.col("url"))).alias("brand_name"),
        F.replace(strip(F.concat(primary, F.lit(" "), secondary)), F.lit("="), F.lit("")).alias("product_name"),
        canonical_de_url(F.col("url")).alias("product_url"),
        F.when(both & _truthy(count), count).otherwise(F.lit("N/A")).alias("num_reviews"),
        F.when(both & _truthy(rating), rating).otherwise(F.lit("N/A")).alias("star_rating"),
        category.alias("product_category"),
        F.when(F.size(tokens) > 1, F.element_at(tokens, -1)).otherwise(F.lit("")).alias("unit"),
        F.regexp_substr(selected, F.lit(r"(?U)\d+[.]?\d*")).alias("backup_size"),
        first_match(text, r'(?d)"description":(.*?),"').alias("description_raw"),
        F.when(ids_ok, ids).alias("variant_ids"),
        vtype.alias("variant_type"),
        chunks.alias("state_slices"),
    )


def _state_of(slice_text: Column, variant_id: Column) -> Column:
    price_obj = first_match(slice_text, r'(?s)"price":\{(.*?)\}')
    orig_obj = first_match(slice_text, r'(?s)"originalPrice":\{(.*?)\}')
    chars = first_match(slice_text, r'(?d)characteristics":(.*?)\}\],')
    return F.struct(
        variant_id.alias("variant_id"),
        slice_text.isNotNull().alias("has_state"),
        first_match(slice_text, r'(?s)"additionalInfo":"(.*?)"').alias("label"),
        first_match(slice_text, r'(?s)"webId":"(.*?)"').alias("web_id"),
        F.replace(first_match(slice_text, r'(?s)"state":("[^"]*"|[^,}]*)'), F.lit('"'), F.lit("")).alias("state"),
        first_match(price_obj, r'"value":([^,}]*)').alias("price_value"),
        first_match(orig_obj, r'"value":([^,}]*)').alias("original_price"),
        strip(first_match(slice_text, r'(?d)"ingredients":(.*?),"')).alias("ingredients_raw"),
        all_matches(chars, r'(?d)"name":"(.*?)",').alias("char_names"),
        all_matches(chars, r'(?d)"values":\[(.*?)\]').alias("char_values"),
    )


def page_variant_states(page_fields: DataFrame) -> DataFrame:
    """Per page: each variant's raw state fields (``variants``) and whether any is incomplete.

    A variant's state is the text after its ``"Variant:<id>":`` key up to the next variant key.
    """
    states = F.transform(
        F.coalesce(F.col("variant_ids"), F.array().cast("array<string>")),
        lambda v: _state_of(
            F.try_element_at(F.filter(F.col("state_slices"), lambda s: s["id"] == v), F.lit(1))["state"], v
        ),
    )
    s1 = page_fields.withColumn("variants", states).drop("state_slices")
    incomplete = F.exists(
        F.col("variants"),
        lambda s: ~s["has_state"]
        | s["label"].isNull()
        | s["web_id"].isNull()
        | s["state"].isNull()
        | s["price_value"].isNull(),
    )
    return s1.withColumn("page_missing", incomplete)


def explode_variants(pages: DataFrame) -> DataFrame:
    """One row per variant (``variant_pos`` = 0-based position), page fields inherited.

    Pages without a variant id keep one row (position 0) so they can be rejected.
    """
    out = pages.select("*", F.posexplode_outer("variants").alias("variant_pos", "v"))
    return out.select(
        *[c for c in pages.columns if c != "variants"],
        F.coalesce(F.col("variant_pos"), F.lit(0)).alias("variant_pos"),
        "v.*",
    )


def with_size_and_name(variants: DataFrame) -> DataFrame:
    """Adds ``product_size`` and ``variant_name``, from the variant label, its type and the selected text.

    Every step reads the result of the one before several times, so each is a projection of its own:
    as one expression, the rules would be repeated for every use, and again for every later step.
    """
    vtype, unit, backup = F.col("variant_type"), F.col("unit"), F.col("backup_size")
    size, name = F.col("product_size"), F.col("variant_name")
    label = F.when(_truthy(F.col("label")), strip(F.col("label"))).otherwise(F.lit("N/A"))
    found = F.when(vtype.isNull(), F.coalesce(size_from_text(F.col("label"), "de"), F.lit("N/A")))
    steps = [
        {"product_size": found.when(vtype == "Size", label).otherwise(F.lit("N/A")), "variant_name": F.when(vtype == "Color", label).otherwise(F.lit("N/A"))},
        {"product_size": F.when((unit != "") & (F.instr(size, unit) == 0) & (size != "N/A"), F.concat(size, F.lit(" "), unit)).otherwise(size)},
        {"product_size": F.when((size == "N/A") & (name != "N/A"), F.coalesce(strip(size_from_text(name, "de")), F.lit("N/A"))).otherwise(size)},
        {"product_size": F.when(size == "N/A", F.when(_truthy(backup), F.concat(backup, F.lit(" "), unit)).otherwise(F.lit("N/A"))).otherwise(size)},
        {"variant_name": F.when((name == size) & (size != "N/A"), F.lit("N/A")).otherwise(name)},
        {"product_size": F.when(size != "N/A", strip(F.regexp_replace(size, r"(?U)(?<=\d),", "."))).otherwise(F.lit("1 ks"))},
        {"variant_name": F.when((size == name) | (name == "N/A"), F.col("web_id")).otherwise(name)},
    ]
    for step in steps:
        variants = variants.withColumns(step)
    return variants


def de_fields(pages: DataFrame) -> DataFrame:
    """Every details field of each de variant, plus ``reject_reason`` (null when accepted)."""
    s1 = with_size_and_name(explode_variants(page_variant_states(de_page_fields(pages))))

    lines = F.transform(
        F.col("char_values"),
        lambda v, i: F.concat(strip(F.get(F.col("char_names"), i)), F.lit(": "), strip(F.replace(v, F.lit('"'), F.lit("")))),
    )
    lines = F.when(
        (F.size(F.col("char_names")) >= F.size(F.col("char_values"))) & (F.size(F.col("char_values")) > 0), lines
    ).otherwise(F.array().cast("array<string>"))
    desc = F.concat(
        F.coalesce(F.col("description_raw"), F.lit("")),
        F.when(F.size(lines) > 0, F.concat(F.lit("\n Characteristics\n "), F.array_join(lines, "\n "))).otherwise(F.lit("")),
    )
    cleaned = clean_description(desc)

    orig, normal = F.col("original_price"), F.col("price_value")
    price = F.coalesce(orig, normal)
    sale_price = F.when(orig.isNotNull() & (orig != normal), normal).otherwise(F.lit("N/A"))

    ingr = F.col("ingredients_raw")
    unquoted = strip(F.regexp_replace(ingr, r'^"+|"+$', ""))
    full_ingredients = F.when(
        _truthy(unquoted) & (unquoted != "null"), strip(F.translate(ingr, '"\n\r', ""))
    ).otherwise(F.lit("N/A"))

    reason = (
        F.when(~F.col("decoded"), F.lit("body is not valid UTF-8"))
        .when(F.col("variant_ids").isNull(), F.lit("no variant id"))
        .when(F.col("page_missing"), F.lit("a variant lacks its state, additionalInfo, state, price or webId"))
    )
    return s1.select(
        "seq",
        "variant_pos",
        "request_id",
        "profile",
        "url",
        "fetched_at",
        reason.alias("reject_reason"),
        "brand_name",
        "product_name",
        "product_url",
        F.when(cleaned != "", cleaned).otherwise(F.lit("N/A")).alias("descriptions"),
        full_ingredients.alias("full_ingredients"),
        F.lit("N/A").alias("key_ingredients"),
        price.alias("price"),
        F.when(sale_price == "N/A", F.lit("N")).otherwise(F.lit("Y")).alias("sale"),
        sale_price.alias("sale_price"),
        F.when(F.col("state") == P.DE_IN_STOCK_STATE, F.lit("N")).otherwise(F.lit("Y")).alias("sold_out"),
        "product_size",
        "variant_name",
        "num_reviews",
        "star_rating",
        F.lit("N/A").alias("tags"),
        "product_category",
        "variant_id",
        "variant_type",
        "label",
        "web_id",
        "state",
        F.col("price_value").alias("raw_price"),
        "original_price",
        F.col("description_raw"),
        lines.alias("spec_lines"),
        "retailer_locale",
        "retailer_locale_name",
    )
