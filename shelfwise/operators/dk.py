"""dk shop: one HTML page per variant -> resolved product fields.

The page is read once by :func:`shelfwise.sources.html.extract_html` into raw nodes (first
texts, text lists, accordion sections); every shop rule after that is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import profiles as P
from shelfwise.functions.sizes import size_from_text
from shelfwise.functions.text import contains_text, first_match, na, non_empty_stripped_join, strip
from shelfwise.sources.html import extract_html
from shelfwise.sources.responses import payloads

PAGE_KEYS = ["seq", "request_id", "profile", "url", "fetched_at", "decoded"]


def dk_pages(responses: DataFrame) -> DataFrame:
    """dk product responses (status 200) with their page fields extracted."""
    p = payloads(responses, "dk", "product", keep_undecodable=True).withColumn("decoded", F.col("text").isNotNull())
    return extract_html(p, P.DK_PRODUCT_FIELDS, keep=PAGE_KEYS)


def normalize_dk_price(c: Column) -> Column:
    """``1.299,95 kr.`` -> ``1299.95``: drop ``kr.``, thousands dots, member and unit words."""
    t = F.replace(c, F.lit("kr."), F.lit(""))
    t = F.replace(t, F.lit("."), F.lit(""))
    t = F.replace(t, F.lit(","), F.lit("."))
    t = F.replace(t, F.lit("Medlemspris"), F.lit(""))
    return strip(F.regexp_replace(t, r"stk\.?", ""))


def _truthy(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _eq(c: Column, v: str) -> Column:
    return F.coalesce(c == v, F.lit(False))


def _row_lines(rows: Column) -> Column:
    """``label: value`` for every two-cell row; an empty cell prints as ``None``."""
    two = F.filter(rows, lambda r: F.size(r["cells"]) == 2)
    return F.transform(
        two,
        lambda r: F.concat(
            F.coalesce(F.get(r["cells"], 0), F.lit("None")), F.lit(": "), F.coalesce(F.get(r["cells"], 1), F.lit("None"))
        ),
    )


def section_route(title: Column) -> Column:
    """Where a titled section goes: ``ingredients``, ``specification``, ``dropped`` or ``description``."""
    return (
        F.when(_eq(title, P.DK_INGREDIENTS_TITLE), "ingredients")
        .when(_eq(title, P.DK_SPEC_TITLE), "specification")
        .when(F.coalesce(title.isin(*P.DK_DROPPED_TITLES), F.lit(False)), "dropped")
        .otherwise("description")
    )


def section_parts(sections: Column) -> Column:
    """Description parts in page order, by section title.

    Ingredients and the dropped sections give nothing; the specification gives its two-cell
    rows; any other section gives its text block (nodes joined by newline + space, without
    the read-more link) and then its styled two-cell rows.
    """
    def part(s: Column) -> Column:
        route = section_route(s["title"])
        block = F.replace(non_empty_stripped_join(s["tab_nodes"], "\n "), F.lit(P.DK_READ_MORE), F.lit(""))
        return (
            F.when(route.isin("ingredients", "dropped"), F.array().cast("array<string>"))
            .when(route == "specification", _row_lines(s["table_rows"]))
            .otherwise(F.concat(F.array(block), _row_lines(s["styled_rows"])))
        )

    return F.flatten(F.transform(sections, part))


def dk_fields(pages: DataFrame) -> DataFrame:
    """Every details field of a dk page, plus ``reject_reason`` (null when accepted)."""
    sections = F.coalesce(F.col("sections"), F.array())
    ingr_sections = F.filter(sections, lambda s: _eq(s["title"], P.DK_INGREDIENTS_TITLE))
    spec_rows = F.flatten(
        F.transform(F.filter(sections, lambda s: _eq(s["title"], P.DK_SPEC_TITLE)), lambda s: s["table_rows"])
    )
    size_rows = F.filter(spec_rows, lambda r: (F.size(r["cells"]) == 2) & _eq(F.get(r["cells"], 0), P.DK_SIZE_LABEL))

    s1 = pages.select(
        "*",
        strip(F.col("brand")).alias("brand_text"),
        non_empty_stripped_join(F.col("title_nodes"), " ").alias("title"),
        F.try_element_at(ingr_sections, F.lit(-1)).alias("ingr_section"),
        F.try_element_at(size_rows, F.lit(-1)).alias("size_row"),
        section_parts(sections).alias("desc_parts"),
        F.try_element_at(F.col("variant_labels"), F.lit(1)).alias("variant_label"),
    )
    name = F.when(F.col("brand").isNotNull(), F.concat(F.col("brand_text"), F.lit(" "), F.col("title"))).otherwise(
        F.col("title")
    )
    s2 = s1.select("*", na(name).alias("product_name"))

    before = F.col("price_before")
    current = F.col("price_current")
    on_sale = _truthy(before)
    fallback = non_empty_stripped_join(F.try_element_at(F.col("price_boxes"), F.lit(1))["nodes"], " ")
    plain = F.when(_truthy(current), strip(current)).otherwise(F.lit(""))
    plain = F.when(plain == "", F.coalesce(fallback, F.lit(""))).otherwise(plain)
    price_text = F.when(on_sale, strip(before)).otherwise(plain)
    price = F.when(_truthy(price_text), normalize_dk_price(price_text)).otherwise(F.lit("N/A"))
    sale_price = F.when(on_sale, normalize_dk_price(current)).otherwise(F.lit("N/A"))

    ingr = F.col("ingr_section")
    ingredients = F.when(
        ingr.isNotNull(),
        F.regexp_replace(
            F.regexp_replace(non_empty_stripped_join(ingr["content_nodes"], " "), r"(?d)OBS:.+$", ""),
            P.DK_DISCLAIMER,
            "",
        ),
    ).otherwise(F.lit("N/A"))

    raw_size = F.get(F.col("size_row")["cells"], 1)
    raw_size = F.when(_truthy(raw_size), raw_size).otherwise(size_from_text(F.col("product_name"), "dk"))
    size = F.when(_truthy(raw_size), F.replace(F.replace(raw_size, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))

    label = F.col("variant_label")
    has_label = F.size(F.coalesce(F.col("variant_labels"), F.array())) > 0
    variant = F.when(has_label & size_from_text(label, "dk").isNull(), label).otherwise(F.lit("N/A"))

    crumbs = F.coalesce(F.col("breadcrumbs"), F.array())
    category = F.when(F.exists(crumbs, lambda x: x.isNull()), F.lit("N/A")).otherwise(
        F.array_join(F.transform(crumbs, lambda x: F.replace(x, F.lit("\u00a0"), F.lit(""))), " > ")
    )
    tags = F.coalesce(F.col("tags"), F.array())
    desc = F.col("desc_parts")

    reason = (
        F.when(~F.col("decoded"), F.lit("body is not valid UTF-8"))
        .when(F.col("action_text").isNull(), F.lit("no action text"))
        .when(F.exists(tags, lambda t: t.isNull()), F.lit("tag without text"))
        .when(has_label & label.isNull(), F.lit("variant label without text"))
        .when(on_sale & current.isNull(), F.lit("before price without a current price"))
    )

    return s2.select(
        "seq",
        F.lit(0).alias("variant_pos"),
        "request_id",
        "profile",
        "url",
        "fetched_at",
        reason.alias("reject_reason"),
        F.when(F.col("brand").isNotNull(), na(F.col("brand_text"))).otherwise(F.lit("N/A")).alias("brand_name"),
        "product_name",
        F.col("url").alias("product_url"),
        F.when(F.size(desc) > 0, F.array_join(desc, "\n ")).otherwise(F.lit("N/A")).alias("descriptions"),
        ingredients.alias("full_ingredients"),
        F.lit("N/A").alias("key_ingredients"),
        price.alias("price"),
        F.when(on_sale, F.lit("Y")).otherwise(F.lit("N")).alias("sale"),
        sale_price.alias("sale_price"),
        F.when(contains_text(F.col("action_text"), P.DK_IN_STOCK_TEXT), F.lit("N")).otherwise(F.lit("Y")).alias("sold_out"),
        na(size).alias("product_size"),
        variant.alias("variant_name"),
        na(first_match(F.col("reviews_text"), r"(?U)(\d+)")).alias("num_reviews"),
        na(F.col("rating_text")).alias("star_rating"),
        na(F.array_join(tags, ", ")).alias("tags"),
        category.alias("product_category"),
        price_text.alias("raw_price"),
        F.when(on_sale, current).alias("raw_sale_price"),
        F.flatten(
            F.transform(
                F.filter(
                    sections,
                    lambda s: ~(
                        _eq(s["title"], P.DK_INGREDIENTS_TITLE)
                        | _eq(s["title"], P.DK_DROPPED_TITLES[0])
                        | _eq(s["title"], P.DK_DROPPED_TITLES[1])
                    ),
                ),
                lambda s: _row_lines(s["table_rows"]),
            )
        ).alias("spec_lines"),
        "variant_lists",
        "swatch_lists",
        "retailer_locale",
        "retailer_locale_name",
    )
