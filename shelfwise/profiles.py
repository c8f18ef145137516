"""Shop profiles as data: page selectors, API paths and section rules per retailer.

Shop constants (locale names, base URL, listing page size, seed URLs) come from the
``shop_profiles`` table; this module holds what is fixed by each shop's page layout.
The selector strings and labels below must equal the shops' own markup and texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.html import Field

PROFILES = ("dk", "de", "uk")

# ---- dk: product pages (HTML, one page per variant) --------------------------------------
_DK_ROWS = (Field("cells", "td", "each_text"),)
DK_PRODUCT_FIELDS = (
    Field("brand", "div[class*=PageTitleNameRenderer__Brand]", "text"),
    Field("title_nodes", ".PageTitleNameRenderer__Title-sc-ohshxm-2", "texts"),
    Field("price_before", "span[class*=HorizontalPriceModule__StyledPriceBefore]", "text"),
    Field("price_current", "span[class*=HorizontalPriceModule__StyledPrice-sc-93lexh-0]", "text"),
    Field("price_boxes", "div[class^=Price-sc]", "nested", (Field("nodes", None, "texts"),)),
    Field("action_text", ".PDPProductActionRenderer__StyledProductActionRenderer-sc-1puad6u-0", "text"),
    Field("rating_text", "div#anchorReviews div[class^='ratingOverview__AverageRating-sc']", "text"),
    Field("reviews_text", "div[class^='ratingOverview__BasedOn-sc']", "text"),
    Field("breadcrumbs", "div[class^=Breadcrumbs__Items-sc] > a", "each_text"),
    Field("tags", "div[class^='Highlights__HighlightContainer-sc'] div[class^='Tag__Wrapper-sc']", "each_text"),
    Field("variant_labels", "span.selection__current-text", "each_text"),
    Field(
        "variant_lists",
        "div[data-js='productPage:variants:truncate'] ul.product-page__variants-list",
        "nested",
        (Field("hrefs", "li", "nested", (Field("href", "a", "attr:href"),)),),
    ),
    Field(
        "swatch_lists",
        "ul[class^=PickColorVariant__SwatchesListElement-sc]",
        "nested",
        (Field("hrefs", "li", "nested", (Field("href", "a", "attr:href"),)),),
    ),
    Field(
        "sections",
        "div[class^='ProductAccordionItem__Accordion']",
        "nested",
        (
            Field("title", "p[class^='Text__TextElement-sc']", "text"),
            Field("content_nodes", "div[class^='ProductAccordionItem__ContentContainer']", "texts"),
            Field("tab_nodes", "div[class^='TabBlock__Wrapper-sc']", "texts"),
            Field("table_rows", "table tr", "nested", _DK_ROWS),
            Field("styled_rows", "table.Table__StyledTable-sc-t1jnuj-1.dcwziJ tr", "nested", _DK_ROWS),
        ),
    ),
)

# dk accordion section titles and fixed texts.
DK_INGREDIENTS_TITLE = "Ingredienser"
DK_SPEC_TITLE = "Specifikationer"
DK_DROPPED_TITLES = ("Betaling", "Levering & returnering")
DK_SIZE_LABEL = "Indhold"
DK_READ_MORE = "Læs mere"
DK_IN_STOCK_TEXT = "Læg i kurv"
# Packaging disclaimer removed from dk ingredient lists (a regular expression, dots match any).
DK_DISCLAIMER = (
    "Produktets Ingrediensliste Kan Blive Opdateret Over Tid. Tjek Altid Ingredienslisten "
    "Som Findes På Emballagen På Det Købte Produkt."
)

# ---- dk: listing pages --------------------------------------------------------------------
DK_LISTING_FIELDS = (
    Field(
        "product_hrefs",
        "div[class^=ProductList__Grid-sc] a[class^='ProductItem__AnchorOverlay-sc-1wmia3i-1']",
        "each_attr:href",
    ),
    Field("hidden_next", "a[data-js-tracking-value='next'].paging__link--hidden", "count"),
)
DK_LISTING_QUERY = "sort=name_asc&pagesize={size}&page=1"

# ---- de: product pages (HTML with embedded state) -----------------------------------------
DE_PRODUCT_FIELDS = (
    Field("primary_name", "span.sc-3sotvb-4", "text"),
    Field("secondary_name", "span.sc-3sotvb-5", "text"),
    Field(
        "breadcrumb_wrappers",
        "div[class^=styled__BreadcrumbWrapper-sc]",
        "nested",
        (Field("links", "a[class^=styled__BreadcrumbLink]", "each_text"),),
    ),
    Field("selected_nodes", "div#pdSelectedVariant div.ihLyFa span", "texts"),
    Field(
        "color_items",
        'li[data-testid^="color-picker-item"]',
        "nested",
        (Field("anchor_id", 'a[id^="pd-variant-"]', "attr:id"),),
    ),
    Field("size_items", "div#pdVariantsTile ul li", "nested", (Field("anchor_id", 'a[id^="pd-variant-"]', "attr:id"),)),
    Field("product_id_input", "input[name='productId']", "attr:value"),
)
DE_IN_STOCK_STATE = "CanBeBought"
DE_LISTING_PATH = "/api/listing/v2"
DE_LISTING_FILTER = "{page}-3-{category}"

# ---- brand indexes --------------------------------------------------------------------------
DE_BRAND_INDEX_FIELDS = (Field("hrefs", "div.crossroad-brands ul.reset li a", "each_attr:href"),)
UK_BRAND_INDEX_FIELDS = (
    Field(
        "links",
        "a.az-brands__list-letter-group-brand-item-link",
        "nested",
        (Field("text", None, "text"), Field("href", None, "attr:href")),
    ),
)

# ---- uk: JSON API ---------------------------------------------------------------------------
UK_SEARCH_PATH = "/api/v2/search?fields=FULL&currentPage=0&pageSize={size}&categoryCode={code}&lang=en_GB&curr=GBP"
UK_PRODUCT_PATH = "/api/v2/products/{code}?fields=FULL&lang=en_GB&curr=GBP"
# uk product-information keys renamed for the description (title-cased key contains -> label).
UK_KEY_LABELS = (
    ("Informativetext1", "Tips and Advice"),
    ("Informativetext2", "Benefit"),
    ("Otherfeatures", "Features"),
    ("Recyclinginfo", "Recyclable"),
)
UK_DIMENSION_KEYS = ("Depth", "Width", "Height")
UK_ACTIVE_LABEL = "Active ingredients"
# A tracking token that leaks into uk descriptions and is removed.
UK_JUNK_TOKEN = "ABbRtYfFdAU,"


def shop_profiles(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/shop_profiles.parquet")


def with_profile(df: DataFrame, profiles: DataFrame, cols: list[str]) -> DataFrame:
    """Attach shop constants by ``profile``.

    ``shop_profiles`` has one row per shop, so it is broadcast once its size is checked.
    """
    p = profiles.select("profile", *cols)
    return df.join(p, "profile", "left")
