"""Fixed column lists and schemas of the tables the operators read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a details row, in published order (typed names; all text).
DETAILS_COLUMNS = [
    "retailer_locale",
    "retailer_locale_name",
    "brand_name",
    "product_name",
    "product_url",
    "descriptions",
    "full_ingredients",
    "key_ingredients",
    "price",
    "sale",
    "sale_price",
    "sold_out",
    "product_size",
    "variant_name",
    "num_reviews",
    "star_rating",
    "tags",
    "scrape_date",
    "product_category",
]

# Order keys that travel with details rows until the sink drops them.
ORDER_COLUMNS = ["seq", "variant_pos"]

STAGED_COLUMNS = ORDER_COLUMNS + DETAILS_COLUMNS

LIST_COLUMNS = [
    "retailer_locale",
    "retailer_locale_name",
    "brand_name",
    "product_name",
    "product_url",
    "scrape_date",
]

PARTITION_COLUMNS = ["retailer_locale_name", "scrape_date"]

DETAILS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DETAILS_COLUMNS])

STAGED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("variant_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in DETAILS_COLUMNS]
)

LIST_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LIST_COLUMNS[:-1]]
    + [T.StructField("scrape_date", T.DateType())]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

CONTEXT_TYPE = T.StructType(
    [
        T.StructField("brand_name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("is_variant", T.BooleanType()),
    ]
)

# Text that stands for a missing value in details rows.
MISSING = "N/A"
