"""Product columns derived from captured search hits.

A hit is one product entry of a search-results page. These operators turn the
nested hit layout (category paths, banner tags, facets, delivery and price
structs) into the flat product-table columns. All of them are built-in Column
expressions, so a whole row is derived in one generated-code stage.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitrine.functions import jsontext
from vitrine.functions.text import (
    distinct_size,
    first_stripped,
    json_object_size,
    matching_size,
    nan_to_null,
    non_empty,
    safe_size,
    strip_ws,
)

HIT_KEY = ["file_name", "hit_pos"]

# The product table: column names and types, in table order.
PRODUCT_COLUMNS = [
    ("objectID", "string"),
    ("model_id", "bigint"),
    ("article_id", "bigint"),
    ("title", "string"),
    ("price", "double"),
    ("vat_rate", "double"),
    ("ecopart", "double"),
    ("discount", "double"),
    ("delivery_offers_min_fee", "double"),
    ("ranking_score_v1", "double"),
    ("seller_name", "string"),
    ("seller_country_id", "bigint"),
    ("brand_name", "string"),
    ("rating", "double"),
    ("rating_count", "bigint"),
    ("unit_type", "string"),
    ("unit_price", "double"),
    ("min_quantity", "double"),
    ("models_count", "bigint"),
    ("categories_l0", "string"),
    ("categories_l1", "string"),
    ("categories_l2", "string"),
    ("categories_last", "string"),
    ("n_categories_l0", "int"),
    ("n_categories_l1", "int"),
    ("n_categories_l2", "int"),
    ("n_thumbnails", "int"),
    ("n_attributes", "int"),
    ("n_topsales", "int"),
    ("has_brand_image", "boolean"),
    ("has_free_delivery", "boolean"),
    ("has_relay_delivery", "boolean"),
    ("has_1day_delivery", "boolean"),
    ("on_sale", "boolean"),
    ("indexable", "boolean"),
]
PRODUCT_COLUMN_NAMES = [name for name, _ in PRODUCT_COLUMNS]

# Scalar hit fields copied unchanged into the product table.
COPIED_FIELDS = [
    ("model_id", "bigint"),
    ("article_id", "bigint"),
    ("price", "double"),
    ("vat_rate", "double"),
    ("ecopart", "double"),
    ("discount", "double"),
    ("ranking_score_v1", "double"),
    ("seller_name", "string"),
    ("seller_country_id", "bigint"),
    ("brand_name", "string"),
    ("rating", "double"),
    ("rating_count", "bigint"),
    ("unit_type", "string"),
    ("unit_price", "double"),
    ("min_quantity", "double"),
    ("models_count", "bigint"),
    ("has_free_delivery", "boolean"),
    ("has_relay_delivery", "boolean"),
    ("has_1day_delivery", "boolean"),
    ("on_sale", "boolean"),
    ("indexable", "boolean"),
]
CATEGORY_LEVELS = ["l0", "l1", "l2", "last"]
COUNTED_LEVELS = ["l0", "l1", "l2"]
TOP_SALES_TAG = "topSales"


def distinct_hits(hits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (file_name, hit_pos): repeated captures of a hit are copies.

    With ``columns``, only those fields are kept and whole rows are
    de-duplicated, which Spark runs as a hash aggregate; since rows sharing
    (file_name, hit_pos) are copies, that is one row per hit. Either way the
    aggregate combines map-side, so a hit repeated across a large share of the
    table is reduced inside each input task first.
    """
    if columns is None:
        return hits.dropDuplicates(HIT_KEY)
    return hits.select(*dict.fromkeys(HIT_KEY + list(columns))).distinct()


def primary_categories(categories: Column) -> dict[str, Column]:
    return {f"categories_{lvl}": first_stripped(categories.getField(lvl)) for lvl in CATEGORY_LEVELS}


def category_counts(categories: Column) -> dict[str, Column]:
    return {f"n_categories_{lvl}": distinct_size(categories.getField(lvl)) for lvl in COUNTED_LEVELS}


def product_row_columns(hits: DataFrame) -> dict[str, Column]:
    """The 35 product columns of each hit row of ``listing_hits`` layout."""
    cols: dict[str, Column] = {}
    cols["objectID"] = F.col("objectID")
    for name, dtype in COPIED_FIELDS:
        c = F.col(name)
        cols[name] = nan_to_null(c) if dtype == "double" else c
    cols["title"] = strip_ws("title")
    cols["delivery_offers_min_fee"] = nan_to_null(F.col("delivery_offers.min_fee.as_float"))
    categories = F.col("categories")
    cols.update(primary_categories(categories))
    cols.update(category_counts(categories))
    cols["n_thumbnails"] = safe_size("thumbnails")
    cols["n_attributes"] = json_object_size("catalog_attribute_facet")
    cols["n_topsales"] = matching_size(F.col("banner.categories"), TOP_SALES_TAG)
    cols["has_brand_image"] = non_empty("brand_image_path")
    return cols


def source_fields(product_column: str) -> list[str]:
    """The ``listing_hits`` columns a product column is derived from."""
    if product_column.startswith(("categories_", "n_categories_")):
        return ["categories"]
    return {
        "delivery_offers_min_fee": ["delivery_offers"],
        "n_thumbnails": ["thumbnails"],
        "n_attributes": ["catalog_attribute_facet"],
        "n_topsales": ["banner"],
        "has_brand_image": ["brand_image_path"],
    }.get(product_column, [product_column])


def product_rows(hits: DataFrame, keep: list[str] | None = None,
                 only: list[str] | None = None) -> DataFrame:
    """Hit rows projected onto the product table (or its ``only`` columns), after ``keep``."""
    keep = list(keep or [])
    cols = product_row_columns(hits)
    wanted = [(n, t) for n, t in PRODUCT_COLUMNS if only is None or n in only]
    return hits.select(
        *[F.col(k) for k in keep],
        *[cols[name].cast(dtype).alias(name) for name, dtype in wanted],
    )


def hits_product_rows(hits: DataFrame) -> DataFrame:
    """Distinct hits with the product columns, keyed by (file_name, hit_pos)."""
    fields = sorted({f for name in PRODUCT_COLUMN_NAMES for f in source_fields(name)})
    return product_rows(distinct_hits(hits, fields), keep=HIT_KEY)


def strip_text(hits: DataFrame) -> DataFrame:
    return distinct_hits(hits, ["title"]).select(*HIT_KEY, strip_ws("title").alias("title"))


def presence_flag(hits: DataFrame) -> DataFrame:
    return distinct_hits(hits, ["brand_image_path"]).select(
        *HIT_KEY, non_empty("brand_image_path").alias("has_brand_image"))


def safe_length(hits: DataFrame) -> DataFrame:
    return distinct_hits(hits, ["thumbnails", "catalog_attribute_facet"]).select(
        *HIT_KEY,
        safe_size("thumbnails").alias("n_thumbnails"),
        json_object_size("catalog_attribute_facet").alias("n_attributes"),
    )


def distinct_length(hits: DataFrame) -> DataFrame:
    counts = category_counts(F.col("categories"))
    return distinct_hits(hits, ["categories"]).select(*HIT_KEY, *[c.alias(n) for n, c in counts.items()])


def matching_length(hits: DataFrame) -> DataFrame:
    return distinct_hits(hits, ["banner"]).select(
        *HIT_KEY, matching_size(F.col("banner.categories"), TOP_SALES_TAG).alias("n_topsales")
    )


def primary_category(hits: DataFrame) -> DataFrame:
    cats = primary_categories(F.col("categories"))
    return distinct_hits(hits, ["categories"]).select(*HIT_KEY, *[c.alias(n) for n, c in cats.items()])


def promote_path(hits: DataFrame) -> DataFrame:
    """Lift the nested delivery fee and per-item unit to top-level columns."""
    return distinct_hits(hits, ["delivery_offers", "prices"]).select(
        *HIT_KEY,
        nan_to_null(F.col("delivery_offers.min_fee.as_float")).alias("delivery_offers_min_fee"),
        F.col("prices.per_item.unit").alias("prices_per_item_unit"),
    )


def _facet_member_list(text: str | None) -> list[dict] | None:
    """Members of a JSON object text; a repeated name keeps its last value at its first position."""
    members = jsontext.parse(text)
    if not isinstance(members, jsontext.Members):
        return None
    decoded = lambda v: None if v is None else jsontext.readable(v) if isinstance(v, str) else jsontext.compact(v)
    return [{"key": jsontext.readable(k), "value": decoded(v)} for k, v in dict(members).items()]


@F.pandas_udf(ArrayType(StructType([StructField("key", StringType()),
                                    StructField("value", StringType())])))
def facet_members(texts: pd.Series) -> pd.Series:
    return texts.map(_facet_member_list)


def facet_entries(hits: DataFrame) -> DataFrame:
    """One row per member of each hit's attribute-facet JSON object.

    Values are the decoded text for strings, the JSON text as written for
    numbers and booleans and NULL for null; ``pos`` is the member's 1-based
    order. Text that is no JSON object gives no rows.
    """
    rows = distinct_hits(hits, ["catalog_attribute_facet"])
    return (
        rows.select(*HIT_KEY, F.posexplode(facet_members("catalog_attribute_facet")).alias("pos0", "entry"))
        .select(
            *HIT_KEY,
            (F.col("pos0") + 1).cast("int").alias("pos"),
            F.col("entry.key").alias("label"),
            F.col("entry.value").alias("value"),
        )
    )
