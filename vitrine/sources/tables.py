"""Declared schemas and readers for the crawl and catalog tables.

Reading with a declared schema (instead of inferring it) keeps every job's
types stable and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_PAGES = (
    "page_id bigint, url string, final_url string, status int, html string, fetched_at timestamp"
)
CRAWL_LEDGER = "level string, name string, recorded_at timestamp"
RAW_LISTINGS = "file_name string, raw string, legacy boolean, landed_at timestamp"
# Columns of captured search hits, in table order.
LISTING_HITS_COLUMNS = [
    ("objectID", "string"), ("file_name", "string"), ("hit_pos", "int"), ("model_id", "bigint"),
    ("article_id", "bigint"), ("title", "string"), ("price", "double"), ("vat_rate", "double"),
    ("ecopart", "double"), ("discount", "double"), ("ranking_score_v1", "double"),
    ("seller_name", "string"), ("seller_country_id", "bigint"), ("brand_name", "string"),
    ("rating", "double"), ("rating_count", "bigint"), ("unit_type", "string"),
    ("unit_price", "double"), ("min_quantity", "double"), ("models_count", "bigint"),
    ("has_free_delivery", "boolean"), ("has_relay_delivery", "boolean"),
    ("has_1day_delivery", "boolean"), ("on_sale", "boolean"), ("indexable", "boolean"),
    ("categories", "struct<l0: array<string>, l1: array<string>, l2: array<string>, "
                   "last: array<string>>"),
    ("banner", "struct<categories: array<string>, default: string>"),
    ("thumbnails", "array<string>"), ("brand_image_path", "string"),
    ("catalog_attribute_facet", "string"),
    ("delivery_offers", "struct<min_fee: struct<as_float: double>>"),
    ("prices", "struct<per_item: struct<unit: string>>"), ("captured_at", "timestamp"),
]
LISTING_HITS = ", ".join(f"{name} {dtype}" for name, dtype in LISTING_HITS_COLUMNS)
# Columns of per-product training rows, in table order.
TRAINING_ROWS_COLUMNS = [
    ("row_id", "bigint"), ("objectID", "string"), ("seller_name", "string"),
    ("brand_name", "string"), ("categories_l0", "string"), ("categories_l1", "string"),
    ("unit_type", "string"), ("price", "double"), ("discount", "double"), ("rating", "double"),
    ("rating_count", "bigint"), ("n_thumbnails", "int"), ("n_attributes", "int"),
    ("n_topsales", "int"), ("has_free_delivery", "boolean"), ("on_sale", "boolean"),
    ("label", "double"),
]
TRAINING_ROWS = ", ".join(f"{name} {dtype}" for name, dtype in TRAINING_ROWS_COLUMNS)
TRAINING_CAPTURES = "row_id bigint, file_name string, captured_at timestamp"

SCHEMAS = {
    "crawl_pages": CRAWL_PAGES,
    "crawl_ledger": CRAWL_LEDGER,
    "raw_listings": RAW_LISTINGS,
    "listing_hits": LISTING_HITS,
    "training_rows": TRAINING_ROWS,
    "training_captures": TRAINING_CAPTURES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def crawl_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_pages")


def crawl_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_ledger")


def raw_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_listings")


def listing_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_hits")


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "training_rows")


def training_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "training_captures")
