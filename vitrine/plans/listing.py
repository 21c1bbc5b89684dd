"""Jobs over captured search hits (``listing_hits``).

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame; the
tables are read with their declared schemas from ``tables_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import hits as H
from vitrine.operators import reports as R
from vitrine.operators.relational import dedup_first as _dedup_first
from vitrine.operators.relational import union_by_name as _union_by_name
from vitrine.sources.tables import (
    LISTING_HITS_COLUMNS,
    TRAINING_ROWS_COLUMNS,
    listing_hits,
    training_rows,
)


def hits_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35 product columns derived from every distinct captured hit."""
    return H.hits_product_rows(listing_hits(spark, tables_dir))


def strip_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles stripped of Unicode white space at both ends."""
    return H.strip_text(listing_hits(spark, tables_dir))


def presence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each hit carries a brand image path."""
    return H.presence_flag(listing_hits(spark, tables_dir))


def safe_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thumbnail and facet counts per hit, 0 when missing."""
    return H.safe_length(listing_hits(spark, tables_dir))


def distinct_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw category labels per level for each hit."""
    return H.distinct_length(listing_hits(spark, tables_dir))


def matching_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banner tags marking a top-sales product, per hit."""
    return H.matching_length(listing_hits(spark, tables_dir))


def primary_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary (first, stripped) category label per level for each hit."""
    return H.primary_category(listing_hits(spark, tables_dir))


def promote_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested delivery fee and per-item unit lifted to top-level columns."""
    return H.promote_path(listing_hits(spark, tables_dir))


def facet_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute facet objects as (label, value) entries."""
    return H.facet_entries(listing_hits(spark, tables_dir))


def facet_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and variety of every attribute facet label."""
    return R.facet_label_stats(H.facet_entries(listing_hits(spark, tables_dir)))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First captured hit of every product, by source file name then position."""
    cols = ["objectID", "file_name", "hit_pos", "title", "price", "seller_name", "captured_at"]
    return _dedup_first(listing_hits(spark, tables_dir).select(*cols))


def seller_hit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, distinct products and price statistics per seller."""
    return R.seller_hit_stats(listing_hits(spark, tables_dir))


def duplicate_listings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed on more than one page, with how their listings differ."""
    return R.duplicate_listings_report(listing_hits(spark, tables_dir))


def category_hierarchy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products per top and second category level, with subtotals and total."""
    catalog = R.catalog_from_hits(listing_hits(spark, tables_dir),
                                  ["categories_l0", "categories_l1", "price"])
    return R.category_hierarchy_counts(catalog)


def brand_share_by_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Leading brands of each top-level category by share of catalog products."""
    catalog = R.catalog_from_hits(listing_hits(spark, tables_dir), ["categories_l0", "brand_name"])
    return R.brand_share_by_category(catalog, k)


def price_outliers_by_category(spark: SparkSession, tables_dir: str,
                               factor: float = 10.0) -> DataFrame:
    """Catalog products priced far above the median of their leaf category."""
    catalog = R.catalog_from_hits(listing_hits(spark, tables_dir),
                                  ["objectID", "categories_last", "price"])
    return R.price_outliers_by_category(catalog, factor)


def seller_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each seller's catalog products over top-level categories."""
    catalog = R.catalog_from_hits(listing_hits(spark, tables_dir), ["seller_name", "categories_l0"])
    return R.seller_category_matrix(catalog)


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str,
                          cut: datetime = R.DEFAULT_CUT) -> DataFrame:
    """Product snapshot before ``cut`` compared with the snapshot after it."""
    return R.catalog_snapshot_diff(listing_hits(spark, tables_dir), cut)


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product price history with validity intervals."""
    return R.price_change_history(listing_hits(spark, tables_dir))


def promotion_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced discounts beside the seller's own lowest price of the 30 days before."""
    return R.promotion_price_check(listing_hits(spark, tables_dir))


def daily_capture_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture volume per UTC day and the house seller's share."""
    return R.daily_capture_stats(listing_hits(spark, tables_dir))


def seller_approx_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per seller, for very large catalogs."""
    return R.seller_approx_products(listing_hits(spark, tables_dir))


def brand_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands written several ways (case, padding), with their spellings and hits."""
    return R.brand_variants(listing_hits(spark, tables_dir))


def seller_price_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each seller is cheapest, and its prices relative to the best other offer."""
    return R.seller_price_competition(listing_hits(spark, tables_dir))


def seller_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's price level by day, chained over products listed on consecutive days."""
    return R.seller_price_index(listing_hits(spark, tables_dir))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured hits and training rows stacked on column names."""
    hits = listing_hits(spark, tables_dir)
    flat = [f.name for f in hits.schema.fields
            if f.dataType.typeName() not in ("struct", "array", "map")]
    return _union_by_name([hits.select(*flat), training_rows(spark, tables_dir)])



# Reference SQL (DuckDB) stating what the jobs above return, used as tests of
# them. Tables are views under their own names.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nan_sql(expr: str) -> str:
    """True for any NaN (DuckDB's isnan misses some NaN bit patterns)."""
    return f"(isnan({expr}) OR lower(CAST({expr} AS VARCHAR)) LIKE '%nan%')"


def _num_sql(expr: str) -> str:
    return f"(CASE WHEN {_nan_sql(expr)} THEN NULL ELSE {expr} END)"


_DISTINCT_HITS = ("distinct_hits AS (SELECT * FROM listing_hits "
                  "QUALIFY row_number() OVER (PARTITION BY file_name, hit_pos) = 1)")
_CATALOG = (
    "firsts AS (SELECT * FROM listing_hits WHERE objectID IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY objectID ORDER BY file_name, hit_pos) = 1), "
    f"catalog AS (SELECT objectID, {_strip_sql('categories.l0[1]')} AS categories_l0, "
    f"{_strip_sql('categories.l1[1]')} AS categories_l1, "
    f"{_strip_sql('categories.\"last\"[1]')} AS categories_last, "
    f"seller_name, brand_name, {_num_sql('price')} AS price FROM firsts)"
)

SELLER_HIT_STATS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT {_strip_sql('seller_name')} AS seller, count(*) AS n_hits,
       count(DISTINCT objectID) AS n_products,
       avg({_num_sql('price')}) AS avg_price, max({_num_sql('price')}) AS max_price
FROM distinct_hits GROUP BY 1
"""

DUPLICATE_LISTINGS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT objectID, count(DISTINCT file_name) AS n_files, count(*) AS n_hits,
       min(file_name) AS first_file, max(file_name) AS last_file,
       min({_num_sql('price')}) AS min_price, max({_num_sql('price')}) AS max_price,
       count(DISTINCT {_strip_sql('seller_name')}) AS n_sellers
FROM distinct_hits WHERE objectID IS NOT NULL
GROUP BY objectID HAVING count(DISTINCT file_name) >= 2
"""

FIRST_HIT_PER_PRODUCT_SQL = """
SELECT objectID, file_name, hit_pos, title, price, seller_name, captured_at FROM listing_hits
QUALIFY row_number() OVER (PARTITION BY objectID ORDER BY file_name, hit_pos) = 1
"""

DAILY_CAPTURE_STATS_SQL = f"""
WITH {_DISTINCT_HITS},
days AS (SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day, objectID,
                {_strip_sql('seller_name')} AS seller FROM distinct_hits),
per_seller AS (SELECT day, seller, count(*) AS n FROM days GROUP BY day, seller),
by_seller AS (SELECT day, sum(n) AS n_hits, count(seller) AS n_sellers,
                     max(CASE WHEN seller IS NOT NULL THEN n END) AS top_n
              FROM per_seller GROUP BY day),
products AS (SELECT day, count(DISTINCT objectID) AS n_products FROM days GROUP BY day)
SELECT day, CAST(n_hits AS BIGINT) AS n_hits, n_products, n_sellers,
       top_n / n_hits AS top_seller_share
FROM by_seller JOIN products USING (day)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH r AS (SELECT objectID, captured_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS in_a,
                  captured_at, file_name, hit_pos, {_num_sql('price')} AS price
           FROM listing_hits WHERE objectID IS NOT NULL),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (
             PARTITION BY objectID, in_a ORDER BY captured_at DESC, file_name DESC, hit_pos DESC) = 1),
a AS (SELECT * FROM latest WHERE in_a), b AS (SELECT * FROM latest WHERE NOT in_a)
SELECT coalesce(a.objectID, b.objectID) AS objectID,
       CASE WHEN a.objectID IS NULL THEN 'new' WHEN b.objectID IS NULL THEN 'gone'
            WHEN a.price IS DISTINCT FROM b.price THEN 'changed' ELSE 'same' END AS status,
       a.price AS price_a, b.price AS price_b
FROM a FULL OUTER JOIN b ON a.objectID = b.objectID
"""

PRICE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT objectID, captured_at, file_name, hit_pos, price FROM listing_hits
           WHERE objectID IS NOT NULL AND price IS NOT NULL
             AND NOT (isnan(price) OR lower(CAST(price AS VARCHAR)) LIKE '%nan%')),
l AS (SELECT *, lag(price) OVER (PARTITION BY objectID ORDER BY captured_at, file_name, hit_pos)
                AS prev_price FROM p),
c AS (SELECT * FROM l WHERE prev_price IS NULL OR prev_price <> price)
SELECT objectID, captured_at AS valid_from,
       lead(captured_at) OVER (PARTITION BY objectID ORDER BY captured_at, file_name, hit_pos)
         AS valid_to, price, prev_price
FROM c
"""

CATEGORY_ROLLUP_SQL = f"""
WITH {_CATALOG}
SELECT CASE grouping(categories_l0, categories_l1) WHEN 0 THEN 'l0_l1' WHEN 1 THEN 'l0'
            ELSE 'all' END AS grouping,
       categories_l0, categories_l1, count(*) AS n_products, avg(price) AS avg_price
FROM catalog GROUP BY ROLLUP (categories_l0, categories_l1)
"""

SELLER_CATEGORY_SQL = f"""
WITH {_CATALOG},
pairs AS (SELECT {_strip_sql('seller_name')} AS seller, categories_l0, count(*) AS n_products
          FROM catalog GROUP BY 1, 2)
SELECT seller, categories_l0, n_products,
       n_products / sum(n_products) OVER (PARTITION BY seller) AS share
FROM pairs
"""

BRAND_SHARE_SQL = f"""
WITH {_CATALOG},
rows AS (SELECT categories_l0, lower({_strip_sql('brand_name')}) AS brand FROM catalog
         WHERE categories_l0 IS NOT NULL),
totals AS (SELECT categories_l0, count(*) AS total FROM rows GROUP BY 1),
per_brand AS (SELECT categories_l0, brand, count(*) AS n_products FROM rows
              WHERE brand IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY categories_l0
                                       ORDER BY n_products DESC, brand) AS rank FROM per_brand)
SELECT categories_l0, CAST(rank AS INTEGER) AS rank, brand, n_products,
       n_products / total AS share
FROM ranked JOIN totals USING (categories_l0) WHERE rank <= 5
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_CATALOG},
priced AS (SELECT * FROM catalog WHERE categories_last IS NOT NULL AND price IS NOT NULL),
medians AS (SELECT categories_last, median(price) AS median FROM priced GROUP BY 1)
SELECT objectID, categories_last, price, median, price / median AS ratio
FROM priced JOIN medians USING (categories_last) WHERE price > 10 * median
"""

STRIPPED_TITLES_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos, {_strip_sql('title')} AS title FROM distinct_hits
"""

BRAND_IMAGE_FLAGS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos, coalesce(length(brand_image_path) > 0, false) AS has_brand_image
FROM distinct_hits
"""


def _distinct_len_sql(expr: str) -> str:
    return (f"coalesce(len(list_distinct({expr})) + "
            f"CASE WHEN list_count({expr}) < len({expr}) THEN 1 ELSE 0 END, 0)")


CATEGORY_COUNTS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos,
       CAST({_distinct_len_sql('categories.l0')} AS INTEGER) AS n_categories_l0,
       CAST({_distinct_len_sql('categories.l1')} AS INTEGER) AS n_categories_l1,
       CAST({_distinct_len_sql('categories.l2')} AS INTEGER) AS n_categories_l2
FROM distinct_hits
"""

TOP_SALES_COUNTS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos,
       CAST(CASE WHEN banner.categories IS NULL
                   OR list_count(banner.categories) < len(banner.categories) THEN 0
                 ELSE len(list_filter(banner.categories, lambda x: contains(x, 'topSales'))) END
            AS INTEGER) AS n_topsales
FROM distinct_hits
"""

PRIMARY_CATEGORIES_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos, {_strip_sql('categories.l0[1]')} AS categories_l0,
       {_strip_sql('categories.l1[1]')} AS categories_l1,
       {_strip_sql('categories.l2[1]')} AS categories_l2,
       {_strip_sql('categories."last"[1]')} AS categories_last
FROM distinct_hits
"""

PROMOTED_PATHS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos,
       {_num_sql('delivery_offers.min_fee.as_float')} AS delivery_offers_min_fee,
       prices.per_item.unit AS prices_per_item_unit
FROM distinct_hits
"""

SAFE_LENGTHS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos, CAST(coalesce(len(thumbnails), 0) AS INTEGER) AS n_thumbnails,
       CAST(coalesce(len(list_distinct(json_keys(catalog_attribute_facet))), 0) AS INTEGER)
         AS n_attributes
FROM distinct_hits
"""

BRAND_VARIANTS_SQL = f"""
WITH {_DISTINCT_HITS},
spellings AS (SELECT lower({_strip_sql('brand_name')}) AS brand, brand_name, count(*) AS n
              FROM distinct_hits WHERE brand_name IS NOT NULL GROUP BY 1, 2)
SELECT brand, count(*) AS n_variants, list_sort(list(brand_name)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_hits
FROM spellings GROUP BY brand HAVING count(*) >= 2
"""


_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN",
              "string": "VARCHAR", "timestamp": "TIMESTAMPTZ"}
_HIT_SCALARS = [(n, t) for n, t in LISTING_HITS_COLUMNS
                if not t.startswith(("struct", "array", "map"))]
_HIT_NAMES = [n for n, _ in _HIT_SCALARS]
_HIT_TYPES = dict(_HIT_SCALARS)
_TRAINING_NAMES = [n for n, _ in TRAINING_ROWS_COLUMNS]
_EXTRA = [(n, d) for n, d in TRAINING_ROWS_COLUMNS if n not in _HIT_NAMES]

UNION_BY_NAME_SQL = (
    "SELECT " + ", ".join(f'"{n}"' for n in _HIT_NAMES) + ", "
    + ", ".join(f'CAST(NULL AS {_SQL_TYPES[d]}) AS "{n}"' for n, d in _EXTRA)
    + " FROM listing_hits\nUNION ALL\nSELECT "
    + ", ".join(f'"{n}"' if n in _TRAINING_NAMES
                else f'CAST(NULL AS {_SQL_TYPES[_HIT_TYPES[n]]}) AS "{n}"' for n in _HIT_NAMES)
    + ", " + ", ".join(f'"{n}"' for n, _ in _EXTRA) + " FROM training_rows"
)

HIT_PRODUCT_ROWS_SQL = f"""
WITH {_DISTINCT_HITS}
SELECT file_name, hit_pos, objectID, model_id, article_id, {_strip_sql('title')} AS title,
       {_num_sql('price')} AS price, {_num_sql('vat_rate')} AS vat_rate,
       {_num_sql('ecopart')} AS ecopart, {_num_sql('discount')} AS discount,
       {_num_sql('delivery_offers.min_fee.as_float')} AS delivery_offers_min_fee,
       {_num_sql('ranking_score_v1')} AS ranking_score_v1, seller_name, seller_country_id,
       brand_name, {_num_sql('rating')} AS rating, rating_count, unit_type,
       {_num_sql('unit_price')} AS unit_price, {_num_sql('min_quantity')} AS min_quantity,
       models_count,
       {_strip_sql('categories.l0[1]')} AS categories_l0,
       {_strip_sql('categories.l1[1]')} AS categories_l1,
       {_strip_sql('categories.l2[1]')} AS categories_l2,
       {_strip_sql('categories."last"[1]')} AS categories_last,
       CAST({_distinct_len_sql('categories.l0')} AS INTEGER) AS n_categories_l0,
       CAST({_distinct_len_sql('categories.l1')} AS INTEGER) AS n_categories_l1,
       CAST({_distinct_len_sql('categories.l2')} AS INTEGER) AS n_categories_l2,
       CAST(coalesce(len(thumbnails), 0) AS INTEGER) AS n_thumbnails,
       CAST(coalesce(len(list_distinct(json_keys(catalog_attribute_facet))), 0) AS INTEGER)
         AS n_attributes,
       CAST(CASE WHEN banner.categories IS NULL
                   OR list_count(banner.categories) < len(banner.categories) THEN 0
                 ELSE len(list_filter(banner.categories, lambda x: contains(x, 'topSales'))) END
            AS INTEGER) AS n_topsales,
       coalesce(length(brand_image_path) > 0, false) AS has_brand_image,
       has_free_delivery, has_relay_delivery, has_1day_delivery, on_sale, indexable
FROM distinct_hits
"""

FACET_ENTRIES_SQL = f"""
WITH {_DISTINCT_HITS},
k AS (SELECT file_name, hit_pos, catalog_attribute_facet AS f,
             unnest(json_keys(catalog_attribute_facet)) AS label,
             unnest(generate_series(1, len(json_keys(catalog_attribute_facet)))) AS pos
      FROM distinct_hits WHERE catalog_attribute_facet IS NOT NULL)
SELECT file_name, hit_pos, CAST(pos AS INTEGER) AS pos, label,
       json_extract_string(f, '$."' || replace(label, '"', '\\\\"') || '"') AS value
FROM k
"""

FACET_LABEL_STATS_SQL = f"""
WITH entries AS ({FACET_ENTRIES_SQL}),
per_value AS (SELECT label, value, count(*) AS n FROM entries GROUP BY 1, 2)
SELECT label, sum(n) AS n_hits,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS n_null,
       count(value) AS n_distinct,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value
FROM per_value GROUP BY label
"""

_SELLER_PRICES = (f"{_DISTINCT_HITS}, prices AS (SELECT *, {_strip_sql('seller_name')} AS seller FROM distinct_hits "
                  "WHERE objectID IS NOT NULL AND seller_name IS NOT NULL AND price > 0 AND price < 'inf'::DOUBLE "
                  f"AND NOT {_nan_sql('price')})")

SELLER_COMPETITION_SQL = f"""
WITH {_SELLER_PRICES},
offers AS (SELECT objectID, seller, price FROM prices QUALIFY row_number() OVER (
             PARTITION BY objectID, seller ORDER BY captured_at DESC, file_name DESC, hit_pos DESC) = 1),
compared AS (SELECT a.seller, a.objectID, a.price, min(b.price) AS other
             FROM offers a LEFT JOIN offers b ON a.objectID = b.objectID AND a.seller <> b.seller
             GROUP BY ALL)
SELECT seller, count(*) AS n_offers, count(other) AS n_contested,
       count(*) FILTER (price <= other) AS n_cheapest,
       CASE WHEN count(other) > 0 THEN count(*) FILTER (price <= other) / count(other) END AS cheapest_share,
       avg(price / other) AS mean_price_ratio
FROM compared GROUP BY seller
"""

SELLER_PRICE_INDEX_SQL = f"""
WITH RECURSIVE {_SELLER_PRICES},
daily AS (SELECT seller, objectID, CAST(timezone('UTC', captured_at) AS DATE) AS day, avg(price) AS price
          FROM prices GROUP BY ALL),
links AS (SELECT a.seller, a.day, count(*) AS n_products, count(b.price) AS n_matched,
                 exp(avg(ln(a.price / b.price))) AS link
          FROM daily a LEFT JOIN daily b
            ON a.seller = b.seller AND a.objectID = b.objectID AND b.day = a.day - 1
          GROUP BY a.seller, a.day),
numbered AS (SELECT *, row_number() OVER (PARTITION BY seller ORDER BY day) AS n FROM links),
chain AS (SELECT seller, n, 100.0::DOUBLE AS price_index FROM numbered WHERE n = 1
          UNION ALL
          SELECT c.seller, x.n, c.price_index * coalesce(x.link, 1)
          FROM chain c JOIN numbered x ON x.seller = c.seller AND x.n = c.n + 1)
SELECT seller, day, n_products, n_matched, link, price_index FROM numbered JOIN chain USING (seller, n)
"""

PROMOTION_CHECK_SQL = f"""
WITH {_DISTINCT_HITS},
offers AS (SELECT file_name, hit_pos, objectID, {_strip_sql('seller_name')} AS seller, captured_at, price,
                  CASE WHEN NOT isnan(discount) THEN discount END AS discount
           FROM distinct_hits
           WHERE objectID IS NOT NULL AND seller_name IS NOT NULL AND isfinite(price) AND price > 0),
flagged AS (SELECT *, coalesce(discount > 0, false) AS promoted,
                   coalesce(lag(discount > 0) OVER w, false) AS follows
            FROM offers WINDOW w AS (PARTITION BY objectID, seller ORDER BY captured_at, file_name, hit_pos)),
runs AS (SELECT *, sum(CASE WHEN promoted AND NOT follows THEN 1 ELSE 0 END) OVER
                   (PARTITION BY objectID, seller ORDER BY captured_at, file_name, hit_pos) AS run
         FROM flagged),
starts AS (SELECT *, max(captured_at) OVER r AS ended_at, count(*) OVER r AS n_offers
           FROM runs WHERE promoted WINDOW r AS (PARTITION BY objectID, seller, run)),
firsts AS (SELECT * FROM starts WHERE NOT follows),
priors AS (SELECT f.file_name, f.hit_pos, min(o.price) AS prior_price
           FROM firsts f JOIN offers o ON o.objectID = f.objectID AND o.seller = f.seller
            AND o.captured_at < f.captured_at AND o.captured_at >= f.captured_at - INTERVAL 720 HOUR
           GROUP BY ALL)
SELECT file_name, hit_pos, objectID, seller, captured_at AS started_at, ended_at, n_offers, discount, price, prior_price,
       100 * (1 - price / prior_price) AS real_discount
FROM firsts LEFT JOIN priors USING (file_name, hit_pos)
"""
