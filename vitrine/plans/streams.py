"""Streaming jobs run over a tables folder, each to completion (available-now trigger).

A table may be a folder of Parquet files, which is then the stream's source, or a
single file, which is streamed from the tables folder by its name. Newly landed
files are picked up by the next run, and the checkpoint under the job's store
folder makes a restarted run resume without loss or duplicates: give the same
``store_dir`` again to go on. Without one, a job starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import is_folder, run_folder
from vitrine.streaming import jobs


def _source(spark: SparkSession, tables_dir: str, table: str) -> dict[str, str]:
    """Where a table's files arrive: its own folder, or the tables folder with the file's name."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    return {"source": path} if is_folder(spark, path) else {"source": tables_dir, "pattern": f"{table}.parquet"}


def raw_listings_stream_catalog(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The product catalog maintained continuously from arriving raw listing files."""
    return jobs.catalog_stream(spark, store_dir=store_dir or run_folder(spark, "catalog-stream"), **_source(spark, tables_dir, "raw_listings"))


def hits_stream_seller_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hits and distinct products per seller and UTC day from the hit stream."""
    return jobs.seller_counts_stream(spark, store_dir=store_dir or run_folder(spark, "seller-counts"), **_source(spark, tables_dir, "listing_hits"))


def hits_stream_current_state(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each product's most recently captured hit, kept current from the hit stream."""
    return jobs.current_state_stream(spark, store_dir=store_dir or run_folder(spark, "current-state"), **_source(spark, tables_dir, "listing_hits"))


def pages_stream_fetch_state(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The latest fetch outcome of every URL from the stream of fetched pages."""
    return jobs.fetch_state_stream(spark, store_dir=store_dir or run_folder(spark, "fetch-state"), **_source(spark, tables_dir, "crawl_pages"))


# Reference SQL (DuckDB) for the final state of each stream: the batch result
# over the whole table, which a completed stream must equal.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SELLER = f"regexp_replace(seller_name, '^{_WS}+|{_WS}+$', '', 'g')"

SELLER_DAY_COUNTS_SQL = f"""
WITH h AS (SELECT * FROM listing_hits
           QUALIFY row_number() OVER (PARTITION BY file_name, hit_pos) = 1)
SELECT timezone('UTC', date_trunc('day', timezone('UTC', captured_at))) AS window_start,
       {_SELLER} AS seller, count(*) AS n_hits, count(DISTINCT objectID) AS n_products
FROM h GROUP BY 1, 2
"""

LATEST_HIT_PER_PRODUCT_SQL = """
WITH h AS (SELECT * FROM listing_hits WHERE objectID IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY file_name, hit_pos) = 1),
r AS (SELECT *, count(*) OVER (PARTITION BY objectID) AS n_captures FROM h)
SELECT objectID, captured_at, file_name, hit_pos, price, seller_name, n_captures FROM r
QUALIFY row_number() OVER (PARTITION BY objectID
                           ORDER BY captured_at DESC, file_name DESC, hit_pos DESC) = 1
"""

URL_FETCH_STATE_SQL = """
WITH p AS (SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
                  bool_or(status IS NULL OR status NOT BETWEEN 200 AND 299)
                    OVER (PARTITION BY url) AS ever_failed
           FROM crawl_pages)
SELECT url, page_id, status, fetched_at, n_fetches,
       coalesce(status BETWEEN 200 AND 299, false) AND html IS NOT NULL AS ok, ever_failed
FROM p QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""
