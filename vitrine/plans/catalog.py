"""Catalog load jobs over landed raw listing files (``raw_listings``).

``build_catalog`` is the whole load: scan one landing per file, slice, repair
and parse payloads, quarantine rejects, explode hits, project the 35 product
columns, keep the first hit per objectID, tag categorical columns and publish.
Parsed payloads are staged once as Parquet so that the rejects table and the
product table are both derived from one parse of the raw text.

``incremental_ingest`` builds the same table in resumable batches keyed by a
manifest of processed file names, and ``refresh_upsert`` merges late files
into a published catalog.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.payload import ESCAPE_RULES, QUOTE_RULES
from vitrine.functions.payload import escape_repair as repair_escapes
from vitrine.functions.payload import quote_repair as repair_quotes
from vitrine.operators import payloads as P
from vitrine.operators.hits import PRODUCT_COLUMN_NAMES, PRODUCT_COLUMNS
from vitrine.operators.relational import dense_ordinal, first_by
from vitrine.operators.schema import tag_categoricals
from vitrine.session import run_folder, table_exists
from vitrine.sources import store
from vitrine.sources.landing import land, landing_report
from vitrine.sources.parted import PartedTable
from vitrine.sources.tables import RAW_LISTINGS, raw_listings

LINEAGE = ["source_file", "hit_pos"]
MANIFEST_SCHEMA = "file_name string, batch_id string, processed_at timestamp"
BATCHES_AT_ONCE = 4
RAW_COLUMNS = ["file_name", "raw", "legacy", "landed_at"]
DEFAULT_REFRESH_CUT = datetime(2026, 3, 16, tzinfo=timezone.utc)


# ---------------------------------------------------------------- operators

def product_hits(parsed: DataFrame) -> DataFrame:
    """Every hit of the parseable files, projected, with its source file and position."""
    rows = P.hit_product_columns(P.explode_parsed(parsed))
    return rows.select(F.col("file_name").alias("source_file"),
                       F.col("hit_pos").cast("int").alias("hit_pos"), *PRODUCT_COLUMN_NAMES)


def first_per_product(rows: DataFrame) -> DataFrame:
    """One row per objectID (NULL ids form one row): the hit first by file then position."""
    return first_by(rows, ["objectID"], [F.col("source_file"), F.col("hit_pos")]).select(
        *PRODUCT_COLUMN_NAMES, *LINEAGE
    )


def products_of(catalog: DataFrame) -> DataFrame:
    """The 35 product columns of a published catalog (lineage dropped)."""
    return catalog.select(*PRODUCT_COLUMN_NAMES)


# ---------------------------------------------------------------- whole load

def stage_parsed(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Parse every file's payload once and stage the result as Parquet."""
    parsed = P.parse_payloads(P.first_landings(raw), keep_text=True)
    parsed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_catalog(spark: SparkSession, raw: DataFrame, store_dir: str,
                  refresh: bool = False) -> DataFrame:
    """Build and publish the product catalog; return the published table.

    When a published version exists and ``refresh`` is false, it is returned
    without reading the raw files. Rejected files are appended to the rejects
    table of the store, and text columns with few distinct values are tagged
    categorical in the published schema.
    """
    base = store_dir.rstrip("/")
    products_base = f"{base}/products"
    if not refresh:
        published = store.read_latest(spark, products_base)
        if published is not None:
            return published
    run = store.new_version_name()
    staged = stage_parsed(spark, raw, f"{base}/staged/{run}")
    store.append(P.payload_rejects(staged), f"{base}/rejects")
    # The deduplicated catalog is written once untagged; the categorical
    # statistics and the tagged publish then both read that copy instead of
    # recomputing the dedup.
    untagged_path = f"{base}/untagged/{run}"
    first_per_product(product_hits(staged)).write.mode("errorifexists").parquet(untagged_path)
    catalog = spark.read.parquet(untagged_path)
    path = store.publish(tag_categoricals(catalog), products_base)
    return spark.read.parquet(path)


# ---------------------------------------------------------- incremental load

def default_cut_times(raw: DataFrame, window_days: int = 28) -> list[datetime]:
    """Each UTC midnight of the crawl window, then one cut after the last landing.

    The window starts on the UTC day of the first landing and lasts
    ``window_days`` days; files landed after it are taken by the final cut.
    """
    row = raw.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    lo = row["lo"].astimezone(timezone.utc) if row["lo"].tzinfo else row["lo"].replace(tzinfo=timezone.utc)
    hi = row["hi"].astimezone(timezone.utc) if row["hi"].tzinfo else row["hi"].replace(tzinfo=timezone.utc)
    first_day = datetime(lo.year, lo.month, lo.day, tzinfo=timezone.utc)
    cuts = [first_day + timedelta(days=d) for d in range(1, window_days + 1)]
    final = hi + timedelta(microseconds=1)
    return [c for c in cuts if c < final] + [final]


def ingest_run(spark: SparkSession, raw: DataFrame, store_dir: str, cut: datetime,
               batch_size: int = 1000, max_batches: int | None = None) -> int:
    """Process files landed at or before ``cut`` and not yet in the manifest.

    Pending names are numbered in binary order and cut into batches of
    ``batch_size``. A batch is too small to fill a cluster, so a few are staged
    at once. Each batch's rows are staged before its names are
    appended to the manifest, so a stop between the two only replays these
    batches, and the replayed rows are absorbed by the per-product dedup.
    Returns the number of batches processed.
    """
    base = store_dir.rstrip("/")
    manifest_path = f"{base}/manifest"
    manifest = store.read_or_empty(spark, manifest_path, MANIFEST_SCHEMA)
    landed = raw.where(F.col("landed_at") <= F.lit(cut))
    # Names alone decide what is pending, so a run moves and stages only the texts that it will parse.
    numbered = dense_ordinal(landed.select("file_name").join(manifest.select("file_name"), "file_name", "left_anti"), "file_name")
    if numbered.isEmpty():
        return 0
    batch = F.floor((F.col("ordinal") - 1) / batch_size)
    batches_path = f"{base}/runs/{store.new_version_name()}"
    (P.first_landings(landed.join(numbered.select("file_name", batch.alias("batch")), "file_name"))
     .select(*RAW_COLUMNS, "batch")
     .write.partitionBy("batch").mode("errorifexists").parquet(batches_path))
    staged_run = spark.read.schema(RAW_LISTINGS + ", batch bigint").parquet(batches_path)
    batch_ids = sorted(int(n.split("=", 1)[1]) for n in store.list_children(spark, batches_path)
                       if n.startswith("batch="))
    batch_ids = batch_ids[:max_batches]

    def stage(b: int) -> tuple[str, DataFrame]:
        batch_id = store.new_version_name()
        files = staged_run.where(F.col("batch") == b).select(*RAW_COLUMNS)
        parsed = stage_parsed(spark, files, f"{base}/staged/{batch_id}")
        store.append(first_per_product(product_hits(parsed)), f"{base}/batches/{batch_id}")
        return batch_id, parsed

    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        for start in range(0, len(batch_ids), BATCHES_AT_ONCE):
            staged = list(pool.map(stage, batch_ids[start:start + BATCHES_AT_ONCE]))
            store.append(reduce(DataFrame.unionByName, [P.payload_rejects(parsed) for _, parsed in staged]), f"{base}/rejects")
            store.append(reduce(DataFrame.unionByName, [
                parsed.select("file_name", F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("processed_at"))
                for batch_id, parsed in staged]), manifest_path)
    return len(batch_ids)


PUBLISHED_BATCHES_SCHEMA = "batch string"


def catalog_table(spark: SparkSession, store_dir: str, **columns: str) -> PartedTable:
    """The catalog of a store that is kept in parts, with any further columns given by name and type."""
    schema = product_schema()
    for name, dtype in columns.items():
        schema = schema.add(name, dtype)
    return PartedTable(spark, f"{store_dir.rstrip('/')}/products", "objectID", schema)


def publish_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Merge every staged batch not yet published into the published catalog.

    Only the parts that hold a product of these batches are written anew,
    deduplicated per objectID; the names of the merged batches are then
    appended to a list. A stop before that append only merges the same batches
    again, which the dedup absorbs, so nothing staged is lost.
    """
    base = store_dir.rstrip("/")
    table, done_path = catalog_table(spark, base), f"{base}/published_batches"
    staged = [n for n in store.list_children(spark, f"{base}/batches")
              if table_exists(spark, f"{base}/batches/{n}")]
    done = {r["batch"] for r in store.read_or_empty(spark, done_path, PUBLISHED_BATCHES_SCHEMA)
            .select("batch").collect()}
    todo = [n for n in staged if n not in done]
    if todo:
        new = spark.read.schema(table.schema).parquet(*[f"{base}/batches/{n}" for n in todo])
        table.update(new, lambda current: first_per_product(current.unionByName(new)))
        store.append(spark.createDataFrame([(n,) for n in todo], PUBLISHED_BATCHES_SCHEMA), done_path)
    return table.read()


def product_schema() -> StructType:
    """The columns of a catalog: product columns and the hit behind them."""
    return StructType.fromDDL(", ".join(f"{name} {dtype}" for name, dtype in [*PRODUCT_COLUMNS, ("source_file", "string"), ("hit_pos", "int")]))


def incremental_ingest(spark: SparkSession, raw: DataFrame, store_dir: str,
                       cuts: list[datetime] | None = None, batch_size: int = 1000) -> DataFrame:
    """Run the resumable ingest at each cut time, publishing after each run.

    A run that processes nothing leaves the published catalog as it is. Text
    columns with few distinct values are tagged categorical in the result.
    """
    for cut in default_cut_times(raw) if cuts is None else cuts:
        if ingest_run(spark, raw, store_dir, cut, batch_size):
            publish_batches(spark, store_dir)
    return tag_categoricals(publish_batches(spark, store_dir))


# --------------------------------------------------------------- upsert

def refresh_upsert(spark: SparkSession, raw: DataFrame, store_dir: str,
                   cut: datetime = DEFAULT_REFRESH_CUT) -> DataFrame:
    """Merge files first landed at or after ``cut`` into the catalog of the earlier files.

    The earlier catalog is built only if the store has none; after that, no payload
    of the earlier files is read. A product takes the hit first by file and
    position, so one without an earlier hit among the late files keeps its row.
    Only the parts of the catalog that hold a product of the late files are
    written anew. Returns, per objectID of the merged catalog, its action ('new',
    'replaced' or 'kept') and chosen hit.
    """
    base = store_dir.rstrip("/")
    table = catalog_table(spark, f"{base}/published", action="string")
    early = raw.where(F.col("landed_at") < F.lit(cut))
    if not table.exists:
        parsed = stage_parsed(spark, early, f"{base}/early/{store.new_version_name()}")
        store.append(P.payload_rejects(parsed), f"{base}/rejects")
        table.replace(first_per_product(product_hits(parsed)).withColumn("action", F.lit("new")))
    unseen = raw.where(F.col("landed_at") >= F.lit(cut)).join(early.select("file_name"), "file_name", "left_anti")
    parsed = stage_parsed(spark, unseen, f"{base}/late/{store.new_version_name()}")
    store.append(P.payload_rejects(parsed), f"{base}/rejects")
    late = product_hits(parsed)

    def merge(current: DataFrame) -> DataFrame:
        rows = current.drop("action").withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
        merged = first_by(rows, ["objectID"], [F.col("source_file"), F.col("hit_pos"), F.col("late")],
                          extra={"is_new": F.bool_and("late")})
        return merged.withColumn("action", F.when(F.col("is_new"), "new").when(F.col("late"), "replaced").otherwise("kept"))

    parts = table.update(late, merge)
    chosen = ["source_file", "hit_pos"]
    untouched = table.read(set(range(table.parts)) - parts).select("objectID", F.lit("kept").alias("action"), *chosen)
    return table.read(parts).select("objectID", "action", *chosen).unionByName(untouched)


# ------------------------------------------------------------ registered jobs

def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_payloads(P.first_landings(raw_listings(spark, tables_dir)))


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw files once each, numbered in binary file-name order."""
    return P.raw_scan(raw_listings(spark, tables_dir))


def payload_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search-results JSON text cut out of every raw listing row."""
    return P.payload_slices(raw_listings(spark, tables_dir))


def quote_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy payload slices with badly escaped quotes removed."""
    sliced = P.payload_slices(raw_listings(spark, tables_dir))
    return sliced.where(F.col("legacy") & F.col("payload").isNotNull()).select(
        "file_name", "landed_at", repair_quotes("payload").alias("repaired"))


def escape_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy payloads with byte and code-point escape texts replaced."""
    sliced = P.payload_slices(raw_listings(spark, tables_dir))
    return sliced.where(F.col("legacy") & F.col("payload").isNotNull()).select(
        "file_name", "landed_at", repair_escapes(repair_quotes("payload")).alias("repaired"))


def json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parseable and rejected raw listing files, with the rejection reason."""
    return P.json_quarantine(_parsed(spark, tables_dir))


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of rejected files, written to a new run folder."""
    base = run_folder(spark, "payload-rejects")
    staged = stage_parsed(spark, raw_listings(spark, tables_dir), f"{base}/staged")
    store.append(P.payload_rejects(staged), f"{base}/rejects")
    return spark.read.parquet(f"{base}/rejects")


def explode_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product hit of every parseable listing file."""
    return P.explode_hits(_parsed(spark, tables_dir))


def _exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.explode_parsed(_parsed(spark, tables_dir))


def drop_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level hit fields that survive the removal of unused and promoted fields."""
    return P.drop_fields(_exploded(spark, tables_dir))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw hit flattened into dotted leaf paths with JSON values."""
    return P.flatten_records(P.first_landings(raw_listings(spark, tables_dir)))


def payload_field_drift(spark: SparkSession, tables_dir: str, cut: datetime = DEFAULT_REFRESH_CUT) -> DataFrame:
    """Payload fields that appeared, vanished or changed type after ``cut``."""
    counts = P.field_types(P.first_landings(raw_listings(spark, tables_dir)), cut)
    path = f"{run_folder(spark, 'field-drift')}/counts"
    counts.write.parquet(path)
    return P.field_drift(spark.read.schema(counts.schema).parquet(path))


def raw_hit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known nested price and delivery paths of every raw hit."""
    return P.raw_hit_paths(_exploded(spark, tables_dir))


def project_catalog(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every raw hit projected onto the typed product columns, before dedup."""
    rows = P.project_catalog(_exploded(spark, tables_dir), strict=strict)
    return rows.select("file_name", F.col("hit_pos").cast("int").alias("hit_pos"),
                       *PRODUCT_COLUMN_NAMES)


def catalog_build(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                  refresh: bool = False) -> DataFrame:
    """Whole load job: the deduplicated 35-column product catalog.

    With a ``store_dir`` that holds a published catalog, that one is returned unless ``refresh`` is set.
    """
    store_dir = store_dir or run_folder(spark, "catalog")
    return products_of(build_catalog(spark, raw_listings(spark, tables_dir), store_dir, refresh))


def seller_listing_summary(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct products and average price per seller of the loaded catalog, read from ``store_dir`` if one is published there."""
    catalog = catalog_build(spark, tables_dir, store_dir)
    return catalog.where(F.col("objectID").isNotNull()).groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("price").alias("avg_price"))


def catalog_incremental_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The catalog built in resumable manifest-keyed batches at daily cut times."""
    store_dir = store_dir or run_folder(spark, "ingest")
    return products_of(incremental_ingest(spark, raw_listings(spark, tables_dir), store_dir))


def catalog_refresh_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Late listing files merged into a published catalog, with each product's action."""
    store_dir = store_dir or run_folder(spark, "upsert")
    return refresh_upsert(spark, raw_listings(spark, tables_dir), store_dir)


def raw_listing_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows landed into an empty store, one payload per file name."""
    attempts = raw_listings(spark, tables_dir)
    path = f"{run_folder(spark, 'landing')}/raw_listings"
    land(spark, attempts, path)
    return landing_report(spark, attempts, path)


# Reference SQL (DuckDB) for the raw-file jobs above, used as tests of them.
def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _replace_chain_sql(expr: str, rules) -> str:
    for search, repl in rules:
        expr = f"replace({expr}, {_sql_text(search)}, {_sql_text(repl)})"
    return expr


_FIRST_LANDINGS = ("firsts AS (SELECT * FROM raw_listings QUALIFY row_number() OVER "
                   "(PARTITION BY file_name ORDER BY landed_at, raw) = 1)")
_SLICE_PATTERN = r'(?s)\{"rawResults":(.*),"state":\{'
_SLICE_SQL = (f"CASE WHEN regexp_matches(raw, {_sql_text(_SLICE_PATTERN)}) "
              f"THEN regexp_extract(raw, {_sql_text(_SLICE_PATTERN)}, 1) END")

RAW_SCAN_SQL = f"""
WITH {_FIRST_LANDINGS}
SELECT row_number() OVER (ORDER BY file_name) AS ordinal, file_name, raw, legacy, landed_at
FROM firsts
"""

LANDED_FILES_SQL = f"""
WITH {_FIRST_LANDINGS},
tries AS (SELECT file_name, count(*) AS n FROM raw_listings GROUP BY 1)
SELECT file_name, raw, legacy, landed_at, n - 1 AS skipped_attempts
FROM firsts JOIN tries USING (file_name)
"""

PAYLOAD_SLICES_SQL = f"""
SELECT file_name, landed_at, legacy, {_SLICE_SQL} AS payload FROM raw_listings
"""

QUOTE_REPAIRED_SQL = f"""
WITH s AS (SELECT file_name, landed_at, {_SLICE_SQL} AS payload FROM raw_listings WHERE legacy)
SELECT file_name, landed_at, {_replace_chain_sql('payload', QUOTE_RULES)} AS repaired
FROM s WHERE payload IS NOT NULL
"""

ESCAPE_REPAIRED_SQL = f"""
WITH s AS (SELECT file_name, landed_at, {_SLICE_SQL} AS payload FROM raw_listings WHERE legacy)
SELECT file_name, landed_at,
       {_replace_chain_sql(_replace_chain_sql('payload', QUOTE_RULES), ESCAPE_RULES)} AS repaired
FROM s WHERE payload IS NOT NULL
"""
