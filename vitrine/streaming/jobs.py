"""Structured Streaming jobs over arriving listing files, hits and fetched pages.

Every job keeps its progress in a checkpoint under its store folder, so a
restarted query resumes where it stopped. Each micro-batch appends only its
output rows to a keyed change log (``vitrine.streaming.changelog``), which
readers resolve to one row per key and which is compacted now and then, so a
micro-batch costs what it writes rather than the size of the result. State
lives in Spark's state store (per-key aggregates and the keys already seen
for de-duplication). Late rows are counted in their own event-time window
however late they are, so no watermark expires state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.text import strip_ws
from vitrine.operators import payloads as P
from vitrine.operators.hits import PRODUCT_COLUMN_NAMES
from vitrine.plans.catalog import first_per_product, product_hits
from vitrine.sources import store
from vitrine.sources.tables import CRAWL_PAGES, LISTING_HITS, RAW_LISTINGS
from vitrine.streaming.changelog import ChangeLog

DAY = "1 day"


def _log_sink(log: ChangeLog):
    """A foreachBatch function appending each micro-batch to ``log``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, source: str, schema: str, max_files: int | None,
            pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source`` (only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


# ------------------------------------------------------------ raw listings

def catalog_stream(spark: SparkSession, source: str, store_dir: str,
                   max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Keep the product catalog current as raw listing files arrive.

    Each micro-batch takes the first landing of every file name not yet in
    the manifest, parses it, appends rejects, merges the products into the
    published catalog (first hit per objectID by file name then position,
    whatever the arrival order, through a change log resolved by that order)
    and finally records the names in the manifest, so a replayed batch
    changes nothing.
    """
    base = store_dir.rstrip("/")
    manifest_path = f"{base}/manifest"
    log = ChangeLog(spark, f"{base}/catalog", ["objectID"],
                    order=[F.col("source_file"), F.col("hit_pos")])

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = store.read_or_empty(spark, manifest_path, "file_name string, batch_id bigint")
        files = P.first_landings(batch).join(done.select("file_name"), "file_name", "left_anti")
        staged_path = f"{base}/staged/{store.new_version_name()}"
        P.parse_payloads(files, keep_text=True).write.parquet(staged_path)
        parsed = spark.read.parquet(staged_path)
        rejects = P.payload_rejects(parsed)
        old_rejects = store.read_or_empty(spark, f"{base}/rejects",
                                          "file_name string, landed_at timestamp, "
                                          "reason string, context string")
        store.append(rejects.join(old_rejects.select("file_name"), "file_name", "left_anti"),
                     f"{base}/rejects")
        log.append(first_per_product(product_hits(parsed)), batch_id)
        store.append(parsed.select("file_name", F.lit(batch_id).cast("bigint").alias("batch_id")),
                     manifest_path)

    query = (_stream(spark, source, RAW_LISTINGS, max_files, pattern).writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    published = log.current()
    if published is None:
        empty = spark.createDataFrame([], RAW_LISTINGS)
        return first_per_product(product_hits(P.parse_payloads(empty))).select(*PRODUCT_COLUMN_NAMES)
    return published.select(*PRODUCT_COLUMN_NAMES)


# -------------------------------------------------------------------- hits

def seller_counts_stream(spark: SparkSession, source: str, store_dir: str,
                         max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Hits and distinct products per (UTC day, seller) from the hit stream.

    Two stateful queries share the source: one de-duplicates hits by
    (file_name, hit_pos) and counts them per window and seller, the other
    de-duplicates (window, seller, objectID) and counts products.
    """
    base = store_dir.rstrip("/")
    keys = ["window_start", "seller"]

    hits = _stream(spark, source, LISTING_HITS, max_files, pattern)
    counted = (hits.dropDuplicates(["file_name", "hit_pos"])
               .groupBy(F.window("captured_at", DAY).start.alias("window_start"),
                        strip_ws("seller_name").alias("seller"))
               .agg(F.count(F.lit(1)).alias("n_hits")))
    products = (hits.where(F.col("objectID").isNotNull())
                .select(F.window("captured_at", DAY).start.alias("window_start"),
                        strip_ws("seller_name").alias("seller"), "objectID")
                .dropDuplicates(["window_start", "seller", "objectID"])
                .groupBy("window_start", "seller").agg(F.count(F.lit(1)).alias("n_products")))
    logs = {name: ChangeLog(spark, f"{base}/{name}", keys) for name in ("hits", "products")}
    queries = []
    for name, frame in (("hits", counted), ("products", products)):
        queries.append(frame.writeStream.outputMode("update")
                       .foreachBatch(_log_sink(logs[name]))
                       .option("checkpointLocation", f"{base}/checkpoint_{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        _run(q)
    n_hits = logs["hits"].current()
    if n_hits is None:
        return spark.createDataFrame([], "window_start timestamp, seller string, n_hits bigint, "
                                         "n_products bigint")
    n_products = logs["products"].current()
    if n_products is None:
        return n_hits.select(*keys, "n_hits", F.lit(0).cast("bigint").alias("n_products"))
    same = (n_hits["window_start"].eqNullSafe(n_products["window_start"])
            & n_hits["seller"].eqNullSafe(n_products["seller"]))
    joined = n_hits.join(n_products, same, "left")
    return joined.select(n_hits["window_start"], n_hits["seller"], "n_hits",
                         F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))


def current_state_stream(spark: SparkSession, source: str, store_dir: str,
                         max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """Each product's most recently captured hit, upserted by objectID.

    The newest capture wins by (captured_at, file_name, hit_pos), so a late
    row never replaces a newer one; n_captures counts distinct hits.
    """
    base = store_dir.rstrip("/")
    hits = _stream(spark, source, LISTING_HITS, max_files, pattern).where(F.col("objectID").isNotNull())
    order = F.struct("captured_at", "file_name", "hit_pos")
    row = F.struct("captured_at", "file_name", "hit_pos", "price", "seller_name")
    latest = (hits.dropDuplicates(["file_name", "hit_pos"]).groupBy("objectID")
              .agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("n_captures"))
              .select("objectID", "r.captured_at", "r.file_name", "r.hit_pos", "r.price",
                      "r.seller_name", "n_captures"))

    log = ChangeLog(spark, f"{base}/state", ["objectID"])
    _run(latest.writeStream.outputMode("update").foreachBatch(_log_sink(log))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    state = log.current()
    if state is None:
        return spark.createDataFrame([], "objectID string, captured_at timestamp, file_name string, "
                                         "hit_pos int, price double, seller_name string, "
                                         "n_captures bigint")
    return state


# ------------------------------------------------------------------- pages

def fetch_state_stream(spark: SparkSession, source: str, store_dir: str,
                       max_files: int | None = None, pattern: str | None = None) -> DataFrame:
    """The latest fetch outcome of every URL, upserted by url."""
    base = store_dir.rstrip("/")
    pages = _stream(spark, source, CRAWL_PAGES, max_files, pattern)
    status = F.col("status")
    success = status.between(200, 299)
    row = F.struct("page_id", "status", "fetched_at",
                   (F.coalesce(success, F.lit(False)) & F.col("html").isNotNull()).alias("ok"))
    failed = status.isNull() | ~F.coalesce(success, F.lit(False))
    state = (pages.groupBy("url")
             .agg(F.max_by(row, F.struct("fetched_at", "page_id")).alias("r"),
                  F.count(F.lit(1)).alias("n_fetches"),
                  F.bool_or(failed).alias("ever_failed"))
             .select("url", "r.page_id", "r.status", "r.fetched_at", "n_fetches", "r.ok",
                     "ever_failed"))

    log = ChangeLog(spark, f"{base}/state", ["url"])
    _run(state.writeStream.outputMode("update").foreachBatch(_log_sink(log))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    out = log.current()
    if out is None:
        return spark.createDataFrame([], "url string, page_id bigint, status int, "
                                         "fetched_at timestamp, n_fetches bigint, ok boolean, "
                                         "ever_failed boolean")
    return out
