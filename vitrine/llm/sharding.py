"""Cutting a corpus into shards of near-equal bytes with sampled splitters.

Rows are ordered by a key that keeps equal texts together. Keys are drawn in
proportion to row size, quantiles of the draws become range boundaries, and any
range that turns out overfull is divided again. Exact sums over the ranges then
place the shard boundaries, so shards differ by no more than about one row.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import literal_array, packed, read_table, staged, unpacked

#: Draws per range; the size of a range then varies by about an eighth.
DRAWS = 64
#: A range is overfull when it holds this many times its share.
OVERFULL = 2.0


def _at_most(sorted_values: list[int], key: Column) -> Column:
    """How many of the sorted values are at most ``key``: a search over every s-th value, then within one step."""
    if not sorted_values:
        return F.lit(0)
    step = isqrt(len(sorted_values)) or 1
    heads = F.size(F.filter(literal_array(sorted_values[::step]), lambda v: v <= key))
    block = F.slice(literal_array(sorted_values), (F.greatest(heads, F.lit(1)) - 1) * step + 1, F.lit(step))
    return F.when(heads == 0, 0).otherwise((heads - 1) * step + F.size(F.filter(block, lambda v: v <= key)))


def _load(rows: int, size: int) -> Column:
    """A row's share of all bytes and rows, so that neither big rows nor many tiny ones crowd a range."""
    return (F.col("size") / max(size, 1) + F.lit(1.0 / max(rows, 1))) / 2


def _splitters(keyed: DataFrame, rows: int, size: int, ranges: int) -> tuple[list[int], list]:
    """Range boundaries and the measured (range, rows, size) of each range, in key order."""
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    draws = F.floor(_load(rows, size) * ranges * DRAWS + chance).cast("int")
    drawn = keyed.withColumn("draws", draws).where("draws > 0").select("key", F.explode(F.expr("array_repeat(key, draws)")).alias("draw"))
    quantiles = lambda n: F.percentile_approx("draw", [i / n for i in range(1, n)], max(10_000, 50 * n))
    splitters = sorted(set(drawn.agg(quantiles(ranges).alias("q")).first().q or []))
    while True:
        in_range = _at_most(splitters, F.col("key"))
        measured = sorted(
            keyed.groupBy(in_range.alias("range"))
            .agg(F.count("*").alias("rows"), F.sum("size").alias("size"), F.sum(_load(rows, size)).alias("load"),
                 F.min("key").alias("low"), F.max("key").alias("high")).collect())
        overfull = [m.range for m in measured if m.load > OVERFULL / ranges and m.low < m.high]
        if not overfull:
            return splitters, measured
        finer = drawn.withColumn("range", in_range).where(F.col("range").isin(overfull))
        found = {v for r in finer.groupBy("range").agg(quantiles(8).alias("q")).collect() for v in r.q}
        # A range whose draws all share one key is cut just after that key.
        found |= {m.low + 1 for m in measured if m.range in overfull}
        if found <= set(splitters):
            return splitters, measured
        splitters = sorted(found | set(splitters))


def shard_by_size(docs: DataFrame, shards: int = 16, text_col: str = "text", id_col: str = "doc_id",
                  size: Column | None = None, text_key: Column | None = None,
                  range_rows: int = 1_000_000, range_bytes: int = 512 << 20) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to every row.

    ``size`` defaults to the UTF-8 bytes of the text plus one, so null and empty
    texts count 1. Equal texts are neighbours and share a shard unless a boundary
    falls among them. Repeated rows are placed one by one. With fewer rows than
    shards, some shards stay empty; an empty table gives an empty result. Input
    columns named like a result column are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + 1 if size is None else size
    text_key = F.xxhash64(text) if text_key is None else text_key
    own = F.xxhash64(F.col(id_col), F.monotonically_increasing_id())
    key = text_key.bitwiseAND(F.lit(-1 << 32)) + own.bitwiseAND(F.lit((1 << 32) - 1))
    rows = staged(packed(docs, size=size, key=key), "shard-rows")
    keyed = rows.select("key", "size")
    total = keyed.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    ranges = max(8 * shards, ceil(total.rows / range_rows), ceil(total.size / range_bytes))
    splitters, measured = _splitters(keyed, total.rows, total.size, ranges)

    ids = range(len(splitters) + 1)
    of = {m.range: m for m in measured}
    before = lambda field: [0, *accumulate(getattr(of[i], field) if i in of else 0 for i in ids)][:-1]
    rows_before, size_before = before("rows"), before("size")
    ranged = lambda df: df.withColumn("range", _at_most(splitters, F.col("key")))
    in_order = Window.partitionBy("range").orderBy("key")
    # Rows with equal keys are summed together, so the cut between two shards is a key.
    middle = F.get(literal_array(size_before), F.col("range")) + F.sum("size").over(in_order) - F.col("size") / 2
    cuts = sorted(
        ranged(keyed).withColumn("shard", F.least(F.floor(middle * shards / max(total.size, 1)), F.lit(shards - 1)))
        .groupBy("shard").agg(F.min("key").alias("first"), F.count("*").alias("rows")).collect())
    shard_at = F.get(literal_array([c.shard for c in cuts]), _at_most([c.first for c in cuts], F.col("key")) - 1)
    first_row = dict(zip([c.shard for c in cuts], [0, *accumulate(c.rows for c in cuts)]))
    place = F.get(literal_array(rows_before), F.col("range")) + F.row_number().over(in_order) - 1
    placed = (ranged(rows).withColumn("place", place).withColumn("shard", shard_at.cast("int"))
              .withColumn("slot", F.col("place") - F.get(literal_array([first_row.get(s, 0) for s in range(shards)]), F.col("shard"))))
    return unpacked(placed, "size", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"))
    placed = shard_by_size(docs, size=F.col("bytes") + 1, text_key=F.col("text_key"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
