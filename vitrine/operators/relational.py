"""Keyed deduplication, latest-row selection and name-aligned unions.

"First row per key" and "latest row per key" are written as aggregates
(``min_by`` / ``max_by`` over a struct of the whole row) rather than as a
``row_number`` window: aggregates combine map-side, so a key that holds a
large share of the rows is reduced inside every input task before the shuffle
instead of being sorted by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from vitrine.sources.store import written_once


def _pick(df: DataFrame, keys: list[str], order: list[Column], use_max: bool,
          extra: dict[str, Column] | None = None) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    agg = F.max_by(row, ordering) if use_max else F.min_by(row, ordering)
    aggs = [agg.alias("_row")] + [c.alias(n) for n, c in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                      *[F.col(n) for n in (extra or {})])


def first_by(df: DataFrame, keys: list[str], order: list[Column],
             extra: dict[str, Column] | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` (NULL keys form one group).

    ``extra`` adds further aggregates of each group (e.g. a count).
    """
    return _pick(df, keys, order, use_max=False, extra=extra)


def last_by(df: DataFrame, keys: list[str], order: list[Column],
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order``."""
    return _pick(df, keys, order, use_max=True, extra=extra)


def dedup_first(df: DataFrame, key: str = "objectID",
                order: tuple[str, ...] = ("file_name", "hit_pos")) -> DataFrame:
    """First row per key, by file name in binary order and then hit position.

    Binary order means 'a-page-10.json' comes before 'a-page-2.json'. The
    result does not depend on input order or partitioning, and applying it
    twice changes nothing.
    """
    return first_by(df, [key], [F.col(c) for c in order])


_NUMERIC_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4, FloatType: 5, DoubleType: 6}


def _widen(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, DecimalType) or isinstance(b, DecimalType):
        return DoubleType()
    raise TypeError(f"cannot align {a.simpleString()} with {b.simpleString()}")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned on column names (exact, case-sensitive).

    Columns keep first-seen order; a column missing from one input is NULL in
    its rows, and numeric types widen (int with bigint gives bigint).
    """
    order: list[str] = []
    types: dict[str, DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
            else:
                types[f.name] = _widen(types[f.name], f.dataType)

    def aligned(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            (F.col(f"`{c}`") if c in present else F.lit(None)).cast(types[c]).alias(c) for c in order
        ])

    return reduce(lambda a, b: a.unionAll(b), [aligned(df) for df in frames])


def dense_ordinal(values: DataFrame, col: str, name: str = "ordinal",
                  partitions: int | None = None) -> DataFrame:
    """1-based rank of each distinct value of ``col`` in ascending (binary) order.

    A global ``row_number()`` would pull every row into one task. Instead the
    distinct values are range-partitioned and sorted; each task numbers its
    own rows, and a table of per-partition counts -- one row per partition, so
    its size is bounded by the partition count, not by the data -- gives every
    partition its offset through a broadcast join.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    n = partitions or int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = written_once(
        distinct.repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .select(col, F.monotonically_increasing_id().alias("_id"))
        .select(col, F.shiftright("_id", 33).alias("_part"),
                F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local")), "ordinals")
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return ranked.join(F.broadcast(offsets), "_part").select(
        col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).alias(name)
    )


def exact_medians(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of non-NULL ``value`` per ``group`` (mean of the two middle values).

    Each distinct value is counted first, which combines in the tasks that read
    it, so a value that fills most of a group is one row like any other. Running
    counts over the range-partitioned distinct values then find the middle:
    every task sums its own rows, and per (partition, group) totals -- at most
    partitions + groups rows -- give each slice what lies before it. The counted
    values are written once with their partition, as its bounds are sampled anew
    whenever a plan runs.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    sliced = written_once(counted.repartitionByRange(n, group, value).withColumn("_part", F.spark_partition_id()), "median-slices")
    totals = sliced.groupBy(group, "_part").agg(F.sum("_n").alias("_slice"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_part", F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_before"),
                            F.sum("_slice").over(Window.partitionBy(group)).alias("_all"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_part").orderBy(value))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds = lambda rank: (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)
    return (sliced.join(offsets, [group, "_part"]).withColumn("_upto", upto).where(holds(low) | holds(high))
            .groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias("median")))
