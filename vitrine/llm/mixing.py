"""Mixing sources along a curriculum whose weights change over the training run.

Each source has a schedule: its weight at points of the run from 0 (start) to 1
(end), joined by straight lines. The integral of the schedule is the source's
share of the token budget. Within a source, documents follow one another in hash
order; a document takes its place in training where the integral reaches the
tokens demanded before it. Sorting by that position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, staged, unpacked, word_count

#: Integrated weights given to the sources in code point order, repeating.
CYCLE = (5.0, 2.0, 1.0)
#: Every other source starts at this multiple of its mean weight and falls steadily; the rest rise likewise.
TILT = 1.5


def cyclic_schedules(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """A schedule for each source of ``docs``: weights 5, 2, 1 by code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, CYCLE)), F.pmod(rank, F.lit(len(CYCLE))))
    start = weight * F.when(rank % 2 == 0, TILT).otherwise(2 - TILT)
    point = lambda at, w: F.struct(F.lit(at).alias("at"), w.alias("weight"))
    return (docs.select(F.col(source_col).alias("source")).distinct()
            .select("source", F.array(point(0.0, start), point(1.0, 2 * weight - start)).alias("points")))


def _integrated(schedules: DataFrame) -> DataFrame:
    """Add to each point the weight integrated up to it (``area``), and the whole integral as ``weight``."""
    area = """aggregate(sequence(1, size(points) - 1), 0D, (sum, i) -> CASE WHEN i > {upto} THEN sum ELSE
              sum + (points[i].at - points[i - 1].at) * (points[i].weight + points[i - 1].weight) / 2 END)"""
    return (schedules.withColumn("weight", F.expr(area.format(upto="size(points)")))
            .withColumn("points", F.expr(f"transform(points, (p, k) -> named_struct('at', p.at, 'weight', p.weight, 'area', {area.format(upto='k')}))")))


def _targets(sizes: DataFrame, budget: float, most_repeats: int) -> DataFrame:
    """Share ``budget`` times all tokens by weight; no source gets more than ``most_repeats`` times its size.

    Sources are taken in the order in which a rising common level fills them. A
    source is full if the level that the rest would need lies above its own limit.
    """
    limit = F.col("source_size") * most_repeats
    order = Window.orderBy(F.col("fills_at"), F.col("source"))
    upto, everything = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget - F.sum(limit).over(upto) + limit)
             / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")))
    common = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return (sizes.withColumn("fills_at", limit / F.col("weight")).withColumn("level", level)
            .withColumn("target", F.least(F.coalesce(common * F.col("weight"), limit.cast("double")), limit.cast("double")))
            .drop("fills_at", "level"))


def _training_time(points: Column, demand: Column) -> Column:
    """The time at which a schedule's integral reaches the fraction ``demand`` of its whole."""
    want = demand * F.element_at(points, -1)["area"]
    at = F.greatest(F.size(F.filter(points, lambda p: p["area"] <= want)), F.lit(1))
    at = F.least(at, F.size(points) - 1)
    a, b = F.element_at(points, at), F.element_at(points, at + 1)
    rest = want - a["area"]
    slope = (b["weight"] - a["weight"]) / (b["at"] - a["at"])
    root = F.sqrt(F.greatest(a["weight"] * a["weight"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(a["at"] + F.coalesce(F.try_divide(2 * rest, a["weight"] + root), F.lit(0.0)), b["at"])


def mix_sources(docs: DataFrame, schedules: DataFrame, budget: float = 1.5, most_repeats: int = 2,
                size: Column | None = None, text_col: str = "text", source_col: str = "source",
                id_col: str = "doc_id", buckets: int = 4096) -> DataFrame:
    """Add each row's part in the mix: ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``schedules`` has ``source`` and ``points`` (``at`` rising from 0 to 1, and
    ``weight`` above 0 somewhere); rows of a source without a schedule are not
    mixed and left out. Null is a source like any other. ``taken`` counts the words
    that the mix reads from the row, repeats included; the last row of a source's
    last pass may be read in part. ``positions`` has the training time of each pass
    over the row, none if the mix leaves it out. Rows without words take nothing.
    Repeated rows are mixed one by one. Input columns named like a result are replaced.

    Running totals are kept per hash bucket of a source, so a source that holds most
    of the corpus is spread over as many tasks as any other.
    """
    size = word_count(F.col(text_col)) if size is None else size
    order = F.xxhash64(F.col(id_col), F.col(text_col) if text_col in docs.columns else F.lit(0))
    bucket = F.floor((order / 2.0**64 + 0.5) * buckets).cast("int")
    source = F.struct(F.coalesce(F.col(source_col), F.lit("")).alias("name"), F.col(source_col).isNull().alias("none"))
    rows = packed(docs, size=size, order=order, bucket=bucket, source=source)

    totals = staged(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-totals")
    named = F.when(~F.col("source.none"), F.col("source.name"))
    of_source = _integrated(schedules.select(
        F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none")).alias("source"), "points"))
    sources = _targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size")).join(of_source, "source"), budget, most_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .drop("bucket_size").join(sources, "source"))

    within = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    mixed = (rows.join(starts, ["source", "bucket"])
             .withColumn("start", F.col("before") + F.sum("size").over(within) - F.col("size"))
             .withColumn("tokens", F.round("target").cast("long")))
    starts_of = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda p: p * F.col("source_size") + F.col("start"))
    read = F.filter(starts_of, lambda s: (s < F.col("tokens")) & (F.col("size") > 0))
    words = lambda s: F.least(F.col("size"), F.col("tokens") - s)
    mixed = (mixed.withColumn("taken", F.aggregate(read, F.lit(0).cast("long"), lambda total, s: total + words(s)))
             .withColumn("positions", F.transform(read, lambda s: _training_time(F.col("points"), (s + words(s) / 2) / F.col("tokens"))))
             .withColumn("source_name", named))
    return unpacked(mixed, "size", "source_size", "target", "taken", "positions")


def training_order(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document once per whole pass over it, sorted by training position.

    The columns are those of ``docs``. A document that the mix reads in part counts
    as read if at least half of its words are.
    """
    needed = [options.get(f"{name}_col", default) for name, default in (("id", "doc_id"), ("source", "source"), ("text", "text"))]
    mixed = mix_sources(docs.select(*needed, F.struct("*").alias("mixed_row")), schedules, **options)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    passes = F.slice("positions", F.lit(1), times)
    return (mixed.select("mixed_row", F.explode(passes).alias("position"))
            .orderBy("position").select("mixed_row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half epochs with weights 5, 2, 1 over the sources, in training order."""
    docs = staged(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")), "mix-sizes")
    mixed = mix_sources(docs, cyclic_schedules(docs), size=F.col("words"))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))
            .orderBy("position", "doc_id"))
