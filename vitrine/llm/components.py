"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to the ``root`` that stands for its component.

    Every round lets each node follow its neighbour with the least hash and merges
    the two, which removes a constant share of the nodes, so the number of rounds
    grows with the logarithm of the longest chain. A table without edges gives an
    empty mapping.
    """
    edges = staged(edges.where("a <> b").distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = F.min(F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("node")))
        follows = staged(
            both.groupBy(F.col("a").alias("node")).agg(least.alias("least"))
            .select("node", F.when(F.col("least.hash") < F.xxhash64("node"), F.col("least.node")).otherwise(F.col("node")).alias("next")), "follows")
        if roots is None:
            roots = follows.withColumnRenamed("next", "root")
        else:
            roots = staged(roots.join(follows.withColumnRenamed("node", "root"), "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), "roots")
        end = lambda side: follows.select(F.col("node").alias(side), F.col("next").alias(f"{side}_next"))
        edges = staged(edges.join(end("a"), "a").join(end("b"), "b")
                       .select(F.col("a_next").alias("a"), F.col("b_next").alias("b")).where("a <> b").distinct(), "edges")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
