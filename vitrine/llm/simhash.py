"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table row with its Hamming distances to fixed
reference fingerprints, the pivots. Two fingerprints within ``bits`` of each other
differ by no more than ``bits`` in every pivot distance, so one comparison of the
rows discards nearly all other pairs; what is left is verified bit by bit.

Pairs to compare come from splitting the 64 bits into ``bits + 2`` blocks: at least
two blocks of a linked pair are equal, so fingerprints meet in a bucket for each
pair of blocks and no link is missed. Crowded buckets are cut into pieces that are
compared two by two in separate tasks, and a task reports one link per fingerprint,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, staged
from vitrine.llm.components import connected_components

#: Pivot fingerprints; sixteen distances fill two longs.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {k}") for k in range(16)]
#: Fingerprints of a crowded bucket that are compared at a time.
PIECE = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles; bit k is set if it is set in over half of the shingles' hashes.

    Only A-Z are lower-cased. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` of a column, as a signed long with the same bits."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return of_batch(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivot_distances(pivots: list[int]) -> Column:
    """Eight distances of at most 64, one per byte of a long."""
    distance = lambda p: F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(p)))).cast("long")
    return sum((F.shiftleft(distance(p), 8 * k) for k, p in enumerate(pivots)), F.lit(0).cast("long"))


def _buckets(bits: int) -> Column:
    """One bucket for each pair of blocks, named by a hash of the pair and its bits."""
    edges = [64 * k // (bits + 2) for k in range(bits + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))))
                     for k, (a, b) in enumerate(combinations(masks, 2))])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[k] and b[k], every member pointing at the first row of its group."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _links_within(frame: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Link each fingerprint to the first of its group among the rows that share its ``meeting``."""
    meeting, prints = frame["meeting"].to_numpy(), frame["fingerprint"].to_numpy()
    table = np.stack([frame["near"].to_numpy(), frame["far"].to_numpy()], axis=1).view(np.int8)
    root, left = np.arange(len(frame)), np.arange(len(frame))
    for step in count(1):
        left = left[left + step < len(frame)]
        left = left[meeting[left] == meeting[left + step]]
        if not left.size:
            break
        a = left[root[left] != root[left + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= bits]
        a = a[np.bitwise_count((prints[a] ^ prints[a + step]).view(np.uint64)) <= bits]
        _merge(root, a, a + step)
    joined = root != np.arange(len(frame))
    return pd.DataFrame({"a": prints[joined], "b": prints[root[joined]]})


def fingerprint_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` among distinct ``fingerprint`` values that connect all those within ``bits`` of each other."""
    table = staged(prints.withColumn("near", _pivot_distances(PIVOTS[:8])).withColumn("far", _pivot_distances(PIVOTS[8:])), "pivot-table")
    in_buckets = table.withColumn("bucket", F.explode(_buckets(bits)))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int")
    met = (in_buckets.join(shared, "bucket").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
           .withColumn("meeting", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
           .select("meeting", "fingerprint", "near", "far"))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = frame["meeting"] == frame["meeting"].iloc[-1]
            held = frame[last]
            yield _links_within(frame[~last], bits)
        if held is not None:
            yield _links_within(held, bits)

    return met.repartition("meeting").sortWithinPartitions("meeting", "fingerprint").mapInPandas(compared, "a long, b long")


def _grouped(prints: DataFrame, bits: int) -> DataFrame:
    """``fingerprint`` and ``root``, equal for all fingerprints connected by links."""
    distinct = prints.select("fingerprint").distinct()
    roots = connected_components(fingerprint_links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, bits: int = 3,
                          text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the least id reachable over links. Null texts count as empty
    and all empty texts are linked. Rows without an id belong to a group but never
    name it; the group's id is null if no row has one. Repeated rows stay repeated.
    """
    prints = staged(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    groups = staged(_grouped(prints, bits), "groups")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    of_group = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(groups.join(of_group, "root").drop("root"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, bits: int = 3,
                  text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps one: the least id, then the least text hash."""
    # One key for the join and for repeated rows, so that whole texts are shuffled at most once.
    # Null ids are equal within a struct.
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    prints = staged(docs.select(key.alias("key"), fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    kept = (prints.groupBy("fingerprint").agg(F.min("key").alias("key")).join(_grouped(prints, bits), "fingerprint")
            .groupBy("root").agg(F.min("key").alias("key")).select("key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints differ in at most three bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
