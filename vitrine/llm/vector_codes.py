"""Vector compression: each part of a vector is replaced by its nearest codebook entry.

Exact integer distances decide. Every part's distances to a few fixed pivots are
computed once and stored. In each round the entries' distances to the same pivots give a
lower bound for every part and entry: entries are tried in the order of their bounds,
and those that cannot beat the best one found so far are never evaluated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, staged, unpacked

#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Rounded components beyond this count as it, which keeps every distance within 64 bits.
LARGEST = 1 << 26
#: Entries tried at once, and parts handled at once, per step of a search.
TRIED, BLOCK = 16, 4096
#: Stored distances are rounded; bounds are lowered by this share of the longest one.
SLACK = 1e-6


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as whole numbers, shaped (vector, part, position)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, -1)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    apart = a - b
    return np.einsum("...w,...w->...", apart, apart)


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries that lie far apart: each one is the farthest from those chosen before."""
    chosen, nearest = [0], squares(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest_entries(values: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each value's nearest entry; the lower index wins ties."""
    entry_pivots = np.sqrt(squares(book[:, None], pivots[None])).astype(np.float32)
    best, least = np.full(len(values), len(book)), np.full(len(values), np.iinfo(np.int64).max)
    for start in range(0, len(values), BLOCK):
        block = slice(start, start + BLOCK)
        own = to_pivots[block]
        bound = reduce(np.maximum, (np.abs(own[:, p, None] - entry_pivots[None, :, p]) for p in range(len(pivots))))
        longest = np.maximum(own.max(axis=1, keepdims=True), entry_pivots.max())
        bound = np.maximum(bound.astype(np.float64) - SLACK * longest, 0) ** 2
        order = np.argsort(bound, axis=1)
        rows = np.arange(len(own))
        for tried in range(0, len(book), TRIED):
            rows = rows[bound[rows, order[rows, tried]] <= least[start + rows]]
            if not len(rows):
                break
            entry, at = order[rows, tried:tried + TRIED], start + rows
            distance = squares(book[entry], values[at, None])
            found = distance.min(axis=1)
            index = np.where(distance == found[:, None], entry, len(book)).min(axis=1)
            better = (found < least[at]) | ((found == least[at]) & (index < best[at]))
            best[at[better]], least[at[better]] = index[better], found[better]
    return best, least


def _pivot_distances(pivots: np.ndarray):
    @F.arrow_udf("array<float>")
    def of_batch(vectors: pa.Array) -> pa.Array:
        values = whole_numbers(vectors, len(pivots))
        distances = np.sqrt(squares(values[:, :, None], pivots[None])).astype(np.float32).reshape(len(values), -1)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * distances.shape[1], distances.ravel())
    return of_batch


def _search(vectors: pa.Array, distances: pa.Array, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of a batch with each part's entry and squared distance."""
    values = whole_numbers(vectors, len(books))
    to_pivots = distances.flatten().to_numpy().reshape(len(values), len(books), -1)
    found = [nearest_entries(values[:, p], to_pivots[:, p], books[p], pivots[p]) for p in range(len(books))]
    return values, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _moved(rows: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry becomes the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                values, entry, _ = _search(batch["vector"], batch["distances"], books, pivots)
                for p in range(parts):
                    np.add.at(total[p, :, :width], entry[:, p], values[:, p])
                    total[p, :, width] += np.bincount(entry[:, p], minlength=entries)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    # One row for each number of the codebooks, whatever the count of vectors.
    for cell in rows.select("vector", "distances").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        total[cell.cell] = cell.total
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, pivots: int = 8,
                     vector_col: str = "embedding", id_col: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` (two hex digits a part) and ``error`` (squared distance to the coded vector), and return the codebooks too.

    Vectors that are null, hold a null, NaN or infinity, or whose length is no multiple
    of ``parts``, are left out, as are those of another length than the vector with the
    least id. The codebooks start from the ``entries`` (256 at most) vectors of least id,
    null ids last. Repeated rows count and are coded one by one. An empty table gives an
    empty result and codebooks without entries. Input columns named ``code`` or ``error``
    are replaced.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two hex digits has room for 1 to 256 entries")
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = packed(vectors, vector=F.col(vector_col), id=F.col(id_col)).where((F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite)
    in_order = [F.col("id").asc_nulls_last(), vector]
    first = rows.select("id", "vector").orderBy(*in_order).first()
    if first is None:
        return unpacked(rows.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), "code", "error"), np.empty((parts, 0, 0), np.int64)
    rows = rows.where(F.size(vector) == len(first.vector))
    seeds = [r.vector for r in rows.select("id", "vector").orderBy(*in_order).limit(entries).collect()]
    books = whole_numbers(pa.array(seeds, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    fixed = np.stack([spread_pivots(book, pivots) for book in books])

    rows = staged(rows.select("row", "vector", _pivot_distances(fixed)("vector").alias("distances")), "vector-pivots")
    for _ in range(rounds):
        books = _moved(rows, books, fixed)

    @F.arrow_udf("code string, error long")
    def coded(vectors: pa.Array, distances: pa.Array) -> pa.Array:
        _, entry, distance = _search(vectors, distances, books, fixed)
        codes = [bytes(e).hex() for e in entry.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["code", "error"])

    found = rows.select("row", coded("vector", "distances").alias("found"))
    return unpacked(found.select("row", "found.code", "found.error"), "code", "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each, with the error that each label's vectors suffer in sum."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = staged(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
