"""Exact deduplication with a cuckoo-filter index of live text digests.

The index is cut by digest, so each task holds the digests of its own part only.
Copies of a text are first combined where they are read, in a limited number of
runs per digest, so a text that fills a third of the corpus is no larger than any
other when it reaches the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import lower_ascii, packed, read_table, staged, unpacked

#: Runs into which the copies of one text are combined before they reach the index.
RUNS = 64
LEAST_LONG = -(1 << 63)


class CuckooIndex:
    """Cuckoo filter whose slots also name the stored digest, so that a hit can be verified.

    Digests are rows of four unsigned longs. A slot holds a 16-bit tag and the number
    of the stored digest; a digest has two possible buckets of four slots. When
    insertion finds no place, the table doubles and is filled again from the stored
    digests.
    """

    SLOTS, KICKS, FILL = 4, 200, 0.9

    def __init__(self, buckets: int = 1024) -> None:
        self.digests, self.live = np.empty((0, 4), np.uint64), np.empty(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, self.SLOTS), np.uint16)
        self.stored = np.full((buckets, self.SLOTS), -1, np.int64)

    def _tag(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)

    def _bucket(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ ((tag.astype(np.int64) + 1) * 0x5BD1E995 & (len(self.tags) - 1))

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Numbers of the stored digests equal to the given ones; -1 where there is none."""
        tag, bucket = self._tag(digests), self._bucket(digests)
        found = np.full(len(digests), -1)
        for place in (bucket, self._other(bucket, tag)):
            for slot in range(self.SLOTS):
                hit = np.flatnonzero((self.tags[place, slot] == tag) & (self.stored[place, slot] >= 0) & (found < 0))
                number = self.stored[place[hit], slot]
                same = (self.digests[number] == digests[hit]).all(axis=1)
                found[hit[same]] = number[same]
        return found

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Store distinct digests that :meth:`find` doesn't know, and return their numbers."""
        numbers = np.arange(len(self.digests), len(self.digests) + len(digests))
        self.digests, self.live = np.concatenate([self.digests, digests]), np.append(self.live, np.ones(len(digests), bool))
        if self.live.sum() > self.FILL * self.stored.size or not self._settle(numbers):
            self._grow()
        return numbers

    def delete(self, numbers: np.ndarray) -> None:
        """Remove stored digests, by number, from the filter."""
        tag, bucket = self._tag(self.digests[numbers]), self._bucket(self.digests[numbers])
        for place in (bucket, self._other(bucket, tag)):
            row, slot = np.nonzero(self.stored[place] == numbers[:, None])
            self.stored[place[row], slot] = -1
        self.live[numbers] = False

    def _settle(self, numbers: np.ndarray) -> bool:
        """Give each digest a slot, moving others to their second bucket; False if some are left without."""
        place = self._bucket(self.digests[numbers])
        for _ in range(self.KICKS):
            if not len(numbers):
                return True
            bucket, first = np.unique(place, return_index=True)
            free = self.stored[bucket] < 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), numbers[first] % self.SLOTS)
            moved = self.stored[bucket, slot]
            self.stored[bucket, slot] = numbers[first]
            self.tags[bucket, slot] = self._tag(self.digests[numbers[first]])
            bucket, moved = bucket[moved >= 0], moved[moved >= 0]
            place = np.append(np.delete(place, first), self._other(bucket, self._tag(self.digests[moved])))
            numbers = np.append(np.delete(numbers, first), moved)
        return False

    def _grow(self) -> None:
        buckets = len(self.tags)
        while True:
            buckets *= 2
            self._clear(buckets)
            if self.live.sum() <= self.FILL * self.stored.size and self._settle(np.flatnonzero(self.live)):
                return


def _live_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run one part of the corpus through an index; ``copies`` of 0 withdraws a digest."""
    index = CuckooIndex()
    last_id, last_row, copies = (np.empty(0, np.int64) for _ in range(3))
    for frame in frames:
        digests = np.frombuffer(b"".join(frame["digest"]), np.uint64).reshape(-1, 4)
        number, count = index.find(digests), frame["copies"].to_numpy()
        unknown = frame["digest"][(number < 0) & (count > 0)].drop_duplicates().index
        if len(unknown):
            index.insert(digests[unknown])
            grown = len(index.digests) - len(copies)
            last_id, last_row = (np.append(x, np.full(grown, LEAST_LONG)) for x in (last_id, last_row))
            copies = np.append(copies, np.zeros(grown, np.int64))
            number = index.find(digests)
        gone = np.unique(number[(count == 0) & (number >= 0)])
        index.delete(gone)
        np.add.at(copies, number[count > 0], count[count > 0])
        ids, rows = frame["last_id"].to_numpy(), frame["last_row"].to_numpy()
        order = np.lexsort((rows, ids))
        order = order[count[order] > 0]
        n = number[order]
        order = order[(ids[order] > last_id[n]) | (ids[order] == last_id[n]) & (rows[order] > last_row[n])]
        last_id[number[order]], last_row[number[order]] = ids[order], rows[order]
    for part in np.array_split(np.flatnonzero(index.live), len(copies) // 10_000 + 1):
        yield pd.DataFrame({"digest": [d.tobytes() for d in index.digests[part]], "last_id": last_id[part],
                            "last_row": last_row[part], "copies": copies[part]})


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


def mark_copies(docs: DataFrame, withdrawn: DataFrame | None = None, text_col: str = "text",
                id_col: str = "doc_id", digest: Column | None = None) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The
    row with the largest id stays, a null id being the smallest; of rows that also
    share the id, one stays. ``withdrawn`` may hold texts (column ``text``) taken out
    of the index again: none of their copies stays, ``keep_id`` is null and
    ``group_size`` 0. ``digest`` may give the text digests where ``docs`` has them
    already. Input columns named like a result are replaced.
    """
    digest = text_digest(F.col(text_col)) if digest is None else digest
    rows = staged(packed(docs, digest=digest, id=F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_LONG)),
                         number=F.monotonically_increasing_id()), "digests")
    last = F.max(F.struct("id", "number"))
    runs = (rows.groupBy("digest", F.pmod(F.xxhash64("number"), F.lit(RUNS))).agg(last.alias("last"), F.count("*").alias("copies"))
            .select("digest", F.col("last.id").alias("last_id"), F.col("last.number").alias("last_row"), "copies"))
    if withdrawn is not None:
        none = F.lit(0).cast("long")
        runs = runs.union(withdrawn.select(text_digest(F.col("text")), none, none, none).distinct())
    live = (runs.repartition("digest").sortWithinPartitions(F.desc("copies"))
            .mapInPandas(_live_texts, "digest binary, last_id long, last_row long, copies long"))
    marked = (rows.join(live, "digest", "left")
              .withColumn("keep_id", F.when(F.col("last_id") != LEAST_LONG, F.col("last_id")))
              .withColumn("group_size", F.coalesce("copies", F.lit(0).cast("long")))
              .withColumn("kept", F.coalesce(F.col("number") == F.col("last_row"), F.lit(False)))
              .withColumn("text_sha256", F.lower(F.hex("digest"))))
    return unpacked(marked, "keep_id", "group_size", "kept", "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all documents with equal texts and the one of each group that stays."""
    docs = read_table(spark, tables_dir, "documents")
    marked = mark_copies(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), digest=F.col("digest"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
