"""Finding benchmark passages in training texts with spaced seeds.

A seed hashes the words at the marked places of a mask and ignores the others, so a
passage is found even if some of its words were replaced. Spark joins the seeds of
the training texts to those of the benchmark, and the two word sequences around each
hit are compared place by place.

Neither the benchmark nor the texts have to fit in the memory of one machine. What every task holds is a filter of
at most 32 MB, which keeps most seeds that no benchmark item has out of the join. A
larger benchmark makes it let more of them pass, which costs time but changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, staged

#: Places that count (1) and places that may differ (0). However the differences lie in an overlap of 13 or more words, one of these masks fits between them.
MASKS = ("11111001", "1101000111", "110001010011", "101011000011")
#: An overlap counts from so many words on, or from the whole item if that is shorter, and if it has so many equal words for each that differs (80%).
LEAST_WORDS, EQUAL_PER_DIFFERENCE = 13, 4
#: Bits of the filter: 256 for each seed and word of the benchmark, within these bounds.
FEWEST_BITS, MOST_BITS = 1 << 16, 1 << 28
#: Word hashes that a task remembers, and texts that it searches at a time.
REMEMBERED_WORDS, TEXTS_AT_A_TIME = 1_000_000, 500

WORDS = re.compile(r"[^\W_]+")
PASSAGE = "passage long, text string, codes array<long>, seeds array<long>, places array<int>"
SUSPECT = "digest binary, start int, codes array<long>, seeds array<long>, places array<int>"
OVERLAP = "first int, n_words int, n_same int"


class SeedFilter:
    """Two bits for each seed and word of the benchmark; others mostly find one of theirs unset."""

    def __init__(self, keys: DataFrame, count: int) -> None:
        self.bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (256 * count).bit_length()))
        slots = keys.select(F.explode(F.array("key", F.shiftright("key", 32))).alias("slot")).select(F.col("slot").bitwiseAND(F.lit(self.bits - 1)).alias("slot"))
        cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toPandas()
        self.cells = np.zeros(self.bits // 64, np.int64)
        self.cells[cells["cell"].to_numpy(np.int64)] = cells["bits"]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        low, high = keys & (self.bits - 1), keys >> 32 & (self.bits - 1)
        return (self.cells[low >> 6] >> (low & 63)) & (self.cells[high >> 6] >> (high & 63)) & 1 == 1


class WordCodes(dict):
    """The hash of each word, never 0."""

    def __missing__(self, word: str) -> int:
        code = xxhash.xxh64_intdigest(word) >> 1 | 1
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = code
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = WORDS.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _seeds(codes: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose marked words all have a code, and their hashes."""
    starts = np.arange(max(0, len(codes) - mask[-1]))
    for k in mask:
        starts = starts[codes[starts + k] != 0]
    hashes = np.full(len(starts), xxhash.xxh64_intdigest(str(mask)), np.uint64)
    for k in mask:
        hashes = (hashes ^ codes[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return starts, hashes.view(np.int64)


def _short_masks(size: int) -> list[tuple[int, ...]]:
    """Places of an item of ``size`` words, two parts of it at a time; there are two parts more than words that may differ."""
    parts = np.array_split(np.arange(size), min(size, size // (EQUAL_PER_DIFFERENCE + 1) + 2))
    return [tuple(np.concatenate(pair).tolist()) for pair in combinations(parts, min(2, len(parts)))]


def _item_masks(size: int) -> list[tuple[int, tuple[int, ...]]]:
    """For an item of ``size`` words, its masks from their first place on, and that place."""
    masks = _short_masks(size) if size < LEAST_WORDS else [tuple(k for k, c in enumerate(m) if c == "1") for m in MASKS]
    return [(mask[0], tuple(k - mask[0] for k in mask)) for mask in masks]


def _indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word hashes and seeds of benchmark texts; texts without words are left out."""
    of_word = WordCodes()
    for frame in frames:
        rows = []
        for passage, text in zip(frame["passage"], frame["text"]):
            codes = of_word.of(text)
            if len(codes):
                # A short item is compared as a whole, so each of its masks has one place.
                parts = [(first, codes[first:] if len(codes) >= LEAST_WORDS else codes[first:first + mask[-1] + 1], mask) for first, mask in _item_masks(len(codes))]
                found = [(first + at, hashes) for first, part, mask in parts for at, hashes in [_seeds(part, mask)]]
                rows.append((passage, text, codes, np.concatenate([h for _, h in found]), np.concatenate([at for at, _ in found])))
        yield pd.DataFrame(rows, columns=["passage", "text", "codes", "seeds", "places"])


def _suspects(masks: list[tuple[int, ...]], known: SeedFilter, longest: int):
    """Search for seeds that pass the filter; each goes with the words that an item of up to ``longest`` words can reach from it."""
    gap = np.zeros(max((mask[-1] + 1 for mask in masks), default=1), np.int64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = WordCodes()
        for frame in frames:
            for k in range(0, len(frame), TEXTS_AT_A_TIME):
                part = frame.iloc[k:k + TEXTS_AT_A_TIME]
                texts = [of_word.of(t) for t in part["text"]]
                starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
                codes = np.concatenate([words for t in texts for words in (t, gap)])
                codes[~known.passes(codes)] = 0
                found = [(at[passed], hashes[passed]) for mask in masks for at, hashes in [_seeds(codes, mask)] for passed in [known.passes(hashes)]]
                at, hashes = (np.concatenate([np.zeros(0, np.int64), *(f[n] for f in found)]) for n in (0, 1))
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                text = np.searchsorted(starts, at, "right") - 1
                first = np.maximum(at - longest, starts[text])
                last = np.minimum(at + longest, starts[text + 1] - len(gap))
                # Stretches that touch are one.
                begins = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1]])) if len(at) else at
                ends = np.append(begins[1:], len(at))
                yield pd.DataFrame(
                    [(part["digest"].iloc[text[b]], first[b] - starts[text[b]], codes[first[b]:last[e - 1]], hashes[b:e], at[b:e] - first[b])
                     for b, e in zip(begins, ends) if e > b], columns=["digest", "start", "codes", "seeds", "places"])
    return search


def _best_overlap(same: np.ndarray, least: int) -> tuple[int, int, int]:
    """Start, length and equal places of the stretch with most equal places among those that are long and equal enough; zeros if there is none."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -EQUAL_PER_DIFFERENCE))])
    equal = np.concatenate([[0], np.cumsum(same)])
    # For each end, the earliest start from which the equal places make up for the others.
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    counts = np.where(np.arange(len(total)) - starts >= least, equal - equal[starts], 0)
    end = int(counts.argmax())
    if not counts[end]:
        return 0, 0, 0
    start = int(starts[end])
    start = min(start + int(same[start:end].argmax()), end - least)
    return start, end - start, int(counts[end])


def _overlaps(item: pd.Series, window: pd.Series, shift: pd.Series) -> pd.DataFrame:
    """The largest overlap of each item with the words of a text that stand beside it if the item starts at word ``shift``."""
    found = []
    for codes, words, start in zip(item, window, shift):
        equal, before = np.zeros(len(codes), bool), max(0, -start)
        equal[before:before + len(words)] = codes[before:before + len(words)] == words
        found.append(_best_overlap(equal, min(LEAST_WORDS, len(codes))))
    return pd.DataFrame(found, columns=["first", "n_words", "n_same"])


def text_digest(text: Column) -> Column:
    """The key by which :func:`benchmark_leaks` names a text."""
    return F.unhex(F.md5(text))


def benchmark_leaks(texts: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The benchmark items that each text overlaps with: ``digest``, ``item_id``, ``first_word``, ``n_words`` and ``n_same``.

    Words are runs of letters and digits, compared in lower case. An item counts if
    some stretch of at least 13 of its words, or all of a shorter item, stands in the text with at
    least 80% of the words equal in place; words cut off by an end of the text count as different.
    The overlap with most equal words is returned, the first of equals. Items without words match nothing;
    repeated items are reported each, equal texts once, under their :func:`text_digest`.
    Null and empty texts are clean.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    numbered = items.select("text").distinct().select(F.monotonically_increasing_id().alias("passage"), "text")
    passages = staged(numbered.mapInPandas(_indexed, PASSAGE), "benchmark-passages")
    sizes = passages.groupBy(F.least(F.size("codes"), F.lit(LEAST_WORDS)).alias("size")).agg(
        F.sum(F.size("codes") + F.size("seeds")).alias("keys"), F.max(F.size("codes")).alias("longest")).collect()
    masks = sorted({mask for r in sizes for _, mask in _item_masks(r["size"])})
    known = SeedFilter(passages.select(F.explode(F.concat("codes", "seeds")).alias("key")), sum(r["keys"] for r in sizes))

    named = texts.select(text_digest(F.col(text_col)).alias("digest"), F.col(text_col).alias("text")).where("text != ''")
    suspects = staged(named.mapInPandas(_suspects(masks, known, max((r["longest"] for r in sizes), default=0)), SUSPECT).dropDuplicates(["digest", "start"]), "benchmark-suspects")
    seeds = passages.select("passage", F.explode(F.arrays_zip("seeds", "places")).alias("of_item")).select("passage", "of_item.*")
    hits = suspects.select("digest", "start", F.explode(F.arrays_zip("seeds", "places")).alias("of_text")).select("digest", "start", "of_text.seeds", F.col("of_text.places").alias("at"))
    placed = hits.join(seeds, "seeds").select("digest", "start", "passage", (F.col("at") - F.col("places")).alias("shift")).distinct()
    beside = (placed.join(suspects.select("digest", "start", F.col("codes").alias("words")), ["digest", "start"]).join(passages.select("passage", "codes"), "passage")
              .select("digest", "start", "passage", "shift", "codes", F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size("codes") + F.least("shift", F.lit(0))).alias("window")))
    compared = beside.select("digest", "start", "passage", "shift", F.pandas_udf(_overlaps, OVERLAP)("codes", "window", "shift").alias("found")).where("found.n_same > 0")
    first_word = F.col("start") + F.greatest(F.col("shift") + F.col("found.first"), F.lit(0))
    largest = compared.groupBy("digest", "passage").agg(F.max(F.struct("found.n_same", (-first_word).alias("before"), "found.n_words")).alias("found"))
    return (largest.join(passages.select("passage", "text"), "passage").join(items, "text")
            .select("digest", "item_id", (-F.col("found.before")).alias("first_word"), "found.n_words", "found.n_same"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item."""
    leaking = staged(benchmark_leaks(docs, benchmark, text_col).select("digest").distinct(), "leaking-texts")
    return packed(docs, digest=text_digest(F.col(text_col))).join(leaking, "digest", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document: where, how long, and how much of it is equal."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = staged(benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")), "benchmark-leaks")
    return (docs.select("doc_id", text_digest(F.col("text")).alias("digest")).join(leaks, "digest").drop("digest")
            .withColumn("similarity", F.col("n_same") / F.col("n_words")))
