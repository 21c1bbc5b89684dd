"""Scoring texts with a hashed maximum-entropy language model.

A word's probability has two factors: that of its class given the words before it,
and that of the word among the words of its class. Classes are hashes of the first
two bytes of a word, which tell languages and common words apart. The class factor
is a softmax over hashed features: the class of the previous word, that of the word
before (a skip feature), and the pair of both. It is trained by gradient steps
whose sums are computed in parallel over class counts gathered from all training
texts. The second factor is a softmax over log counts, whatever words stand before:
word order is learned between classes, not between single words.

Texts are read once, in blocks of bounded size that number their words. Word counts
are joined to these numbers, so neither the vocabulary of the corpus nor the words of
a document ever have to fit in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table, staged

#: Word classes; class 0 is the end of a text and also stands before its start.
CLASSES = 128
#: Rows of the hashed weight table.
ROWS = 1 << 13
#: Words per block.
BLOCK_WORDS = 2_000_000
#: Gradient steps, their size, and the pull of weights towards 0.
STEPS, RATE, SHRINK = 30, 0.3, 1e-7
END = b""
#: A block is one row with its texts, and further rows with some thousand of its words each.
BLOCK = "block long, ids array<string>, held_out array<boolean>, sizes array<int>, tokens binary, classes binary, first int, words array<binary>, trained array<long>"
WORDS_PER_ROW = 5_000


def word_class(word: bytes) -> int:
    return 1 + xxhash.xxh64_intdigest(word[:2], 42) % (1 << 31) % (CLASSES - 1) if word else 0


def _class_column(word: Column) -> Column:
    """:func:`word_class` of a binary column."""
    low = F.xxhash64(F.substring(word, 1, 2)).bitwiseAND(F.lit((1 << 31) - 1))
    return F.when(F.octet_length(word) == 0, 0).otherwise(1 + F.pmod(low, F.lit(CLASSES - 1))).cast("int")


def feature_rows() -> np.ndarray:
    """Rows of the weight table for each pair of preceding classes (the one before, the previous)."""
    before, previous = np.meshgrid(np.arange(CLASSES), np.arange(CLASSES), indexing="ij")
    features = np.stack([np.zeros_like(before), 1 + previous, 1000 + before, 100_000 + before * CLASSES + previous], axis=2).astype(np.uint64)
    mixed = (features + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(np.int64) % ROWS


def log_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log probability of every class for each set of feature rows."""
    logits = weights[rows].sum(axis=-2)
    logits -= logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of the table; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    if len(first):
        table[rows[order[first]]] += np.add.reduceat(values[order], first, axis=0)


def _encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of texts as word numbers, with how often the training texts of the block use each word."""
    def block(number: int) -> Iterator[pd.DataFrame]:
        words = list(numbers)
        learned = [t for t, held in zip(tokens, held_out) if not held]
        trained = np.bincount(np.concatenate(learned), minlength=len(words)) if learned else np.zeros(len(words), int)
        name = TaskContext.get().partitionId() << 32 | number
        yield pd.DataFrame({
            "block": [name], "ids": [ids], "held_out": [held_out], "sizes": [[len(t) for t in tokens]], "tokens": [np.concatenate(tokens).tobytes()],
            "classes": [bytes(map(word_class, words))], "first": None, "words": None, "trained": None})
        for k in range(0, len(words), WORDS_PER_ROW):
            yield pd.DataFrame({
                "block": [name], "ids": None, "held_out": None, "sizes": None, "tokens": None, "classes": None,
                "first": k, "words": [words[k:k + WORDS_PER_ROW]], "trained": [trained[k:k + WORDS_PER_ROW]]})

    def fresh() -> tuple[dict[bytes, int], list, list, list, int]:
        numbers = defaultdict(int)
        numbers.default_factory = numbers.__len__
        return numbers, [], [], [], 0

    done = 0
    numbers, ids, held_out, tokens, size = fresh()
    for frame in frames:
        for doc_id, text, held in zip(frame["id"], frame["text"], frame["held_out"]):
            words = [*(text or "").encode().lower().split(), END]
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            ids.append(doc_id)
            held_out.append(bool(held))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from block(done)
                done += 1
                numbers, ids, held_out, tokens, size = fresh()
    if ids:
        yield from block(done)


def _contexts(row) -> tuple[np.ndarray, np.ndarray]:
    """For each token of a block, its two preceding classes as one number, and its own class."""
    own = np.frombuffer(row.classes, np.uint8)[np.frombuffer(row.tokens, np.int32)].astype(np.int64)
    previous = np.concatenate([[0], own[:-1]])
    before = np.where(previous == 0, 0, np.concatenate([[0, 0], own[:-2]])[:len(own)])
    return before * CLASSES + previous, own


def _class_counts(blocks: DataFrame) -> DataFrame:
    """How often each class follows each pair of classes in training texts: a matrix for each earlier class."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES**3, np.int64)
        for frame in frames:
            for row in frame.itertuples():
                context, own = _contexts(row)
                learned = np.repeat(~np.array(row.held_out, bool), row.sizes)
                total += np.bincount((context * CLASSES + own)[learned], minlength=len(total))
        cells = np.flatnonzero(total)
        for k in range(0, len(cells), 100_000):
            yield pd.DataFrame({"cell": cells[k:k + 100_000], "n": total[cells[k:k + 100_000]]})

    def matrix(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(CLASSES**2, np.float32)
        counts[frame["cell"] % CLASSES**2] = frame["n"]
        return pd.DataFrame({"before": [int(frame["cell"].iloc[0]) // CLASSES**2], "counts": [counts.tobytes()]})

    cells = (blocks.select("held_out", "sizes", "tokens", "classes").mapInPandas(counted, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")))
    return cells.groupBy(F.floor(F.col("cell") / CLASSES**2)).applyInPandas(matrix, "before int, counts binary")


def train(counts: DataFrame, tokens: int) -> np.ndarray:
    """Fit the weight table to the counts of ``tokens`` tokens; each step sums the gradients of all tasks."""
    rows = feature_rows()
    weights, mean, spread = (np.zeros((ROWS, CLASSES), np.float32) for _ in range(3))
    for step in range(1, STEPS + 1 if tokens else 1):
        def gradients(frames: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            slope = np.zeros_like(weights)
            for frame in frames:
                for before, packed_counts in zip(frame["before"], frame["counts"]):
                    wanted = np.frombuffer(packed_counts, np.float32).reshape(CLASSES, CLASSES)
                    missing = wanted - wanted.sum(axis=1, keepdims=True) * np.exp(log_chances(weights, rows[before]))
                    for feature in rows[before].T:
                        add_rows(slope, feature, missing)
            used = np.flatnonzero(slope.any(axis=1))
            yield pd.DataFrame({"row": used, "slope": [slope[k].tobytes() for k in used]})

        parts = counts.mapInPandas(gradients, "row int, slope binary").toPandas()
        slope = np.zeros_like(weights)
        add_rows(slope, parts["row"].to_numpy(), np.frombuffer(b"".join(parts["slope"]), np.float32).reshape(-1, CLASSES))
        slope = slope / float(tokens) - SHRINK * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def score_texts(docs: DataFrame, held_out: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Tokens are the words of the text, A-Z in lower case, and one end. Rows where
    ``held_out`` is true are scored but not learned from; a null counts as false.
    ``base_score`` is the text's log10 probability under smoothed word counts,
    ``score`` that of the model. Null and empty texts have the end as their only token.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    encoded = staged(texts.mapInPandas(_encoded, BLOCK), "text-blocks")
    blocks = encoded.where("tokens IS NOT NULL").select("block", "ids", "held_out", "sizes", "tokens", "classes")
    words = (encoded.where("first IS NOT NULL").select("block", "first", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "word"))
             .select("block", (F.col("first") + F.col("place")).alias("place"), "word.words", "word.trained"))
    known = staged(words.groupBy("words").agg(F.sum("trained").alias("n")).where("n > 0"), "vocabulary")
    of_class = known.groupBy(_class_column(F.col("words")).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    trained, vocabulary = sum(r.n for r in of_class), sum(r.words for r in of_class)
    class_size = np.ones(CLASSES)
    for r in of_class:
        class_size[r["class"]] += r.n + r.words

    weights = train(staged(_class_counts(blocks).coalesce(8), "class-counts"), trained)
    chances = (log_chances(weights, feature_rows()) / np.log(10)).reshape(CLASSES**2, CLASSES).astype(np.float32)

    def scored(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples())
        tokens = np.frombuffer(row.tokens, np.int32)
        seen = np.zeros(len(row.classes), np.int64)
        seen[counts["place"]] = counts["n"]
        starts = np.concatenate([[0], np.cumsum(row.sizes)[:-1]])
        context, own = _contexts(row)
        within = np.log10(seen + 1.0)[tokens]
        model = within - np.log10(class_size)[own] + chances[context, own]
        return pd.DataFrame({
            "doc_id": row.ids, "held_out": row.held_out, "n_tokens": row.sizes, "n_known": np.add.reduceat((seen > 0)[tokens].astype(np.int64), starts), "train_tokens": trained,
            "base_score": np.add.reduceat(within - np.log10(trained + vocabulary + 1.0), starts), "score": np.add.reduceat(model, starts)})

    counted = words.join(known, "words").select(F.col("block").alias("of_block"), "place", "n")
    return (blocks.groupBy("block").cogroup(counted.groupBy("of_block"))
            .applyInPandas(scored, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType)))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2)
