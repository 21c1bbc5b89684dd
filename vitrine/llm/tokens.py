"""Byte-level BPE: texts to token ids and back.

Long texts are cut into chunks with some overlap, which are split into pre-tokens side by
side. A scan that starts in the middle of a text soon finds the same boundaries as the
scan of the chunk before; from the first boundary that both share, the later scan is
right. The text is cut there, and the pieces are encoded side by side.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import packed, read_table, staged, unpacked

#: Contractions, words, numbers, other signs, and white space up to the space before a word.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a boundary on which it may depend.
LOOKAHEAD = 8

class Vocabulary:
    """An encoding and, end to end in one array, the bytes of all its tokens."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a worker process."""
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """A file of ranked tokens, a few hundred kilobytes that go to every worker."""
    with open(path, "rb") as file:
        return file.read()


def boundaries(text: str) -> set[int]:
    """Where pre-tokens end, as far as the text after them is known; not after white space, whose split depends on what follows."""
    return {m.end() for m in regex.finditer(PRE_TOKENS, text) if m.end() <= len(text) - LOOKAHEAD and not m[0].isspace()}


def meeting_point(chunk: str, length: int) -> int | None:
    """First boundary after ``length`` on which the chunk's scan and one that starts there agree; None if there is none."""
    return min(boundaries(chunk) & {length + b for b in boundaries(chunk[length:])}, default=None)


def _encoder(ranks: bytes):
    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        encode = vocabulary(ranks).encode
        ids = [np.array(encode(text.as_py()), np.int32) for text in texts]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate([np.empty(0, np.int32), *ids]))
    return of_batch


def _cuts(long: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """For each ``text_no``, the places where its text is cut; none if two neighbouring scans never agree."""
    @F.arrow_udf("array<string>")
    def chunked(texts: pa.Array) -> pa.Array:
        return pa.array([[t[k:k + chunk_chars + overlap] for k in range(0, len(t) - chunk_chars, chunk_chars)] for t in texts.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("int")
    def meet(chunks: pa.Array) -> pa.Array:
        return pa.array([meeting_point(c, chunk_chars) for c in chunks.to_pylist()], pa.int32())

    chunks = long.select("text_no", F.posexplode(chunked("text")).alias("chunk", "text")).repartition("text_no", "chunk")
    met = chunks.select("text_no", (F.col("chunk") * chunk_chars + meet("text")).alias("cut"))
    all_met = F.count("cut") == F.count("*")
    return met.groupBy("text_no").agg(F.when(all_met, F.array_sort(F.collect_list("cut"))).otherwise(F.array().cast("array<int>")).alias("cuts"))


def _encode_long(long: DataFrame, encode, chunk_chars: int, overlap: int) -> DataFrame:
    """The ids of each ``text_no``, whose pieces are encoded in separate tasks."""
    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        cut = lambda text, places: [text[a:b] for a, b in zip([0, *places], [*places, len(text)])]
        return pa.array(map(cut, texts.to_pylist(), cuts.to_pylist()), pa.list_(pa.string()))

    cut = long.join(_cuts(long, chunk_chars, overlap), "text_no").select("text_no", F.posexplode(pieces("text", "cuts")).alias("piece", "text"))
    encoded = cut.repartition("text_no", "piece").select("text_no", "piece", encode("text").alias("ids"))
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    return encoded.groupBy("text_no").agg(F.flatten(in_order["ids"]).alias("ids"))


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", chunk_chars: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, to every row; special tokens are ordinary text.

    Null and empty texts have no ids. Texts of more than ``chunk_chars`` characters are
    encoded in pieces, in separate tasks, unless an unbroken run longer than ``overlap``
    keeps two scans from agreeing; such a text is encoded in one piece. Repeated rows are
    encoded one by one. An input column named ``ids`` is replaced.
    """
    encode, text = _encoder(ranks), F.coalesce(F.col(text_col), F.lit(""))
    rows = packed(docs, text=text)
    is_long = F.char_length("text") > chunk_chars
    short = rows.where(~is_long).select("row", encode("text").alias("ids"))
    long = staged(rows.where(is_long).withColumn("text_no", F.monotonically_increasing_id()), "long-texts")
    if long.isEmpty():
        return unpacked(short, "ids")
    encoded = _encode_long(long.select("text_no", "text"), encode, chunk_chars, overlap)
    return unpacked(short, "ids").unionByName(unpacked(long.join(encoded, "text_no"), "ids"))


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes of the tokens, one after the other; null for null."""
    @F.arrow_udf("binary")
    def of_batch(ids: pa.Array) -> pa.Array:
        decode = vocabulary(ranks).decode
        return pa.array([None if i.values is None else decode(i.values.to_numpy()) for i in ids], pa.binary())
    return of_batch(ids)


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the English 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
