"""Token ids against tiktoken run on whole texts."""

import base64
import os
import random

import pytest
import regex
import tiktoken
from corpora import SCHEMA, odd_texts, random_texts, rows_of
from pyspark.sql import functions as F

from vitrine.llm.tokens import PRE_TOKENS, decoded, encode_texts, meeting_point, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("whole", pat_str=PRE_TOKENS, mergeable_ranks=table, special_tokens={}).encode_ordinary


def awkward_texts(count=150):
    """Runs of spaces, line ends, contractions and signs, where the place of a cut matters."""
    rng = random.Random(4)
    bits = ["  ", "\n", "\n\n", "\t", "'re", "'s", "'", "''", " ", "word", "été", "12", " 3", "!?", " ", "  ", "\x1c", "日本", "🙂", "é", "<|endoftext|>"]
    return ["".join(rng.choices(bits, k=rng.randint(1, 120))) for _ in range(count)]


def test_ids_equal_those_of_whole_texts(spark, ranks, whole):
    texts = [*odd_texts(), *random_texts(60), *awkward_texts(), "a" * 700, "b" * 90 + " end of the run. " * 20]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).withColumn("ids", F.lit("clash")).repartition(3)
    for chunk, overlap in ((32_768, 1_024), (50, 30)):
        done = encode_texts(docs, ranks, chunk_chars=chunk, overlap=overlap).withColumn("back", decoded(F.col("ids"), ranks)).collect()
        assert len(done) == len(texts)
        for row in done:
            assert row.ids == whole(texts[row.doc_id] or ""), row.doc_id
            assert bytes(row.back) == (texts[row.doc_id] or "").encode()


def test_scans_meet_at_a_shared_boundary():
    text = "one two three four five six seven"
    assert text[meeting_point(text, 10):] == " four five six seven"
    assert meeting_point("x" * 100, 50) is None


def test_repeated_rows_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame(rows_of(["same words here " * 9] * 4), SCHEMA).withColumn("doc_id", F.lit(None).cast("long"))
    assert encode_texts(docs, ranks, chunk_chars=40, overlap=20).groupBy("ids").count().collect()[0]["count"] == 4
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_every_character_is_split_alike(whole):
    """Scans must agree with the encoder on every character's class: letter, digit, space or other."""
    for start in range(0, 0x11000, 64):
        text = "".join(f"a{c}a {c}1{c} {c}" for c in map(chr, range(start, start + 64)) if not "\ud800" <= c <= "\udfff")
        assert [i for pre_token in regex.findall(PRE_TOKENS, text) for i in whole(pre_token)] == whole(text), hex(start)
