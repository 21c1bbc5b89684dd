"""Language model scores against exact word counts, known distributions and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from corpora import SCHEMA, odd_texts, rows_of
from pyspark.sql import functions as F

from vitrine.llm import language_model as lm


@pytest.fixture(scope="module")
def scored(spark):
    """Texts made up in two invented languages, so that a word tells much about the next."""
    rng = random.Random(9)
    language = [[f"{a}{b}{k}" for a in letters for b in "xyz" for k in range(30)] for letters in ("ab", "cd")]
    texts = [" ".join(rng.choice(language[k % 2]) for _ in range(rng.randrange(1, 300))) for k in range(300)]
    docs = spark.createDataFrame([*rows_of(odd_texts() + texts), (None, "One", None, None, None, None, None)], SCHEMA)
    return docs.collect(), lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()


def words(text):
    return [*(text or "").encode().lower().split(), b""]


def test_counts_and_base_scores_are_exact(scored):
    rows, found = scored
    seen = Counter(w for r in rows if r.doc_id is None or r.doc_id % 5 for w in words(r.text))
    total, size = sum(seen.values()), len(seen)
    key = lambda i: -1 if i is None else i
    assert len(found) == len(rows)
    for r, f in zip(sorted(rows, key=lambda r: key(r.doc_id)), sorted(found, key=lambda f: key(f.doc_id))):
        tokens = words(r.text)
        assert (f.doc_id, f.held_out, f.n_tokens, f.train_tokens) == (r.doc_id, r.doc_id is not None and r.doc_id % 5 == 0, len(tokens), total)
        assert f.n_known == sum(seen[w] > 0 for w in tokens)
        assert f.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + size + 1)) for w in tokens))


def test_model_beats_word_counts_on_held_out_texts(scored):
    held_out = [f for f in scored[1] if f.held_out and f.n_tokens > 20 and f.n_known > f.n_tokens / 2 and f.doc_id > 9]
    gain = sum(f.score - f.base_score for f in held_out) / sum(f.n_tokens for f in held_out)
    assert all(f.score > f.base_score for f in held_out) and gain > 0.2


def test_class_chances_sum_to_one():
    weights = np.random.default_rng(1).normal(size=(lm.ROWS, lm.CLASSES)).astype(np.float32)
    assert np.allclose(np.exp(lm.log_chances(weights, lm.feature_rows())).sum(axis=-1), 1, atol=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(rows_of(["a b", None]), SCHEMA)
    found = lm.score_texts(docs, F.lit(True)).collect()
    assert [(f.n_tokens, f.n_known, f.train_tokens, f.base_score) for f in sorted(found)] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0
