"""Toxicity by held-out accuracy, benchmark leaks against a scan of all positions, and the whole pipeline."""

import random
import re
import time
from itertools import combinations

import pytest
from corpora import SCHEMA, odd_texts, random_texts, rows_of
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import decontamination, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: toxic ones hold invented words of one stem, some also a common insult."""
    rng, rows = random.Random(2), []
    for k in range(1500):
        words, toxic = random_texts(1, seed=k)[0].split(), int(rng.random() < 0.2)
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["grumpo" + rng.choice("abcdefgh"), "idiot"]))
        rows.append((k, " ".join(words), "en", "a", 1, "x", toxic))
    return spark.createDataFrame(rows, SCHEMA)


def test_long_unbroken_texts_are_scored_at_once():
    began = time.perf_counter()
    for text in ("a" * 1_000_000, "gattaca" * 100_000 + "4", "ab1" * 300_000):
        assert len(toxicity.text_features(text, frozenset(["idiot"]))) == 10
    assert time.perf_counter() - began < 10
    assert toxicity.DISGUISED.findall("an 1di0t, id1ot x1 1x a!!b st*pid") == ["di0t", "id1ot", "a!!b", "st*pid"]


def test_toxicity_on_texts_not_learned_from(labelled):
    labels = labelled.where("doc_id % 3 > 0").select("doc_id", F.col("row").alias("toxic"))
    scored = toxicity.score_toxicity(labelled, labels).collect()
    unseen = [r for r in scored if r.doc_id % 3 == 0]
    assert len(scored) == 1500 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == r.row for r in unseen) >= 0.97 * len(unseen)


def test_toxicity_of_odd_rows_and_missing_labels(spark, labelled):
    odd = spark.createDataFrame(rows_of(odd_texts()), SCHEMA)
    labels = labelled.select("doc_id", F.col("row").alias("toxic"))
    none = toxicity.score_toxicity(odd, labels.limit(0)).collect()
    assert [r.score for r in none] == [0.0] * len(odd_texts())
    assert toxicity.text_features(None, frozenset()) == toxicity.text_features(" \n", frozenset()) == [0.0] * 10
    assert toxicity.text_features("You are an ID10T!", frozenset({"idiot"}))[1] > 0


def plain_overlaps(text, item):
    """Largest equal count over all placements in which a stretch of the item qualifies."""
    words, wanted = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item))
    best = 0
    for shift in range(-len(wanted) + 1, len(words)):
        same = [0 <= shift + k < len(words) and words[shift + k] == w for k, w in enumerate(wanted)]
        for a in range(len(wanted)):
            for b in range(a + min(13, len(wanted)), len(wanted) + 1):
                if sum(same[a:b]) >= 0.8 * (b - a):
                    best = max(best, sum(same[a:b]))
    return best


def test_leaks_against_all_placements(spark):
    rng = random.Random(4)
    items = [(k, " ".join(f"b{rng.randrange(60)}" for _ in range(n))) for k, n in enumerate([3, 9, 14, 20, 30, 30])] + [(6, None), (7, "..."), (None, "short one here now")]
    texts = []
    for k in range(60):
        words = [f"b{rng.randrange(60)}" if rng.random() < 0.3 else f"w{rng.randrange(500)}" for _ in range(rng.randrange(60))]
        if k % 2:
            passage = items[k % 6][1].upper().split()
            if k % 4 == 1:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append(", ".join(words))
    docs = spark.createDataFrame(rows_of(texts + odd_texts()), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = docs.select("doc_id", decontamination.text_digest(F.col("text")).alias("digest"))
    leaks = named.join(decontamination.benchmark_leaks(docs, benchmark), "digest").collect()
    found = {(r.doc_id, r.item_id): r.n_same for r in leaks}
    expected = {(d, i): n for d, t in enumerate(texts) for i, item in items[:6] if (n := plain_overlaps(t, item))}
    assert found == expected and all(5 * r.n_same >= 4 * r.n_words for r in leaks)
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in found}


def test_leaks_with_replaced_words_at_any_place(spark):
    items, texts = [], {}
    for size in (1, 4, 5, 7, 9, 10, 12, 13, 14, 15, 16, 20, 25):
        item = [f"b{size}x{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for n in range(min(size // 5, 3) + 1):
            for places in combinations(range(size), n):
                text = " ".join("changed" if k in places else w for k, w in enumerate(item))
                texts[text] = texts[f"some words before {text} and after"] = (size, size - n)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    leaks = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = docs.join(leaks, decontamination.text_digest(F.col("text")) == F.col("digest")).collect()
    assert len(found) == len(texts) and {r.text: (r.item_id, r.n_same) for r in found} == texts


def test_leaks_do_not_depend_on_the_filter(spark, monkeypatch):
    """A full filter lets every seed pass, as for a benchmark far larger than it."""
    rng = random.Random(5)
    items = [(k, " ".join(f"b{rng.randrange(40)}" for _ in range(rng.choice([6, 15, 40])))) for k in range(200)] + [(500, "b1 b2 b3 b4 b5 b6")] * 2
    texts = [" ".join(f"b{rng.randrange(40)}" for _ in range(30)) + " " + rng.choice(items)[1] for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts + texts[:10]], "text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    usual = sorted(decontamination.benchmark_leaks(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "FEWEST_BITS", 64)
    monkeypatch.setattr(decontamination, "MOST_BITS", 64)
    assert len(usual) >= 100 and sorted(decontamination.benchmark_leaks(docs, benchmark).collect()) == usual


def test_benchmark_without_items(spark):
    docs = spark.createDataFrame(rows_of(odd_texts()), SCHEMA)
    assert decontamination.without_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(odd_texts())


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 0").select("doc_id")
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.staged(stage(spark, docs, small_dir), name)
        if name != "sharding":
            assert kept.columns == docs.columns
        if name == "toxicity":
            assert docs.join(labels, "doc_id").count() - kept.join(labels, "doc_id").count() <= 2
        docs = kept
    assert docs.select("shard").distinct().count() == 16 and docs.count() > 900
