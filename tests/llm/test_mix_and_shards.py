"""The mix against its laws and a plain rebuild of the targets; shards against exact totals."""

from collections import Counter, defaultdict

import pytest
from corpora import SCHEMA, odd_texts, random_texts, rows_of
from pyspark.sql import functions as F

from vitrine.llm import mixing, sharding


@pytest.fixture(scope="module")
def docs(spark):
    rows = rows_of(odd_texts()[:-1] + random_texts(400))
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, "one two", None, None, None, None, None)], SCHEMA)


def plain_targets(sizes, weights, budget=1.5, most=2):
    """Share by weight, fix those above their limit, share the rest again."""
    left, targets, free = budget * sum(sizes.values()), {}, set(sizes)
    while True:
        level = left / sum(weights[s] for s in free) if free else 0
        above = {s for s in free if level * weights[s] > most * sizes[s]}
        if not above:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: most * sizes[s] for s in above}
        left, free = left - sum(most * sizes[s] for s in above), free - above


def test_targets_and_words_taken(docs):
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len((r.text or "").encode().split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    found = mixing.mix_sources(docs, mixing.cyclic_schedules(docs)).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.size == len((r.text or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_positions_follow_the_schedule(spark):
    """A source whose weight falls from 2 to 0 has read 1 - (1 - t)^2 of its words at time t."""
    docs = spark.createDataFrame([(k, "w " * (1 + k % 7), "a") for k in range(2000)], "doc_id long, text string, source string")
    points = spark.sql("SELECT 'a' AS source, array(named_struct('at', 0D, 'weight', 2D), named_struct('at', 0.5D, 'weight', 1D), named_struct('at', 1D, 'weight', 0D)) AS points")
    mixed = mixing.mix_sources(docs, points, budget=1.0, buckets=8).select("size", F.col("positions")[0].alias("at")).orderBy("at").collect()
    total, read = sum(r.size for r in mixed), 0
    for r in mixed:
        assert read / total == pytest.approx(1 - (1 - r["at"]) ** 2, abs=0.005)
        read += r.size


def test_training_order_repeats_whole_rows(docs):
    mixed = mixing.training_order(docs, mixing.cyclic_schedules(docs))
    assert mixed.columns == docs.columns
    copies = Counter(r.row for r in mixed.collect())
    twice = {r.row for r in docs.where("source = 'é'").collect()}
    assert max(copies[k] for k in twice) <= 4 and mixed.count() > docs.count()


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_shards_are_near_equal_and_gapless(docs, shards):
    found = sharding.shard_by_size(docs, shards=shards, range_rows=20).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    total = sum(r.size for r in found)
    for shard in range(shards):
        rows = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - total / shards) <= max(r.size for r in found)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in found)


def test_copies_of_one_text_are_divided(spark):
    """A text on nine tenths of the rows spreads over the shards; the rest keep their neighbours."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    rows = sharding.shard_by_size(docs, shards=8, range_rows=100).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(rows) == 8 and max(r.size for r in rows) - min(r.size for r in rows) <= 20


def test_empty_and_tiny_tables(spark, docs):
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.cyclic_schedules(none)).count() == sharding.shard_by_size(none).count() == 0
    one = sharding.shard_by_size(docs.where("doc_id = 3")).collect()
    assert [(r.slot, 0 <= r.shard < 16) for r in one] == [(0, True)]
