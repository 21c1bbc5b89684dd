"""The distributed change-interval scan against a per-key window."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.history import change_intervals


def window_version(df):
    order = Window.partitionBy("k").orderBy("t", "f", "p")
    kept = (df.withColumn("prev", F.lag("v").over(order))
            .where(F.col("prev").isNull() | (F.col("prev") != F.col("v")))
            .withColumn("valid_to", F.lead("t").over(order)))
    return sorted((r["k"], r["t"], r["valid_to"], r["v"], r["prev"]) for r in kept.collect())


@pytest.fixture(params=[7, 10_000])
def batch_rows(spark, request):
    """Rows that a task receives at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_matches_window_with_a_hot_key(spark, partitions, batch_rows):
    rng = random.Random(partitions)
    base = datetime(2026, 3, 2)
    rows = []
    # One key holds most rows and keeps its price for long runs, so runs cross
    # partition boundaries; other keys are short.
    for i in range(2000):
        rows.append(("hot", base + timedelta(minutes=i), "a", i % 3, float((i // 150) % 4)))
    for k in range(40):
        for i in range(rng.randint(1, 6)):
            rows.append((f"k{k}", base + timedelta(hours=i), "b", 0, float(rng.randint(1, 3))))
    df = spark.createDataFrame(rows, "k string, t timestamp, f string, p int, v double").repartition(5)
    got = change_intervals(df, "k", ["t", "f", "p"], "v", "t", partitions=partitions)
    got_rows = sorted((r["k"], r["valid_from"], r["valid_to"], r["v"], r["prev_value"])
                      for r in got.collect())
    assert got_rows == window_version(df)
