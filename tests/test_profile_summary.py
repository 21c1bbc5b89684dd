"""Column summaries of small tables made up for the test, against written-out descriptions."""

from __future__ import annotations

import pytest

from vitrine.operators import relational

SCHEMA = "name string, flag boolean, n int, x double, at timestamp"


@pytest.fixture(scope="module")
def table(spark):
    rows = [("red", True, 7, 0.25, "2024-03-01 00:00:00"), ("red", True, 7, 0.35, "2024-03-01 10:00:00.5"),
            ("red", False, 8, float("nan"), None), ("blue", None, 9, 2.0, "2024-02-29 23:59:59"),
            ("b" * 300, True, 10, None, None), (None, True, 11, 100.0, None), ("b" * 300 + "x", True, 12, 100.0, None), ("green", True, 13, None, None)]
    return spark.createDataFrame(rows, "name string, flag boolean, n int, x double, at string").selectExpr(
        "name", "flag", "n", "x", "CAST(concat(at, '+00:00') AS timestamp) AS at")


def test_medians_of_a_value_on_nine_tenths_of_the_rows(spark):
    rows = spark.range(5000).selectExpr("id % 2 AS g", "IF(id % 10 < 9 AND id % 2 = 1, 5D, CAST(id AS double)) AS v")
    rows = rows.union(spark.sql("SELECT 7L, NULL")).union(spark.sql("SELECT 8L, 1D UNION ALL SELECT 8L, 4D"))
    assert {tuple(r) for r in relational.exact_medians(rows, "g", "v").collect()} == {(0, 2499.0), (1, 5.0), (8, 2.5)}
