"""The catalog load compared with a brute-force rebuild, plus golden cases."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import catalog_reference as ref
from vitrine.operators.hits import PRODUCT_COLUMN_NAMES
from vitrine.plans import catalog as C
from vitrine.sources.tables import RAW_LISTINGS


def _raw_rows(tables_dir):
    t = pq.read_table(f"{tables_dir}/raw_listings.parquet").to_pylist()
    return [(r["file_name"], r["raw"], r["legacy"], r["landed_at"]) for r in t]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_catalog_build_matches_bruteforce(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    expected = ref.catalog(_raw_rows(tables_dir))
    raw = spark.read.schema(RAW_LISTINGS).parquet(f"{tables_dir}/raw_listings.parquet")
    got = C.build_catalog(spark, raw, str(tmp_path / "store")).collect()
    assert len(got) == len(expected)
    for row in got:
        fn, pos, exp = expected[row["objectID"]]
        assert (row["source_file"], row["hit_pos"]) == (fn, pos)
        for c in PRODUCT_COLUMN_NAMES:
            assert ref.normalise(row[c]) == ref.normalise(exp[c]), (row["objectID"], c)


def test_quarantine_reasons_match_bruteforce(spark, odd_dir):
    rows = _raw_rows(odd_dir)
    expected = {fn: ref.parse(raw, legacy)[0] for fn, (raw, legacy, _) in ref.first_landings(rows).items()}
    got = {r["file_name"]: r["reason"] for r in C.json_quarantine(spark, odd_dir).collect()}
    assert got == expected


def test_published_catalog_is_reused_unless_refreshed(spark, small_dir, tmp_path):
    raw = spark.read.schema(RAW_LISTINGS).parquet(f"{small_dir}/raw_listings.parquet")
    store_dir = str(tmp_path / "store")
    first = C.build_catalog(spark, raw, store_dir)
    n = first.count()
    # An empty input would give an empty catalog, but the published one is returned.
    empty = raw.limit(0)
    assert C.build_catalog(spark, empty, store_dir).count() == n
    assert C.build_catalog(spark, empty, store_dir, refresh=True).count() == 0


def test_categorical_columns_are_tagged(spark, small_dir, tmp_path):
    raw = spark.read.schema(RAW_LISTINGS).parquet(f"{small_dir}/raw_listings.parquet")
    cat = C.build_catalog(spark, raw, str(tmp_path / "store"))
    assert cat.schema["seller_name"].metadata.get("categorical") is True
    assert not cat.schema["objectID"].metadata.get("categorical", False)


def test_rejects_table_is_written(spark, odd_dir, tmp_path):
    raw = spark.read.schema(RAW_LISTINGS).parquet(f"{odd_dir}/raw_listings.parquet")
    C.build_catalog(spark, raw, str(tmp_path / "store"))
    rejects = spark.read.parquet(str(tmp_path / "store" / "rejects"))
    reasons = {r["reason"] for r in rejects.collect()}
    assert reasons <= {"missing_marker", "invalid_json", "bad_shape"} and reasons
    invalid = rejects.where(F.col("reason") == "invalid_json").select("context").collect()
    assert all(r["context"] for r in invalid)
