"""Catalog refreshes: payload drift, merges that parse late files only, and reuse of published catalogs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import catalog_reference as ref
import crawl_reference
from vitrine.operators import payloads as P
from vitrine.plans import catalog
from vitrine.sources.tables import RAW_LISTINGS, raw_listings

CUT = datetime(2026, 3, 16, tzinfo=timezone.utc)
EARLY, LATE = datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 20, tzinfo=timezone.utc)


def listing(hits: str) -> str:
    """A listing script made up for the test."""
    return '{"rawResults":[{"hits":[' + hits + ']}],"state":{}'


def write_raw(spark, folder, rows):
    spark.createDataFrame(rows, RAW_LISTINGS).write.parquet(f"{folder}/raw_listings.parquet")


def test_drift_of_made_up_fields(spark, tmp_path):
    write_raw(spark, tmp_path, [
        ("a.json", listing('{"id":1,"old":true,"n":{"x":null}},7'), False, EARLY),
        ("a.json", listing('{"later":1}'), False, LATE),
        ("b.json", listing('{"id":"1","n":{"x":[1]},"e":{}},{"id":2}'), False, LATE),
        ("c.json", "no payload", False, LATE),
    ])
    rows = {r["field"]: tuple(r)[1:] for r in catalog.payload_field_drift(spark, str(tmp_path)).collect()}
    assert rows == {
        "id": ("retyped", 1, 2, 0.5, 1.0, ["number"], ["number", "string"]),
        "old": ("gone", 1, 0, 0.5, 0.0, ["boolean"], []),
        "n.x": ("new", 0, 1, 0.0, 0.5, [], ["array"]),
    }


def test_drift_of_no_files(spark, tmp_path):
    write_raw(spark, tmp_path, [])
    assert catalog.payload_field_drift(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_counts_every_hit(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = [(r["file_name"], r["raw"], r["legacy"], r["landed_at"])
             for r in pq.read_table(f"{tables_dir}/raw_listings.parquet").to_pylist()]

    def names(members, prefix=""):
        for name, value in members.items():
            if isinstance(value, dict):
                yield from names(value, f"{prefix}{name}.")
            elif value is not None:
                yield prefix + name

    hits, fields = Counter(), Counter()
    for raw, legacy, landed_at in ref.first_landings(files).values():
        for hit in ref.parse(raw, legacy)[1] or []:
            hits[landed_at >= CUT] += 1
            fields.update((landed_at >= CUT, name) for name in set(names(hit if isinstance(hit, dict) else {})))
    rows = catalog.payload_field_drift(spark, tables_dir).collect()
    assert {(late, r["field"]): n for r in rows for late, n in ((False, r["n_a"]), (True, r["n_b"])) if n} == fields
    assert all(r["share_b"] == pytest.approx(r["n_b"] / hits[True]) for r in rows)


def test_merge_parses_late_files_only(spark, odd_dir, tmp_path):
    catalog.catalog_refresh_upsert(spark, odd_dir, str(tmp_path))
    parsed = {r["file_name"] for r in spark.read.parquet(str(tmp_path / "late" / "*")).select("file_name").collect()}
    landed: dict = {}
    for r in pq.read_table(f"{odd_dir}/raw_listings.parquet").to_pylist():
        landed[r["file_name"]] = min(landed.get(r["file_name"], r["landed_at"]), r["landed_at"])
    assert parsed == {name for name, at in landed.items() if at >= CUT}


def test_published_catalog_is_reused_until_refreshed(spark, tmp_path):
    first, second = tmp_path / "first", tmp_path / "second"
    write_raw(spark, first, [("a.json", listing('{"objectID":"p1"}'), False, EARLY)])
    write_raw(spark, second, [("a.json", listing('{"objectID":"p1"}'), False, EARLY),
                              ("b.json", listing('{"objectID":"p2"}'), False, LATE)])
    products = lambda folder, **how: {r["objectID"] for r in catalog.catalog_build(
        spark, str(folder), str(tmp_path / "store"), **how).collect()}
    assert products(first) == products(second) == {"p1"}
    assert products(second, refresh=True) == {"p1", "p2"}


def test_long_texts_do_not_reach_python_in_arrow_batches(spark, small_dir):
    files = P.first_landings(raw_listings(spark, small_dir))
    for rows in (P.field_types(files, catalog.DEFAULT_REFRESH_CUT), P.flatten_records(files), P.parse_payloads(files)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "Arrow" not in plan and "InPandas" not in plan
