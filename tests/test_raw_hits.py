"""Raw-hit jobs compared with the brute-force parse of the landed files."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

import catalog_reference as ref
from vitrine.operators.payloads import DROPPED_FIELDS, NESTED_PATHS, PROMOTED_ROOTS, UNIT_PATH
from vitrine.plans import catalog as C


@pytest.fixture(params=["small_dir", "odd_dir"])
def parsed(request):
    tables_dir = request.getfixturevalue(request.param)
    rows = [(r["file_name"], r["raw"], r["legacy"], r["landed_at"])
            for r in pq.read_table(f"{tables_dir}/raw_listings.parquet").to_pylist()]
    hits = {}
    for fn, (raw, legacy, _) in ref.first_landings(rows).items():
        reason, file_hits = ref.parse(raw, legacy)
        if reason is None:
            for pos, h in enumerate(file_hits):
                hits[(fn, pos)] = h
    return tables_dir, hits


def test_explode_hits(spark, parsed):
    tables_dir, hits = parsed
    got = {(r["file_name"], r["hit_pos"]): (r["objectID"], r["title"], r["price"])
           for r in C.explode_hits(spark, tables_dir).collect()}
    want = {}
    for k, h in hits.items():
        h = h if isinstance(h, dict) else {}
        row = ref.product_row(h)
        want[k] = (row["objectID"], ref._str(h.get("title")), ref._num(h.get("price")))
    assert got == want


def test_drop_fields(spark, parsed):
    tables_dir, hits = parsed
    removed = set(PROMOTED_ROOTS) | set(DROPPED_FIELDS)
    got = {(r["file_name"], r["hit_pos"]): r["kept"] for r in C.drop_fields(spark, tables_dir).collect()}
    want = {k: sorted((x for x in (h if isinstance(h, dict) else {}) if x not in removed),
                      key=lambda s: s.encode()) for k, h in hits.items()}
    assert got == want


def test_raw_hit_paths(spark, parsed):
    tables_dir, hits = parsed
    got = {(r["file_name"], r["hit_pos"]): tuple(r)[2:] for r in C.raw_hit_paths(spark, tables_dir).collect()}
    want = {}
    for k, h in hits.items():
        vals = [ref._num(ref._get(h, *keys)) for _, keys in NESTED_PATHS]
        vals.append(ref._str(ref._get(h, *UNIT_PATH[1])))
        want[k] = tuple(vals)
    assert got == want


def _leaves(obj, prefix=None):
    for k, v in obj.items():
        name = k if prefix is None else f"{prefix}.{k}"
        if isinstance(v, dict):
            if v:
                yield from _leaves(v, name)
        else:
            yield name, v


def test_flatten_records(spark, parsed):
    tables_dir, hits = parsed
    got = {(r["file_name"], r["hit_pos"], r["column"]): json.loads(r["value"])
           for r in C.flatten_records(spark, tables_dir).collect()}
    want = {}
    for (fn, pos), h in hits.items():
        if isinstance(h, dict):
            for name, v in _leaves(h):
                want[(fn, pos, name)] = v
    assert got == want


def test_project_catalog_rows(spark, parsed):
    tables_dir, hits = parsed
    got = {(r["file_name"], r["hit_pos"]): r for r in C.project_catalog(spark, tables_dir).collect()}
    assert set(got) == set(hits)
    for k, h in hits.items():
        exp = ref.product_row(h)
        for c, v in exp.items():
            assert ref.normalise(got[k][c]) == ref.normalise(v), (k, c)
