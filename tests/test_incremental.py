"""Resumable and streaming loads give the same result as one full load."""

from __future__ import annotations

import threading
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws
from vitrine.operators.hits import PRODUCT_COLUMN_NAMES
from vitrine.operators.relational import last_by
from vitrine.plans import catalog as C
from vitrine.sources.landing import land
from vitrine.sources.parted import PartedTable
from vitrine.sources.tables import CRAWL_PAGES, LISTING_HITS, RAW_LISTINGS
from vitrine.streaming import jobs


def table(spark, tables_dir, name, schema):
    return spark.read.schema(schema).parquet(f"{tables_dir}/{name}.parquet")


def rowset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def full_catalog(spark, odd_dir, tmp_path_factory):
    raw = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    return rowset(C.build_catalog(spark, raw, str(tmp_path_factory.mktemp("full"))), PRODUCT_COLUMN_NAMES)


def test_ingest_with_any_cuts_and_batches_equals_full_load(spark, odd_dir, tmp_path, full_catalog):
    raw = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    store_dir = str(tmp_path / "ingest")
    cuts = [datetime(2026, 3, 10, tzinfo=timezone.utc), datetime(2027, 1, 1, tzinfo=timezone.utc)]
    # Stop after one batch of the first run, then resume with the remaining runs.
    C.ingest_run(spark, raw, store_dir, cuts[0], batch_size=7, max_batches=1)
    out = C.incremental_ingest(spark, raw, store_dir, cuts=cuts, batch_size=7)
    assert rowset(out, PRODUCT_COLUMN_NAMES) == full_catalog
    # A rerun processes nothing and publishes the same rows.
    assert C.ingest_run(spark, raw, store_dir, cuts[-1], batch_size=7) == 0
    manifest = spark.read.parquet(f"{store_dir}/manifest")
    assert manifest.select("file_name").distinct().count() == raw.select("file_name").distinct().count()


def test_batches_of_a_run_are_staged_at_once(spark, odd_dir, tmp_path, monkeypatch):
    raw = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    names = raw.select("file_name").distinct().count()
    together, plain = threading.Barrier(2), C.stage_parsed
    # Each of two batches waits until the other is being staged too.
    monkeypatch.setattr(C, "stage_parsed", lambda *of: together.wait(60) is not None and plain(*of))
    assert C.ingest_run(spark, raw, str(tmp_path), C.default_cut_times(raw)[-1], batch_size=(names + 1) // 2) == 2
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    assert manifest.count() == names and manifest.select("batch_id").distinct().count() == 2


def test_default_daily_ingest_equals_full_load(spark, odd_dir, tmp_path, full_catalog):
    raw = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    out = C.incremental_ingest(spark, raw, str(tmp_path / "daily"))
    assert rowset(out, PRODUCT_COLUMN_NAMES) == full_catalog


def test_refresh_upsert_ends_with_the_full_catalog(spark, odd_dir, tmp_path, full_catalog):
    raw = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    actions = C.refresh_upsert(spark, raw, str(tmp_path / "upsert"))
    assert {r["action"] for r in actions.collect()} <= {"new", "replaced", "kept"}
    assert rowset(C.catalog_table(spark, str(tmp_path / "upsert" / "published")).read(), PRODUCT_COLUMN_NAMES) == full_catalog


def test_a_run_writes_only_the_parts_it_touches(spark, tmp_path):
    """Listing files made up for the test: the second run brings one new and one known product."""
    listing = lambda ids: '{"rawResults":[{"hits":[' + ",".join('{"objectID":"%s"}' % i for i in ids) + ']}],"state":{}'
    days = [datetime(2026, 3, d, tzinfo=timezone.utc) for d in (1, 2, 3)]
    raw = spark.createDataFrame([("b.json", listing(f"p{k}" for k in range(500)), False, days[0]),
                                 ("a.json", listing(["p7", "new"]), False, days[1])], RAW_LISTINGS)
    store_dir = str(tmp_path)
    C.incremental_ingest(spark, raw, store_dir, cuts=days[:1])
    before = C.catalog_table(spark, store_dir)
    out = C.incremental_ingest(spark, raw, store_dir, cuts=days[1:])
    after = C.catalog_table(spark, store_dir)
    changed = {part for part, folder in after.folders.items() if before.folders.get(part) != folder}
    assert len(after.folders) == after.parts and 1 <= len(changed) <= 2
    assert {r["objectID"]: r["source_file"] for r in out.collect()} == {f"p{k}": "b.json" for k in range(500)} | {"p7": "a.json", "new": "a.json"}
    # The earlier snapshot's files are still there for readers that began with it.
    assert before.read().count() == 500


def test_parts_of_an_empty_table_and_of_null_keys(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    table = PartedTable(spark, str(tmp_path), "k", rows.schema, parts=3)
    assert not table.exists and table.read().count() == 0
    table.replace(rows)
    table.update(rows.where("k IS NULL"), lambda current: current.where("k IS NOT NULL"))
    assert [tuple(r) for r in PartedTable(spark, str(tmp_path), "k", rows.schema).read().collect()] == [("a", 2)]
    table.replace(rows.limit(0))
    emptied = PartedTable(spark, str(tmp_path), "k", rows.schema)
    assert emptied.exists and emptied.parts == 3 and emptied.read().count() == 0


def test_landing_keeps_the_first_attempt_and_rerun_adds_nothing(spark, odd_dir, tmp_path):
    attempts = table(spark, odd_dir, "raw_listings", RAW_LISTINGS)
    path = str(tmp_path / "landed")
    first = land(spark, attempts, path).count()
    assert first == attempts.select("file_name").distinct().count()
    assert land(spark, attempts, path).count() == 0
    assert spark.read.parquet(path).count() == first


def split_by(tables_dir, name, order_col, parts, folder, reverse_tail=False):
    """Write a table as several Parquet files, in ``order_col`` order (test input)."""
    t = pq.read_table(f"{tables_dir}/{name}.parquet")
    t = t.sort_by(order_col)
    n = t.num_rows
    chunks = [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    if reverse_tail:
        chunks = chunks[:1] + chunks[1:][::-1]
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for i, c in enumerate(chunks):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_batches(c.to_batches(), schema=t.schema), path)
        paths.append(path)
    return paths


def test_stream_catalog_with_restart_equals_full_load(spark, odd_dir, tmp_path, full_catalog):
    src = tmp_path / "landing"
    staging = tmp_path / "later"
    paths = split_by(odd_dir, "raw_listings", "landed_at", 4, staging)
    src.mkdir()
    for p in paths[:2]:
        p.rename(src / p.name)
    store_dir = str(tmp_path / "stream")
    jobs.catalog_stream(spark, str(src), store_dir, max_files=1)
    for p in paths[2:]:
        p.rename(src / p.name)
    out = jobs.catalog_stream(spark, str(src), store_dir, max_files=1)
    assert rowset(out, PRODUCT_COLUMN_NAMES) == full_catalog
    # Running again with nothing new changes nothing.
    assert rowset(jobs.catalog_stream(spark, str(src), store_dir), PRODUCT_COLUMN_NAMES) == full_catalog


def test_hit_streams_count_late_rows(spark, odd_dir, tmp_path):
    src = tmp_path / "hits"
    split_by(odd_dir, "listing_hits", "captured_at", 5, src, reverse_tail=True)
    hits = table(spark, odd_dir, "listing_hits", LISTING_HITS)
    counts = jobs.seller_counts_stream(spark, str(src), str(tmp_path / "counts"), max_files=2)
    distinct = hits.dropDuplicates(["file_name", "hit_pos"])
    seller = strip_ws("seller_name")
    expected = distinct.groupBy(F.window("captured_at", "1 day").start.alias("window_start"),
                                seller.alias("seller")).agg(
        F.count(F.lit(1)).alias("n_hits"), F.count_distinct("objectID").alias("n_products"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in counts.collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in expected.collect()}
    assert got == want

    state = jobs.current_state_stream(spark, str(src), str(tmp_path / "state"), max_files=2)
    latest = last_by(distinct.where(F.col("objectID").isNotNull()), ["objectID"],
                     [F.col("captured_at"), F.col("file_name"), F.col("hit_pos")])
    want_state = {r["objectID"]: (r["file_name"], r["hit_pos"]) for r in latest.collect()}
    got_state = {r["objectID"]: (r["file_name"], r["hit_pos"]) for r in state.collect()}
    assert got_state == want_state


def test_fetch_state_stream(spark, small_dir, tmp_path):
    src = tmp_path / "pages"
    split_by(small_dir, "crawl_pages", "page_id", 3, src, reverse_tail=True)
    out = jobs.fetch_state_stream(spark, str(src), str(tmp_path / "fetch"), max_files=1)
    pages = table(spark, small_dir, "crawl_pages", CRAWL_PAGES)
    latest = last_by(pages, ["url"], [F.col("fetched_at"), F.col("page_id")])
    want = {r["url"]: r["page_id"] for r in latest.collect()}
    got = {r["url"]: r["page_id"] for r in out.collect()}
    assert got == want
    fetches = {r["url"]: r["count"] for r in pages.groupBy("url").count().collect()}
    assert {r["url"]: r["n_fetches"] for r in out.collect()} == fetches


def test_refresh_actions_on_built_files(spark, tmp_path):
    # Listing files made up for the test: product p1 first seen in b-page-1,
    # then a late file with a smaller name also lists p1 (so it is replaced),
    # p2 only appears late (new) and p3 keeps its hit.
    def payload(*hits):
        body = ",".join('{"objectID":"%s","price":%s}' % h for h in hits)
        return '{"rawResults":[{"hits":[' + body + ']}],"state":{}'

    early, late = datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 3, 20, tzinfo=timezone.utc)
    rows = [("b-page-1.json", payload(("p1", 1.0), ("p3", 3.0)), False, early),
            ("a-page-9.json", payload(("p2", 2.0), ("p1", 1.5)), False, late)]
    raw = spark.createDataFrame(rows, RAW_LISTINGS)
    out = {r["objectID"]: (r["action"], r["source_file"], r["hit_pos"])
           for r in C.refresh_upsert(spark, raw, str(tmp_path / "u")).collect()}
    assert out == {"p1": ("replaced", "a-page-9.json", 1), "p2": ("new", "a-page-9.json", 0),
                   "p3": ("kept", "b-page-1.json", 1)}


def test_change_log_compaction_keeps_the_resolved_rows(spark, tmp_path):
    from vitrine.streaming.changelog import ChangeLog

    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", 4)], [("a", 5)], [("b", 4)]]
    plain = ChangeLog(spark, str(tmp_path / "plain"), ["k"], compact_every=0)
    compacted = ChangeLog(spark, str(tmp_path / "compacted"), ["k"], compact_every=2)
    first = ChangeLog(spark, str(tmp_path / "first"), ["k"], order=[F.col("v")], compact_every=2)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v int")
        for log in (plain, compacted, first):
            log.append(df, i)
    newest = {"a": 5, "b": 4, "c": 3}
    assert {r["k"]: r["v"] for r in plain.current().collect()} == newest
    assert {r["k"]: r["v"] for r in compacted.current().collect()} == newest
    assert {r["k"]: r["v"] for r in first.current().collect()} == {"a": 1, "b": 1, "c": 3}
    assert compacted.current().columns == ["k", "v"]
