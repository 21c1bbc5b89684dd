"""Helpers comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["crawl_pages", "crawl_ledger", "raw_listings", "listing_hits", "training_rows", "training_captures"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want)
    # Rounding may fall either way where sums were added in another order.
    near = lambda a, b: a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-8)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(map(near, g, w)), (g, w)
