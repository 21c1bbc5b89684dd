"""Approximate profiles stay within their stated error of the exact figures."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from vitrine.plans import listing


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, pq.read_table(f"{tables_dir}/listing_hits.parquet").to_pandas()


def clean(series):
    if series.dtype.kind == "f":
        return series[~series.isna()]
    return series.dropna()


def test_seller_estimates_within_five_percent(spark, tables):
    tables_dir, pdf = tables
    seller = pdf["seller_name"].map(lambda s: None if s is None else s.strip())
    exact = pdf.assign(seller=seller).groupby("seller", dropna=False)["objectID"].nunique()
    got = {r["seller"]: r["approx_products"] for r in listing.seller_approx_products(spark, tables_dir).collect()}
    for s, e in exact.items():
        key = None if isinstance(s, float) and math.isnan(s) else s
        assert abs(got[key] - e) <= max(0.05 * e, 0)
