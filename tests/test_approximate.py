"""Approximate summaries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from landfall.plans import companies, feed_tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_stocks_within_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    clean = feed_tables.clean_loan_rows(spark, base)
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy(
        "broker", F.trunc(F.to_date("trading_datetime"), "month").alias("month")).agg(
        F.count_distinct("stock_id")).collect()}
    approx = {(r["broker"], r["month"]): r["n_stocks"] for r in feed_tables.approx_distinct_stocks(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantiles_within_rank_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    values = {}
    for r in feed_tables.clean_loan_rows(spark, base).filter("measure_one IS NOT NULL").select(
            "broker", "measure_one").collect():
        values.setdefault(r[0], []).append(r[1])
    out = {r["broker"]: r for r in feed_tables.approx_measure_quantiles(spark, base).collect()}
    assert set(out) == set(values)
    for broker, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[broker]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = out[broker][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_companies_conditions(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = {r[0]: r[1] for r in companies.tag_companies(spark, base).groupBy("org_perm_id").count().collect()}
    top = {r["org_perm_id"]: r["n_articles"] for r in companies.approx_top_companies(spark, base).collect()}
    counts = sorted(exact.values(), reverse=True)
    t = counts[min(20, len(counts)) - 1]
    assert len(top) == min(20, len(counts))
    assert all(abs(n - exact[c]) <= 0.01 * exact[c] and exact[c] >= 0.99 * t for c, n in top.items())
    assert all(c in top for c, n in exact.items() if n > 1.01 * t)
