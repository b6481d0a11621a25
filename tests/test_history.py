"""Revision history against a row-by-row count, on made-up rows with one very frequent key and on the test table."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

from landfall.operators import history
from landfall.plans import feed_tables

COLUMNS = "broker string, stock_id bigint, trading_datetime timestamp, measure_one double, measure_two bigint, meta_filename string, row_no bigint"


def expected(rows):
    out = []
    for key, own in groupby(sorted(rows, key=lambda r: (r[:3], r[5], r[6])), key=lambda r: r[:3]):
        versions = []
        for *_, one, two, path, _row in own:
            if not versions or versions[-1][:2] != [one, two]:
                versions.append([one, two, path, 0])
            versions[-1][3] += 1
        for i, (one, two, path, n) in enumerate(versions):
            later = versions[i + 1][2] if i + 1 < len(versions) else None
            out.append((*key, i + 1, one, two, path, later, n))
    return sorted(out, key=str)


def test_versions_of_made_up_rows(spark):
    rng, day = random.Random(2), dt.datetime(2024, 1, 2)
    rows = [("B", 1, day, rng.choice([None, 1.0, 2.0]), rng.choice([None, 5]), f"d{rng.randrange(40):02}", i) for i in range(3000)]
    rows += [("C", rng.randrange(30), day, rng.choice([1.0, 2.0]), 5, f"d{rng.randrange(3)}", i) for i in range(200)]
    # A value that changes and changes back gives three versions; a repeated row gives none.
    rows += [("D", 1, day, v, 1, path, i) for i, (v, path) in enumerate([(1.0, "a"), (2.0, "a"), (2.0, "b"), (1.0, "c"), (1.0, "c")])]
    got = sorted((tuple(r) for r in history.revisions(spark.createDataFrame(rows, COLUMNS).repartition(7)).collect()), key=str)
    assert got == expected(rows)
    assert [r[3:] for r in got if r[0] == "D"] == [(1, 1.0, 1, "a", "a", 1), (2, 2.0, 1, "a", "c", 2), (3, 1.0, 1, "c", None, 2)]
    assert history.revisions(spark.createDataFrame([], COLUMNS)).count() == 0


def test_versions_of_the_feed(spark, sf0001):
    rows = [tuple(r) for r in feed_tables.cleaning.drop_null_keys(feed_tables.cleaning.rename_project(
        feed_tables.cleaning.drop_sentinel(feed_tables.loan_rows(spark, sf0001)))).collect()]
    assert not any(isinstance(r[3], float) and math.isnan(r[3]) for r in rows)
    got = [tuple(r) for r in feed_tables.feed_history(spark, sf0001).collect()]
    assert sorted(got, key=str) == expected(rows) and any(r[3] > 1 for r in got)
    clean = {tuple(r) for r in feed_tables.clean_loan_rows(spark, sf0001).select("broker", "stock_id", "trading_datetime", "measure_one", "measure_two", "meta_filename").collect()}
    assert {(*r[:3], *r[4:7]) for r in got if r[3] == 1} == clean
