"""Completed series, anomalies and the monthly report against plain Python counts (made-up rows and the test table)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from landfall.operators import monitoring, quality, series
from landfall.plans import feed_tables

FEED = "broker string, stock_id bigint, trading_datetime timestamp, measure_one double, measure_two bigint"
START = dt.datetime(2024, 1, 1)


def made_up_feed():
    rng = random.Random(5)
    rows = [(broker, stock, START + dt.timedelta(days=day),
             None if rng.random() < 0.1 else rng.choice([math.inf, 90.0, *[rng.uniform(1, 3) for _ in range(40)]]),
             None if rng.random() < 0.3 else rng.choice([5, 6, 7, 10 ** 6]))
            for broker in "AB" for stock in (1, 2) for day in range(120) if rng.random() < 0.6]
    # One value throughout, a series of one row, and one without any value.
    rows += [("C", 1, START + dt.timedelta(days=d), 1.5, 4 if d < 30 else 9) for d in range(31)]
    return rows + [("C", 2, START, None, 3)] + [("C", 3, START + dt.timedelta(days=d), None, None) for d in (0, 5)]


def by_series(rows):
    held = defaultdict(dict)
    for broker, stock, at, one, two in rows:
        held[broker, stock][at.date()] = (one, two)
    return held


def completed(rows):
    out = []
    for key, days in by_series(rows).items():
        day, last = min(days), [None, None]
        while day <= max(days):
            if day in days:
                last = [(v, day) if v is not None else old for v, old in zip(days[day], last)]
            if day in days or day.weekday() < 5:
                filled = [x for known in last for x in ((known[0], (day - known[1]).days) if known else (None, None))]
                out.append((*key, day, day not in days, *filled))
            day += dt.timedelta(days=1)
    return sorted(out, key=str)


def alerts(rows, window=21, limit=8):
    out = []
    for key, days in by_series(rows).items():
        for place, measure in enumerate(("measure_one", "measure_two")):
            values = [(d, float(v[place])) for d, v in sorted(days.items()) if v[place] is not None and math.isfinite(v[place])]
            for i in range(window, len(values)):
                past, (day, value) = [v for _, v in values[i - window:i]], values[i]
                usual = median(past)
                spread = median(abs(v - usual) for v in past)
                if spread > 0 and abs(value - usual) > limit * spread:
                    out.append((*key, dt.datetime.combine(day, dt.time()), measure, value, usual, spread, abs(value - usual) / spread))
    return sorted(out, key=str)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_completed_series(spark):
    rows = made_up_feed()
    feed = spark.createDataFrame(rows, FEED).repartition(5)
    assert collected(series.complete_series(feed)) == completed(rows)
    assert series.complete_series(feed.limit(0)).count() == 0


@pytest.mark.parametrize("window", [21, 6])
def test_anomalies(spark, window):
    rows = made_up_feed()
    feed = spark.createDataFrame(rows, FEED)
    found = collected(series.anomalies(feed, window))
    assert found == alerts(rows, window) and len(found) > 5
    # Later days change no alert.
    cut = START + dt.timedelta(days=80)
    assert collected(series.anomalies(feed.where(feed.trading_datetime <= cut), window)) == [r for r in found if r[2] <= cut]


def test_series_of_the_feed(spark, sf0001):
    rows = [tuple(r) for r in feed_tables.clean_loan_rows(spark, sf0001).select("broker", "stock_id", "trading_datetime", "measure_one", "measure_two").collect()]
    assert collected(feed_tables.loan_series_complete(spark, sf0001)) == completed(rows)
    assert collected(feed_tables.loan_anomalies(spark, sf0001)) == alerts(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_monthly_report(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    clean = feed_tables.clean_loan_rows(spark, base)
    rows = clean.collect()

    def month(day):
        return dt.date(day.year, day.month, 1)

    n = Counter((r.broker, month(r.trading_datetime)) for r in rows)
    weekdays = Counter((r.broker, month(r.trading_datetime)) for r in rows if r.trading_datetime.weekday() < 5)
    nulls = Counter((r.broker, month(r.trading_datetime)) for r in rows if r.measure_one is None or r.measure_two is None)
    missing = Counter((r.broker, month(r.missing_date)) for r in quality.check_missing_weekdays(clean).collect())
    outliers = Counter((b, month(at)) for b, _, at in {(r.broker, r.stock_id, r.trading_datetime) for r in quality.check_zscore(clean).collect()})
    late = Counter((r.broker, month(r.trading_day)) for r in monitoring.late_deliveries(feed_tables.loan_rows(spark, base)).collect() if r.lag_days > 0)
    expected = [(*k, n[k], missing[k], weekdays[k] / (weekdays[k] + missing[k]) if weekdays[k] + missing[k] else None, nulls[k], outliers[k], late[k])
                for k in n.keys() | missing.keys()]
    assert collected(feed_tables.broker_quality_report(spark, base)) == sorted(expected, key=str)
