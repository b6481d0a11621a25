"""Monthly data-quality report per broker: how complete, how late and how plausible its data was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators import monitoring, quality
from landfall.operators.cleaning import FEED_KEY

COUNTS = ["n_rows", "n_weekday_rows", "n_missing", "n_null_rows", "n_outlier_rows", "n_late"]


def _monthly(rows: DataFrame, day: str, **counted: Column) -> DataFrame:
    """Counts of the true values of ``counted`` per broker and month of ``day``; other counts are 0."""
    return rows.groupBy("broker", F.trunc(F.to_date(day), "month").alias("month")).agg(
        *(F.count_if(counted[c]).alias(c) if c in counted else F.lit(0).cast("long").alias(c) for c in COUNTS))


def broker_quality(feed: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per broker and month with at least one clean row or missing weekday.

    ``feed`` holds the clean rows and ``rows`` the delivered ones, whose lateness counts whether
    or not cleaning kept them. ``completeness`` is the share of expected weekdays that have a row,
    null where none is expected. A row with two outlying measures counts once.

    Every check is counted by broker and month before anything is brought together, so only
    these counts are exchanged, however many findings there are.
    """
    every, weekday = F.lit(True), F.weekday("trading_datetime") < 5
    outliers = quality.check_zscore(feed).select(*FEED_KEY).distinct()
    parts = [
        _monthly(feed, "trading_datetime", n_rows=every, n_weekday_rows=weekday),
        _monthly(quality.check_missing_weekdays(feed), "missing_date", n_missing=every),
        _monthly(quality.check_null_measures(feed), "trading_datetime", n_null_rows=every),
        _monthly(outliers, "trading_datetime", n_outlier_rows=every),
        _monthly(monitoring.late_deliveries(rows), "trading_day", n_late=F.col("lag_days") > 0),
    ]
    total = reduce(DataFrame.unionByName, parts).groupBy("broker", "month").agg(*(F.sum(c).alias(c) for c in COUNTS))
    expected = F.col("n_weekday_rows") + F.col("n_missing")
    return total.where(F.col("n_rows") + F.col("n_missing") > 0).select(
        "broker", "month", "n_rows", "n_missing", F.try_divide("n_weekday_rows", expected).alias("completeness"), "n_null_rows", "n_outlier_rows", "n_late")
