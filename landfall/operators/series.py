"""Loan series made ready for analysis: gaps filled from the past, and breaks with the recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.cleaning import MEASURES, SERIES_KEY


def complete_series(feed: DataFrame) -> DataFrame:
    """``feed`` (clean rows) with missing weekdays and missing measures filled by the last known value.

    One row per clean row and per weekday without a row between a series' first and last day
    (``is_missing``). ``<measure>_age`` counts the days since the value's own day: 0 for an own
    value, null where no earlier value exists. Values never come from a later day.

    A missing day follows some row of its series and knows what that row knows, so each row
    brings forth the gap behind it: one window per series, bounded by the calendar, and no join.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("day")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)

    def known(measure: str) -> Column:
        own = F.when(F.col(measure).isNotNull(), F.struct(F.col(measure).alias("value"), F.col("day").alias("since")))
        return F.last(own, ignorenulls=True).over(so_far).alias(f"_{measure}")

    rows = feed.select(*SERIES_KEY, *MEASURES, F.to_date("trading_datetime").alias("day")).select(
        *SERIES_KEY, "day", F.lead("day").over(series).alias("following"), *map(known, MEASURES))
    gap = F.when(F.datediff("following", "day") > 1, F.filter(
        F.sequence(F.date_add("day", 1), F.date_sub("following", 1)), lambda d: F.weekday(d) < 5)).otherwise(F.array().cast("array<date>"))
    days = rows.withColumn("trading_day", F.explode(F.concat(F.array("day"), gap)))
    filled = [column for m in MEASURES for column in (
        F.col(f"_{m}.value").alias(m), F.datediff("trading_day", f"_{m}.since").alias(f"{m}_age"))]
    return days.select(*SERIES_KEY, "trading_day", (F.col("trading_day") > F.col("day")).alias("is_missing"), *filled)


def _median(values: Column, size: int) -> Column:
    ordered = F.sort_array(values)
    upper = F.get(ordered, F.lit(size // 2))
    return upper if size % 2 else (F.get(ordered, F.lit(size // 2 - 1)) + upper) / 2


def anomalies(feed: DataFrame, window: int = 21, limit: float = 8) -> DataFrame:
    """Values of ``feed`` (clean rows) far from the ``window`` values before them in their series.

    ``usual`` is the median of those values and ``spread`` the median of their distances from it;
    a value further than ``limit`` spreads away is returned with its ``score``, its distance in
    spreads. Only finite values count, calendar gaps don't. A series needs ``window`` earlier
    values before it can be judged, and one of no spread is not judged. As only earlier values
    are looked at, an alert once given never changes.
    """
    value = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))).alias("_m")
    values = (feed.select(*SERIES_KEY, "trading_datetime", value).select(*SERIES_KEY, "trading_datetime", "_m.*")
              .where(F.abs("value") < float("inf")))
    before = Window.partitionBy(*SERIES_KEY, "measure").orderBy("trading_datetime").rowsBetween(-window, -1)
    past = values.withColumn("past", F.collect_list("value").over(before)).where(F.size("past") == window)
    # Each median is computed once: the usual value is handed on, not worked out again for every distance.
    medians = F.transform(F.array(_median(F.col("past"), window)), lambda usual: F.struct(
        usual.alias("usual"), _median(F.transform("past", lambda x: F.abs(x - usual)), window).alias("spread")))
    judged = past.select("*", F.inline(medians)).withColumn("distance", F.abs(F.col("value") - F.col("usual")))
    return judged.where((F.col("spread") > 0) & (F.col("distance") > limit * F.col("spread"))).select(
        *SERIES_KEY, "trading_datetime", "measure", "value", "usual", "spread", (F.col("distance") / F.col("spread")).alias("score"))
