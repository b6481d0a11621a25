"""Feed monitoring beyond the six checks: metrics, staleness, ordering, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import parse_feed_date
from landfall.operators.cleaning import SERIES_KEY


def broker_daily_metrics(feed: DataFrame) -> DataFrame:
    """Per broker and trading day: stocks reported, measure totals, means and nulls."""
    return feed.groupBy("broker", F.to_date("trading_datetime").alias("trading_day")).agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.sum("measure_one").alias("sum_measure_one"),
        F.avg("measure_one").alias("avg_measure_one"),
        F.sum("measure_two").alias("sum_measure_two"),
        F.count_if(F.col("measure_one").isNull()).alias("n_null_measure_one"),
        F.count_if(F.col("measure_two").isNull()).alias("n_null_measure_two"),
    )


def broker_allow_list(feed: DataFrame, allowed: list[str]) -> DataFrame:
    """Brokers outside ``allowed`` (exact comparison) with their rows and first/last day."""
    per_broker = feed.groupBy("broker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.to_date("trading_datetime")).alias("first_day"),
        F.max(F.to_date("trading_datetime")).alias("last_day"),
    )
    if not allowed:
        return per_broker
    spark = feed.sparkSession
    allow = spark.createDataFrame([(b,) for b in allowed], "broker string")
    return per_broker.join(F.broadcast(allow), "broker", "left_anti")


def stale_values(feed: DataFrame, min_run: int = 3) -> DataFrame:
    """Runs of at least ``min_run`` consecutive rows (by date) repeating both measures.

    Gaps-and-islands: a row starts a new run unless it repeats the previous row's
    non-null measures; a running sum of starts numbers the runs.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("trading_datetime")
    same = (
        F.col("measure_one").isNotNull()
        & F.col("measure_two").isNotNull()
        & (F.lag("measure_one").over(w) == F.col("measure_one"))
        & (F.lag("measure_two").over(w) == F.col("measure_two"))
    )
    marked = feed.select(*SERIES_KEY, "trading_datetime", "measure_one", "measure_two").withColumn(
        "_start", F.when(F.coalesce(same, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    )
    runs = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.filter(F.col("measure_one").isNotNull() & F.col("measure_two").isNotNull())
        .groupBy(*SERIES_KEY, "_run")
        .agg(
            F.min("trading_datetime").alias("run_start"),
            F.max("trading_datetime").alias("run_end"),
            F.count(F.lit(1)).cast("int").alias("run_length"),
            F.first("measure_one").alias("measure_one"),
            F.first("measure_two").alias("measure_two"),
        )
        .filter(F.col("run_length") >= min_run)
        .select(*SERIES_KEY, "run_start", "run_end", "run_length", "measure_one", "measure_two")
    )


def chronological_consistency(rows: DataFrame) -> DataFrame:
    """Rows dated before the latest day already delivered earlier in file order.

    ``rows`` are renamed feed rows (broker, stock_id, trading_datetime,
    meta_filename, row_no). The running maximum is a two-level scan: first the
    latest day of each (series, delivery), carried forward over the series'
    deliveries (one row per delivery), then the running maximum inside each
    delivery. A large series is thus spread over many small window partitions.
    """
    per_file = rows.groupBy(*SERIES_KEY, "meta_filename").agg(F.max("trading_datetime").alias("_file_max"))
    carried = per_file.withColumn(
        "_before",
        F.max("_file_max").over(
            Window.partitionBy(*SERIES_KEY).orderBy("meta_filename").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*SERIES_KEY, "meta_filename", "_before")
    inside = Window.partitionBy(*SERIES_KEY, "meta_filename").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rows.join(carried, [*SERIES_KEY, "meta_filename"])
        .withColumn("prior_max", F.greatest(F.col("_before"), F.max("trading_datetime").over(inside)))
        .filter(F.col("trading_datetime") < F.col("prior_max"))
        .select("meta_filename", "row_no", "broker", "stock_id", "trading_datetime", "prior_max")
    )


# Delivery day folders in a landing path: .../<yyyy>/<mm>/<dd>/...
_DELIVERY_DAY = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def delivery_day(path_col: str = "archive"):
    p = F.col(path_col)
    return F.try_to_date(
        F.concat_ws("-", F.regexp_extract(p, _DELIVERY_DAY, 1), F.regexp_extract(p, _DELIVERY_DAY, 2),
                    F.regexp_extract(p, _DELIVERY_DAY, 3)),
        "yyyy-MM-dd",
    )


def late_deliveries(rows: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Rows delivered more than ``max_lag_days`` after their trading day, or before it."""
    out = rows.select(
        "archive",
        "row_no",
        F.col("source").alias("broker"),
        F.col("id").alias("stock_id"),
        F.to_date(parse_feed_date("date")).alias("trading_day"),
        delivery_day("archive").alias("delivery_day"),
    ).withColumn("lag_days", F.datediff("delivery_day", "trading_day"))
    return out.filter(
        F.col("trading_day").isNotNull()
        & F.col("delivery_day").isNotNull()
        & ((F.col("lag_days") > max_lag_days) | (F.col("lag_days") < 0))
    )


def late_archives(files: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Delivery files that landed more than ``max_lag_days`` after the day in their name."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"^[^_]*_([0-9]{8})_", 1)
    named = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    out = files.select(
        "path",
        named.alias("named_day"),
        F.to_date("modification_time").alias("landed_day"),
    ).withColumn("lag_days", F.datediff("landed_day", "named_day"))
    return out.filter(F.col("named_day").isNotNull() & (F.col("lag_days") > max_lag_days))


# Broker folder in a landing path: .../stock_loan/<broker>/<yyyy>/<mm>/<dd>/...
_DELIVERY_BROKER = r"/([^/]+)/[0-9]{4}/[0-9]{2}/[0-9]{2}/"


def missing_deliveries(rows: DataFrame, archive_col: str = "archive") -> DataFrame:
    """Weekdays with no delivery from a broker, between its first and last delivery day.

    Deliveries are read from the archive paths (broker folder and yyyy/mm/dd
    folders), so a day counts as delivered when any archive of that broker is
    dated that day. Per broker the set of delivery days is bounded by the
    calendar; the missing ones are the span's weekdays minus that set.
    """
    p = F.col(archive_col)
    deliveries = rows.select(
        F.regexp_extract(p, _DELIVERY_BROKER, 1).alias("broker"),
        delivery_day(archive_col).alias("day"),
    ).filter((F.col("broker") != "") & F.col("day").isNotNull())
    spans = deliveries.groupBy("broker").agg(
        F.min("day").alias("_first"), F.max("day").alias("_last"), F.collect_set("day").alias("_days"))
    inner = F.when(
        F.datediff("_last", "_first") > 1,
        F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1)),
    ).otherwise(F.array().cast("array<date>"))
    weekdays = F.filter(inner, lambda d: F.weekday(d) < 5)
    return spans.select("broker", F.explode(F.array_except(weekdays, F.col("_days"))).alias("missing_day"))
