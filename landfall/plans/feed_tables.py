"""Feed jobs over already-unpacked rows (the ``loan_rows`` table).

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. The clean feed is the transform stage; checks,
metrics and orderings are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import calendar_columns, feed_date_status, parse_feed_date, utc_text
from landfall.functions.numbers import float_text
from landfall.operators import cleaning, history, monitoring, quality, reports, series
from landfall.operators.ordering import with_global_position
from landfall.session import run_dir, tasks_for, use_utc
from landfall.sinks.staging import stage_bucketed
from landfall.sources.tables import read_table

CLEAN_COLUMNS = ["broker", "stock_id", "trading_datetime", "measure_one", "measure_two",
                 *cleaning.CALENDAR_COLUMNS, "meta_filename"]


def loan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "loan_rows")


def loan_tasks(spark: SparkSession, base_dir: str) -> int:
    """Tasks over which the feed's rows are dealt out by key; Parquet footers tell their number."""
    return tasks_for(spark, loan_rows(spark, base_dir).count())


def clean_loan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transform stage over ``loan_rows``: one row per (broker, stock_id, trading_datetime)."""
    rows = loan_rows(spark, base_dir)
    return cleaning.clean_feed(rows, tasks=loan_tasks(spark, base_dir)).select(*CLEAN_COLUMNS)


def transform_stage(spark: SparkSession, rows: DataFrame, output_root: str) -> DataFrame:
    """Transform stage as a job: writes ``quarantine`` (invalid date text, with the
    reason) and ``clean`` (served order) under ``output_root``; returns the clean table."""
    cleaning.date_quarantine(rows).write.mode("overwrite").parquet(f"{output_root}/quarantine")
    clean = cleaning.clean_feed(rows, tasks=tasks_for(spark, rows.count())).select(*CLEAN_COLUMNS)
    cleaning.sort_feed(clean).write.mode("overwrite").parquet(f"{output_root}/clean")
    return spark.read.parquet(f"{output_root}/clean")


def feed_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform_stage(spark, loan_rows(spark, base_dir), run_dir(spark, "feed_clean"))


def staged_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean feed, bucketed by series and written once to the shared folder.

    The findings branch seven checks off one clean table; staging it makes
    cleaning run once, and the bucketing lets the per-series checks (outliers,
    gaps) run without another exchange.
    """
    return stage_bucketed(clean_loan_rows(spark, base_dir), cleaning.SERIES_KEY, run_dir(spark, "clean_by_series"),
                          loan_rows(spark, base_dir).count())


def written_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All findings, written once: sorting samples its input first, which would run every check twice."""
    folder = run_dir(spark, "findings")
    quality.findings_union(staged_clean(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def renamed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.rename_project(loan_rows(spark, base_dir))


# ---------------------------------------------------------------- cleaning steps


def drop_blank_id(spark, base_dir):
    return cleaning.drop_blank_id(loan_rows(spark, base_dir))


def drop_sentinel(spark, base_dir):
    return cleaning.drop_sentinel(loan_rows(spark, base_dir))


def rename_project(spark, base_dir):
    return renamed_rows(spark, base_dir)


def drop_null_keys(spark, base_dir):
    return cleaning.drop_null_keys(renamed_rows(spark, base_dir))


def dedup_keep_first(spark, base_dir):
    return cleaning.dedup_keep_first(loan_rows(spark, base_dir), tasks=loan_tasks(spark, base_dir))


def parse_dates(spark, base_dir):
    rows = loan_rows(spark, base_dir)
    return rows.select("archive", "row_no", "date", parse_feed_date("date").alias("trading_datetime"),
                       feed_date_status("date").alias("date_status"))


def calendar_features(spark, base_dir):
    rows = loan_rows(spark, base_dir).withColumn("_ts", parse_feed_date("date")).filter(F.col("_ts").isNotNull())
    return rows.select("archive", "row_no", *[c.alias(n) for n, c in calendar_columns("_ts").items()])


def sort_feed(spark, base_dir):
    feed = clean_loan_rows(spark, base_dir).select("broker", "stock_id", "trading_datetime")
    order = [F.col("broker").asc(), F.col("stock_id").asc(), F.col("trading_datetime").desc()]
    return with_global_position(feed, order, "sort_rank")


def feed_row_audit(spark, base_dir):
    return cleaning.row_audit(loan_rows(spark, base_dir), tasks=loan_tasks(spark, base_dir))


# ---------------------------------------------------------------- checks


def check_null_measures(spark, base_dir):
    return quality.check_null_measures(clean_loan_rows(spark, base_dir))


def check_exact_value(spark, base_dir):
    return quality.check_exact_value(clean_loan_rows(spark, base_dir))


def check_low_volume(spark, base_dir):
    return quality.check_low_volume(clean_loan_rows(spark, base_dir))


def check_key_nulls(spark, base_dir):
    return quality.check_key_nulls(renamed_rows(spark, base_dir))


def check_key_duplicates(spark, base_dir):
    return quality.check_key_duplicates(renamed_rows(spark, base_dir), tasks=loan_tasks(spark, base_dir))


def check_zscore(spark, base_dir):
    return quality.check_zscore(staged_clean(spark, base_dir), 5.0)


def check_missing_weekdays(spark, base_dir):
    return quality.check_missing_weekdays(clean_loan_rows(spark, base_dir))


def findings_union(spark, base_dir):
    return quality.findings_union(staged_clean(spark, base_dir)).drop("check_order", "check_rank")


def feed_validate(spark, base_dir):
    """All findings, written as a table in check order and read back."""
    folder = run_dir(spark, "feed_validate")
    (written_findings(spark, base_dir).orderBy(*quality.findings_sort_columns())
     .select(F.col("check_rank").cast("int"), "error_type", "error_message").write.parquet(folder))
    return spark.read.parquet(folder)


def sort_findings(spark, base_dir):
    return quality.sort_findings(written_findings(spark, base_dir)).select(
        "error_type", "error_message", "position")


def feed_findings_summary(spark, base_dir):
    return quality.findings_summary(quality.findings_union(staged_clean(spark, base_dir)))


def finding_messages(spark, base_dir):
    feed = clean_loan_rows(spark, base_dir)
    return feed.select(
        "broker",
        "stock_id",
        "trading_datetime",
        utc_text("trading_datetime").alias("ts_text"),
        float_text("measure_one").alias("measure_one_text"),
        F.col("measure_two").cast("string").alias("measure_two_text"),
        quality.exact_value_message(1.0).alias("exact_one_message"),
    )


# ---------------------------------------------------------------- monitoring


def broker_daily_metrics(spark, base_dir):
    return monitoring.broker_daily_metrics(clean_loan_rows(spark, base_dir))


def stale_values(spark, base_dir):
    return monitoring.stale_values(clean_loan_rows(spark, base_dir))


def chronological_consistency(spark, base_dir):
    return monitoring.chronological_consistency(cleaning.drop_null_keys(renamed_rows(spark, base_dir)))


def late_deliveries(spark, base_dir):
    return monitoring.late_deliveries(loan_rows(spark, base_dir))


def missing_deliveries(spark, base_dir):
    return monitoring.missing_deliveries(loan_rows(spark, base_dir))


def broker_allow_list(spark, base_dir, allowed=()):
    """Brokers outside ``allowed``; without a list that is every broker."""
    return monitoring.broker_allow_list(clean_loan_rows(spark, base_dir), list(allowed))


# ---------------------------------------------------------------- approximate


def approx_distinct_stocks(spark, base_dir):
    feed = clean_loan_rows(spark, base_dir)
    return feed.groupBy("broker", F.trunc(F.to_date("trading_datetime"), "month").alias("month")).agg(
        F.approx_count_distinct("stock_id", 0.01).alias("n_stocks"))


def approx_measure_quantiles(spark, base_dir):
    feed = clean_loan_rows(spark, base_dir).filter(F.col("measure_one").isNotNull())
    q = F.percentile_approx("measure_one", [0.5, 0.95, 0.99], 10000)
    return feed.groupBy("broker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "broker", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each broker, stock and day, with the deliveries that brought and replaced it."""
    rows = cleaning.rename_project(cleaning.drop_sentinel(loan_rows(spark, base_dir)))
    return history.revisions(cleaning.drop_null_keys(rows), loan_tasks(spark, base_dir))


def broker_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete, late and plausible each broker's data was, by month."""
    return reports.broker_quality(staged_clean(spark, base_dir), loan_rows(spark, base_dir))


def loan_series_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series without gaps: missing days and measures take the last known value."""
    return series.complete_series(clean_loan_rows(spark, base_dir))


def loan_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values that break with the 21 values before them."""
    return series.anomalies(clean_loan_rows(spark, base_dir))
