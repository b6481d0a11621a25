"""Jobs that write and serve stages: CSV export, table loads, upserts and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import cleaning, quality, upsert
from landfall.plans import feed_tables, papers
from landfall.session import run_dir, tasks_for
from landfall.sinks.csv import read_stage_csv, write_stage_csv
from landfall.sinks.tables import table_load as load_table

UPSERT_ORDER = ["meta_filename", "row_no"]


def stage_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = papers.papers_authors(spark, base_dir)
    folder = run_dir(spark, "stage_csv")
    write_stage_csv(rows, folder)
    return read_stage_csv(spark, folder, rows.columns)


def table_load(spark: SparkSession, base_dir: str, name: str = "stock_loan__transformed",
               skip_empty: bool = True) -> DataFrame:
    clean = feed_tables.clean_loan_rows(spark, base_dir)
    return load_table(spark, clean, name, f"{run_dir(spark, 'table_load')}/{name}", skip_empty)


def feed_quality_gate(spark: SparkSession, base_dir: str, raise_on_findings: bool = False,
                      sample_size: int = 10) -> DataFrame:
    """Write the findings, then apply the gate to what was written."""
    folder = run_dir(spark, "feed_findings")
    quality.findings_union(feed_tables.staged_clean(spark, base_dir)).select(
        "check_rank", "error_type", "error_message").write.mode("overwrite").parquet(folder)
    return quality.quality_gate(spark.read.parquet(folder), raise_on_findings, sample_size)


def feed_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served feed table built from the deliveries, one batch a delivery day (yyyy/mm/dd in the archive path).

    Each day's rows are cleaned by the feed rules on their own and merged as a batch of their own.
    """
    rows = feed_tables.loan_rows(spark, base_dir).withColumn("delivery_day", upsert.delivery_day_key())
    tasks = tasks_for(spark, rows.count())
    clean = cleaning.clean_feed(rows, carry=["delivery_day"], keep_row_no=True, extra_key=["delivery_day"], tasks=tasks)
    folder = run_dir(spark, "feed_upsert")
    upsert.merge_batches(clean, folder, "delivery_day")
    return upsert.read_served(spark, folder, clean.schema, UPSERT_ORDER, tasks).select(
        "broker", "stock_id", "trading_datetime", "measure_one", "measure_two", F.col("meta_filename").alias("source_archive"))
