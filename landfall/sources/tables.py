"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; the schema comes from the Parquet footer."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
