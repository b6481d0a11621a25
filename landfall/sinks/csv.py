"""Headed CSV stages that read back to the same rows, quotes and spaces included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quote with '"', double inner quotes, keep surrounding spaces, allow quoted newlines.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
}


def write_stage_csv(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_stage_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a stage back with every column as text; an empty field reads as null."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)
