"""A served table of clean feed rows that takes deliveries batch by batch, the earliest row winning.

The table is stored as the rows of its batches, and equal keys are merged when it is read. The
first row in file order wins whatever the order of the batches, so a batch costs only what it
brings, and one that is merged again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.cleaning import FEED_KEY, SERIES_KEY, dealt, keep_first


def merge_batches(rows: DataFrame, served_folder: str, batch: str) -> None:
    """Merge clean rows into the table in ``served_folder``; column ``batch`` names each row's batch.

    A batch merged before is replaced by its new rows; other batches stay as they are.
    """
    (rows.hint("rebalance", batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch).parquet(served_folder))


def read_served(spark: SparkSession, served_folder: str, schema: StructType, order: list[str], tasks: int | None = None) -> DataFrame:
    """The served table: per feed key the first row in ``order``; ``schema`` is that of the merged rows.

    With ``tasks`` the rows are dealt out by series over so many tasks.
    """
    return keep_first(dealt(spark.read.schema(schema).parquet(served_folder), SERIES_KEY, tasks), FEED_KEY, order)


def delivery_day_key(archive_col: str = "archive"):
    """The yyyy/mm/dd folders of a delivery path, as text."""
    return F.regexp_extract(F.col(archive_col), r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
