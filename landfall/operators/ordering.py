"""Global positions without pulling a table through one task.

``row_number()`` over an unpartitioned window moves every row to a single task. Here
the table is range-sorted once; each sorted partition is counted, the counts are
turned into offsets on a table with one row per partition, and every row adds its
position inside its partition to that offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoints

# monotonically_increasing_id() keeps the record number in the lower 33 bits.
_LOCAL_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (keys must be unique)."""
    # The sorted rows are checkpointed to the shared folder so that counting the
    # partitions and numbering the rows see the same partitions, computed once.
    ensure_checkpoints(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )
    # One row per partition: small and bounded by the partition count.
    offsets = (
        sorted_df.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )
