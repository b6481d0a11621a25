"""Staged tables: intermediate results written once and read back by several branches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

#: Rows for which a stage gets a further bucket; a bucket is written and read by one task.
BUCKET_ROWS = 1_000_000


def stage_bucketed(df: DataFrame, keys: list[str], folder: str, n_rows: int) -> DataFrame:
    """Write ``df``, of at most about ``n_rows`` rows, bucketed by ``keys`` to ``folder`` and read it back.

    What is read back keeps its hash partitioning on ``keys``, so grouping or windows on
    those keys run without another exchange. Being written it also cuts the lineage: a lost
    executor re-reads files instead of recomputing. The catalog holds the stage's table only
    while it is being made.
    """
    spark = df.sparkSession
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, n_rows // BUCKET_ROWS + 1))
    name = f"landfall_stage_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys)
     .option("path", folder).saveAsTable(name))
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, as the folder was given
    return staged
