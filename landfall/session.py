"""Session helpers: time zone and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Rows that one task gets when a large table is dealt out by key; bounds a task's memory.
TASK_ROWS = 500_000


def use_utc(spark: SparkSession) -> None:
    """All feed timestamps are UTC midnights; pin the session zone so they stay so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stages and served tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set on the context);
    when none is named, a sub-folder of the session's warehouse directory, where
    the session keeps its tables anyway. Both are read from the session.
    """
    sc = spark.sparkContext
    folder = None
    try:
        folder = sc.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_landfall"
    return folder.rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder under the shared folder when none is set."""
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Tasks over which to deal ``n_rows`` rows, so that a task's share stays the same as tables grow."""
    return max(spark.sparkContext.defaultParallelism, n_rows // TASK_ROWS + 1)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
