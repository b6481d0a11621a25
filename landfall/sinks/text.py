"""Text sinks: company lines, newline-terminated, many articles to a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_company_lines(rows: DataFrame, folder: str) -> None:
    """Write each article's lines together, ordered by company id as text.

    A line is the article's id, a tab and the company line. The number of files follows the
    amount of text, not the number of articles.
    """
    (rows.repartition("article_id").sortWithinPartitions("article_id", "org_perm_id")
     .select(F.concat(F.coalesce(F.col("article_id").cast("string"), F.lit("")), F.lit("\t"), F.col("line")).alias("value"))
     .write.mode("overwrite").text(folder))


def read_company_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(article_id, line_no, line) read back from ``write_company_lines`` output."""
    halves = F.split("value", "\t", 2)
    raw = spark.read.text(folder).select(
        F.expr("try_cast(substring_index(value, '\t', 1) AS bigint)").alias("article_id"), halves[1].alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()).alias("_place"))
    return raw.select("article_id", F.row_number().over(Window.partitionBy("article_id").orderBy("_place")).cast("int").alias("line_no"), "line")
