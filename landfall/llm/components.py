"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame, path: str) -> DataFrame:
    """node and label (the smallest node of its component) for links (a, b) of numbers.

    Every node of a link first moves its larger neighbours, then its smaller ones, to the
    smallest node it sees, until nothing moves. A node with very many neighbours costs one
    aggregated minimum and a join, never a list. Each round is written under ``path``, which
    cuts the lineage, and its joins merge, so no table of nodes is gathered in Spark's driver.
    No links give no rows.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges.write.parquet(f"{path}/0")
    edges, step, seen = spark.read.parquet(f"{path}/0"), 0, None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        step += 1
        small.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 31)))).first())
        if now == seen:
            break
        seen = now
    # Stars remain: every node but the centre has one edge to it.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
