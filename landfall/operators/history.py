"""Revision history: every value a key has had, and the deliveries that brought and replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.cleaning import FEED_KEY, MEASURES, dealt


def revisions(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Versions of each broker, stock and day in ``rows`` (renamed feed rows with meta_filename and row_no).

    Rows stand in file order. A version starts where a measure differs from the row before;
    nulls equal each other. One row per version: the key, version (from 1), the measures,
    brought_by, replaced_by (null for the last one) and n_rows.

    Rows are dealt out and sorted once (over ``tasks`` tasks, when given): a version's number,
    length and successor all follow from the rows that start one. A very frequent key is read
    through in order by one task, which spills what it can't hold.
    """
    key = Window.partitionBy(*FEED_KEY)
    in_order = key.orderBy("meta_filename", "row_no")
    value = F.struct(*MEASURES)
    place = F.row_number().over(in_order)
    starts = (
        dealt(rows.select(*FEED_KEY, *MEASURES, "meta_filename", "row_no"), FEED_KEY, tasks)
        .select("*", place.alias("place"), F.count(F.lit(1)).over(key).alias("rows_of_key"),
                ((place == 1) | ~value.eqNullSafe(F.lag(value).over(in_order))).alias("starts"))
        .where("starts")
    )
    by_place = key.orderBy("place")
    following = F.coalesce(F.lead("place").over(by_place), F.col("rows_of_key") + 1)
    return starts.select(
        *FEED_KEY, F.row_number().over(by_place).alias("version"), *MEASURES, F.col("meta_filename").alias("brought_by"),
        F.lead("meta_filename").over(by_place).alias("replaced_by"), (following - F.col("place")).alias("n_rows"))
