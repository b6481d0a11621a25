"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule: its weight at some points of training time (0 to 1), linear
in between. The area under it is the source's share of all words, up to a limit of repeats.
A source's documents stand in a random but fixed order, again and again, until its share is
taken. The schedule's running integral says how many of its words are due by any time, and
the inverse gives each document its time of training. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import run_dir

#: How a source's weight moves from the start to the end of training, as factors of its mean.
#: Sources take these in turn, like the weights.
SLOPES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Rows of a source that are summed up in one group, on average, beyond the least number of groups.
GROUP_ROWS = 200_000
LEAST_GROUPS = 1024
SOURCE = ["no_source", "source_name"]
WORD = r"[^\x20\x09-\x0D]+"


def rotating_schedule(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), slopes: tuple[tuple[float, float], ...] = SLOPES) -> DataFrame:
    """Schedules for ``sources`` (no_source, source_name): sources by code point, null last, take weights and slopes in turn.

    Adds ``knots``: an array of (time, weight).
    """
    place = F.row_number().over(Window.orderBy(*SOURCE)) - 1
    turn = [F.array(*(F.struct(F.lit(float(time)).alias("time"), F.lit(float(weights[i % len(weights)] * slopes[i % len(slopes)][time])).alias("weight"))
                      for time in (0, 1))) for i in range(lcm(len(weights), len(slopes)))]
    return sources.withColumn("knots", F.element_at(F.array(*turn), (place % len(turn) + 1).cast("int")))


def _segments(knots: Column) -> Column:
    """Stretches between a schedule's knots: from, to, the weight at both ends and the area before."""
    pairs = F.zip_with(F.slice(knots, F.lit(1), F.size(knots) - 1), F.slice(knots, F.lit(2), F.size(knots) - 1), lambda a, b: F.struct(
        a["time"].alias("start"), (b["time"] - a["time"]).alias("span"), a["weight"].alias("first"), b["weight"].alias("last")))
    none = F.array().cast("array<struct<start:double,span:double,first:double,last:double,before:double>>")

    def add(state: Column, s: Column) -> Column:
        return F.struct((state["area"] + s["span"] * (s["first"] + s["last"]) / 2).alias("area"),
                        F.concat(state["parts"], F.array(s.withField("before", state["area"]))).alias("parts"))

    return F.aggregate(pairs, F.struct(F.lit(0.0).alias("area"), none.alias("parts")), add)


def time_of(share: Column, schedule: Column) -> Column:
    """The time by which ``share`` (0 to 1) of a schedule's area has passed."""
    due = share * schedule["area"]
    part = F.element_at(F.filter(schedule["parts"], lambda s: s["before"] <= due), -1)
    rest = due - part["before"]
    # The weight changes evenly, so the time solves a quadratic equation; this form holds for a flat stretch, too.
    slope = (part["last"] - part["first"]) / part["span"]
    root = F.sqrt(F.greatest(part["first"] * part["first"] + 2 * slope * rest, F.lit(0.0)))
    return part["start"] + F.coalesce(F.try_divide(2 * rest, part["first"] + root), F.lit(0.0))


def source_targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Adds ``target`` to ``sources`` (source_size, weight): words by weight, at most ``repeats`` times the source's size.

    All sources together get as many words as they have. What a full source can't take goes to
    the others by weight. Reads one row a source.
    """
    # The sources that fill up first are those with the fewest words for their weight.
    order = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), *SOURCE)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    most = repeats * F.col("source_size")
    # What a unit of weight gets if all sources before this one are full: too little unless that is so.
    level = F.try_divide(F.sum("source_size").over(every) - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)), F.sum("weight").over(after))
    share = F.max("_level").over(every) * F.col("weight")
    return sources.withColumn("_level", level).withColumn("target", F.coalesce(F.least(most.cast("double"), share), F.lit(0.0))).drop("_level")


def mix_documents(docs: DataFrame, schedule=rotating_schedule, repeats: int = 3) -> DataFrame:
    """Deal the documents of ``docs`` (doc_id, source, text) to training time by the sources' schedules.

    One row per row, in order of first use: doc_id, size (words), source_size, target (the
    source's words in the mix), taken (words that the mix takes of this document, repeats
    counted) and ``uses``, an array of (time, words). A source is taken whole as often as its
    target allows; the last document of the last round is cut where the target is met. No
    document is used more than ``repeats`` times. Rows that are not used have null times and
    come last. The order within a source depends on ids and texts alone, so reruns agree.
    Null ids, null sources (a source of their own, last), null texts and repeated rows are
    taken like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    stored = f"{run_dir(spark, 'mix')}/sizes"
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", F.col("source").isNull().alias("no_source"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source_name"),
                F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("turn")).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    # Groups of neighbours in the order within a source: sums over them, then inside them.
    groups = sizes.count() // GROUP_ROWS + LEAST_GROUPS
    sizes = sizes.withColumn("group", F.floor((F.col("turn") / F.lit(2.0 ** 64) + 0.5) * groups))
    sums = sizes.groupBy(*SOURCE, "group").agg(F.sum("size").alias("words"))
    sources = sums.groupBy(*SOURCE).agg(F.sum("words").alias("source_size"))
    plan = source_targets(schedule(sources).withColumn("schedule", _segments(F.col("knots"))).withColumn("weight", F.col("schedule.area")), repeats)
    earlier = Window.partitionBy(*SOURCE).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(plan, SOURCE).drop("words")
    inside = Window.partitionBy(*SOURCE, "group").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.join(starts, [*SOURCE, "group"]).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    target, size, whole = F.round("target").cast("long"), F.col("size"), F.col("source_size")

    def use(turn: Column) -> Column:
        start = F.col("before") + turn * whole
        words = F.greatest(F.least(size, target - start), F.lit(0))
        return F.struct(time_of(F.try_divide(start, target), F.col("schedule")).alias("time"), words.cast("long").alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), use), lambda x: x["words"] > 0)
    return placed.withColumn("uses", F.when(target > 0, uses).otherwise(F.array().cast(f"array<struct<time:double,words:bigint>>"))).select(
        "doc_id", "size", "source_size", "target", F.aggregate("uses", F.lit(0).cast("long"), lambda s, x: s + x["words"]).alias("taken"), "uses",
    ).orderBy(F.try_element_at("uses", F.lit(1))["time"].asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """Every use of a document of ``mix_documents``, in training order: time, doc_id and words."""
    return mixed.select("doc_id", F.explode("uses").alias("use")).select("use.time", "doc_id", "use.words").orderBy("time", "doc_id")
