"""Cleaning of unpacked feed rows: the transform stage of the feed job.

Input rows carry the delivery they came from (``archive``) and their 1-based
position in it (``row_no``); together these give file order, which decides which
copy of a repeated key survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import calendar_columns, parse_feed_date

FEED_KEY = ["broker", "stock_id", "trading_datetime"]
SERIES_KEY = ["broker", "stock_id"]
MEASURES = ["measure_one", "measure_two"]
CALENDAR_COLUMNS = ["stats__year", "stats__month", "stats__day", "stats__dow", "stats__is_weekend"]


def drop_blank_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Drop rows whose stock id is null (or, for text ids, empty)."""
    c = F.col(id_col)
    if dict(df.dtypes)[id_col] == "string":
        return df.filter(c.isNotNull() & (c != ""))
    return df.filter(c.isNotNull())


def sentinel_condition(value: float = 1.0, broker: str = "A",
                       measure_col: str = "measure_one", broker_col: str = "source") -> Column:
    """True exactly on sentinel rows; null or NaN in either column is never a sentinel."""
    return F.col(measure_col).eqNullSafe(F.lit(value)) & F.col(broker_col).eqNullSafe(F.lit(broker))


def drop_sentinel(df: DataFrame, value: float = 1.0, broker: str = "A",
                  measure_col: str = "measure_one", broker_col: str = "source") -> DataFrame:
    """Drop rows where ``broker_col`` is exactly ``broker`` and the measure is exactly ``value``.

    Null-safe comparisons keep rows with a missing value, where a plain ``~(a & b)``
    would evaluate to null and drop them.
    """
    return df.filter(~sentinel_condition(value, broker, measure_col, broker_col))


def rename_project(df: DataFrame) -> DataFrame:
    """Served names, types and order: source->broker, id->stock_id, date->trading_datetime.

    Invalid date text becomes a null ``trading_datetime``, NaN measure_one becomes
    null, and lineage (``meta_filename``, ``row_no``) goes last.
    """
    return df.select(
        F.col("source").alias("broker"),
        F.col("id").alias("stock_id"),
        parse_feed_date("date").alias("trading_datetime"),
        F.nanvl(F.col("measure_one"), F.lit(None).cast("double")).alias("measure_one"),
        F.col("measure_two"),
        F.col("archive").alias("meta_filename"),
        F.col("row_no"),
    )


def drop_null_keys(df: DataFrame, keys: list[str] = FEED_KEY) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.dropna(how="any", subset=keys)


def dealt(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """``df`` dealt out by ``keys`` over ``tasks``; left as it is without a number of tasks.

    Grouping on keys that hardly repeat gains nothing from a first pass over each part of the
    input, whose memory grows with that part. Dealt out first, rows are grouped once, in shares
    whose size the caller chooses, and whatever groups by the same keys needs no further exchange.
    """
    return df if tasks is None else df.repartition(tasks, *keys)


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that comes first in ``order`` (ascending).

    Written as ``min(struct(order..., rest...))`` per key rather than a window so the
    work is a partial (map-side) aggregation followed by a shuffle of at most one row
    per key and partition. A hot key therefore never lands whole on one task, unless
    ``df`` was dealt out by its keys before.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first"))
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*df.columns)


def dedup_keep_first(df: DataFrame, keys: list[str] = ("source", "id", "date"),
                     order: list[str] = ("archive", "row_no"), tasks: int | None = None) -> DataFrame:
    """Keep the first row in file order for each key compared exactly as stored.

    Rows with a null key part are dropped; later exact copies and corrections go.
    """
    keys, order = list(keys), list(order)
    return keep_first(dealt(df.dropna(how="any", subset=keys), keys, tasks), keys, order)


def add_calendar(df: DataFrame, ts_col: str = "trading_datetime") -> DataFrame:
    """Add stats__year/month/day, stats__dow (Monday 0) and stats__is_weekend (0/1)."""
    return df.withColumns(calendar_columns(ts_col))


def clean_feed(rows: DataFrame, sentinel_value: float = 1.0, sentinel_broker: str = "A",
               carry: list[str] = (), keep_row_no: bool = False, extra_key: list[str] = (),
               tasks: int | None = None) -> DataFrame:
    """Transform stage over unpacked rows (``archive, row_no, id, date, source, measures``).

    Drops null ids and sentinels, renames, parses dates, drops null keys and keeps
    the first row in file order of each (broker, stock_id, trading_datetime). The
    ``date`` column may already be a timestamp (rows from the archive reader) or
    text (rows from a table). ``carry`` names extra lineage columns kept as they are;
    ``extra_key`` adds columns to the deduplication key (to clean batches side by
    side). With ``tasks`` the rows are dealt out by series over so many tasks, and the
    clean rows stay so. Cleaning the output again changes nothing.
    """
    carry = list(carry)
    key = [*FEED_KEY, *[k for k in extra_key if k not in FEED_KEY]]
    date_col = F.col("date")
    ts = date_col if dict(rows.dtypes)["date"] == "timestamp" else parse_feed_date(date_col)
    staged = (
        rows.filter(F.col("id").isNotNull())
        .filter(~sentinel_condition(sentinel_value, sentinel_broker))
        .select(
            F.col("source").alias("broker"),
            F.col("id").alias("stock_id"),
            ts.alias("trading_datetime"),
            F.nanvl(F.col("measure_one"), F.lit(None).cast("double")).alias("measure_one"),
            F.col("measure_two"),
            F.col("archive").alias("meta_filename"),
            F.col("row_no"),
            *[F.col(c) for c in carry],
        )
        .dropna(how="any", subset=FEED_KEY)
    )
    first = keep_first(dealt(staged, SERIES_KEY, tasks), key, ["meta_filename", "row_no"])
    return (
        first.withColumns(calendar_columns("trading_datetime"))
        .select(*FEED_KEY, *MEASURES, *CALENDAR_COLUMNS, *carry, "meta_filename",
                *(["row_no"] if keep_row_no else []))
    )


def date_quarantine(rows: DataFrame) -> DataFrame:
    """Rows whose date text is present but not a valid day, with the reason."""
    return rows.filter(F.col("date").isNotNull() & parse_feed_date("date").isNull()).select(
        *rows.columns, F.lit("malformed_date").alias("reason"))


def sort_feed(df: DataFrame) -> DataFrame:
    """Served order: broker, stock_id ascending, trading_datetime newest first."""
    return df.orderBy(F.col("broker").asc(), F.col("stock_id").asc(), F.col("trading_datetime").desc())


AUDIT_STEPS = ["null_id", "sentinel", "null_key", "duplicate_key", "kept"]


def row_audit(rows: DataFrame, sentinel_value: float = 1.0, sentinel_broker: str = "A",
              tasks: int | None = None) -> DataFrame:
    """How many input rows each cleaning step removed, and how many were kept.

    Each row is labelled with the first step that removes it. Duplicate counts come
    from a per-key count (survivors minus distinct keys), so no join is needed. With
    ``tasks`` the keys are dealt out over so many tasks to be counted.
    """
    date_col = F.col("date")
    ts = date_col if dict(rows.dtypes)["date"] == "timestamp" else parse_feed_date(date_col)
    labelled = rows.select(
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(sentinel_condition(sentinel_value, sentinel_broker), F.lit("sentinel"))
        .when(F.col("source").isNull() | ts.isNull(), F.lit("null_key"))
        .alias("step"),
        F.col("source").alias("broker"),
        F.col("id").alias("stock_id"),
        ts.alias("trading_datetime"),
    )
    early = labelled.filter(F.col("step").isNotNull()).groupBy("step").agg(F.count(F.lit(1)).alias("n_rows"))
    per_key = (
        dealt(labelled.filter(F.col("step").isNull()).select(*FEED_KEY), FEED_KEY, tasks)
        .groupBy(*FEED_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum("n").alias("survivors"), F.count(F.lit(1)).alias("keys"))
    )
    late = per_key.select(
        F.inline(
            F.array(
                F.struct(F.lit("duplicate_key").alias("step"),
                         (F.coalesce(F.col("survivors"), F.lit(0)) - F.col("keys")).alias("n_rows")),
                F.struct(F.lit("kept").alias("step"), F.col("keys").alias("n_rows")),
            )
        )
    )
    steps = rows.sparkSession.createDataFrame(
        [(s, i + 1) for i, s in enumerate(AUDIT_STEPS)], "step string, step_rank int"
    )
    counts = early.unionByName(late)
    return (
        steps.join(F.broadcast(counts), "step", "left")
        .select("step", "step_rank", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
        .orderBy("step_rank")
    )
