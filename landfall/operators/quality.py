"""Data-quality checks over a clean feed, and their combined findings table.

Every check takes a feed frame and returns findings with ``error_type`` and
``error_message`` plus typed detail columns, so findings can be sorted and joined
without parsing their text. After cleaning, a (broker, stock_id) series holds at
most one row per calendar day, so per-series windows and groupings are bounded by
the series' span however large the feed grows; table-wide counts use partial
(map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import utc_text
from landfall.functions.numbers import float_text, two_decimals
from landfall.operators.cleaning import FEED_KEY, SERIES_KEY, dealt
from landfall.operators.ordering import with_global_position

# Finding types in declaration order; the position is the type rank.
FINDING_TYPES = [
    "BROKER_ISSUE",
    "PRIMARY_KEY_ISSUE",
    "NULL_VALUE_ISSUE",
    "Z_SCORE_ISSUE",
    "MEASURE_ONE_ISSUE",
    "MISSING_DATA_ISSUE",
]

DETAIL_COLUMNS = {
    "broker": "string",
    "stock_id": "bigint",
    "trading_datetime": "timestamp",
    "measure": "string",
    "value": "double",
    "z_score": "double",
    "missing_date": "date",
    "n_rows": "bigint",
}


def _text(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


# ---------------------------------------------------------------- row checks


def check_null_measures(feed: DataFrame, measures: tuple[str, ...] = ("measure_one", "measure_two")) -> DataFrame:
    """One NULL_VALUE_ISSUE per row with a missing measure, naming which ones."""
    labels = F.concat_ws(", ", *[F.when(F.col(m).isNull(), F.lit(m)) for m in measures])
    any_null = F.lit(False)
    for m in measures:
        any_null = any_null | F.col(m).isNull()
    return feed.filter(any_null).select(
        "broker",
        "stock_id",
        "trading_datetime",
        labels.alias("null_measures"),
        F.lit("NULL_VALUE_ISSUE").alias("error_type"),
        F.concat(
            F.lit("Null measure(s) "), labels,
            F.lit(" found: stock_id="), _text("stock_id"),
            F.lit(", broker="), F.col("broker"),
            F.lit(", trading_datetime="), utc_text("trading_datetime"),
        ).alias("error_message"),
    )


def exact_value_message(value: float = 1.0) -> Column:
    return F.concat(
        F.lit(f"measure_one exactly {value!r}: broker="), F.col("broker"),
        F.lit(", stock_id="), _text("stock_id"),
        F.lit(", trading_datetime="), utc_text("trading_datetime"),
    )


def check_exact_value(feed: DataFrame, value: float = 1.0) -> DataFrame:
    """One MEASURE_ONE_ISSUE per row whose measure_one equals ``value``, any broker."""
    return feed.filter(F.col("measure_one") == F.lit(value)).select(
        "broker",
        "stock_id",
        "trading_datetime",
        F.lit("MEASURE_ONE_ISSUE").alias("error_type"),
        exact_value_message(value).alias("error_message"),
    )


# ------------------------------------------------------------- broker volume


def check_low_volume(feed: DataFrame, sigmas: float = 2.0, floor: float = 1.0) -> DataFrame:
    """BROKER_ISSUE for brokers whose row count is below max(mean - 2 sd, 1)."""
    return low_volume_brokers(feed.groupBy("broker").agg(F.count(F.lit(1)).alias("n_rows")), sigmas, floor)


def low_volume_brokers(counts: DataFrame, sigmas: float = 2.0, floor: float = 1.0) -> DataFrame:
    """The volume check over rows already counted by broker (broker, n_rows).

    Mean and population sd are over the per-broker counts. They come from one scalar
    subquery over that per-broker table. The comparison itself is in whole numbers, from the
    count, the sum and the sum of squares, so a broker on the threshold is not flagged.
    """
    rows = F.col("n_rows").cast("decimal(19,0)")
    brokers = counts.agg(F.struct(
        F.count(F.lit(1)).cast("decimal(19,0)").alias("k"), F.sum(rows).cast("decimal(19,0)").alias("total"), F.sum(rows * rows).alias("squares"),
        F.greatest(F.avg("n_rows") - F.lit(sigmas) * F.stddev_pop("n_rows"), F.lit(floor)).alias("threshold"))).scalar()
    # n < mean - sigmas * sd, times the number of brokers
    below = (F.col("_all.total") - F.col("_all.k") * rows).cast("decimal(19,0)")
    spread = F.col("_all.k") * F.col("_all.squares") - F.col("_all.total") * F.col("_all.total")
    far = (below > 0) & (below * below > F.lit(Decimal(str(sigmas)) ** 2) * spread)
    return (
        counts.withColumn("_all", brokers)
        .withColumn("threshold", F.col("_all.threshold"))
        .filter(far | (F.col("n_rows") < F.lit(floor)))
        .select(
            "broker",
            "n_rows",
            "threshold",
            F.lit("BROKER_ISSUE").alias("error_type"),
            F.concat(F.lit("Broker "), F.col("broker"), F.lit(" count: "), _text("n_rows"),
                     F.lit(" (below threshold)")).alias("error_message"),
        )
    )


# ------------------------------------------------------------- key checks


def check_key_nulls(feed: DataFrame, keys: list[str] = FEED_KEY) -> DataFrame:
    """At most one PRIMARY_KEY_ISSUE listing each key column that holds nulls."""
    counts = feed.agg(*[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys])
    parts = [F.when(F.col(f"null_{k}") > 0, F.concat(F.lit(f"{k}: "), _text(f"null_{k}"))) for k in keys]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | (F.col(f"null_{k}") > 0)
    return counts.filter(any_null).select(
        *[F.col(f"null_{k}").cast("bigint").alias(f"null_{k}") for k in keys],
        F.lit("PRIMARY_KEY_ISSUE").alias("error_type"),
        F.concat(F.lit("Primary key columns contain null values: "), F.concat_ws(", ", *parts)).alias("error_message"),
    )


def check_key_duplicates(feed: DataFrame, keys: list[str] = FEED_KEY, tasks: int | None = None) -> DataFrame:
    """At most one PRIMARY_KEY_ISSUE: rows sharing a key, and how many such keys.

    Nulls compare equal for this check (grouping does so); keys with a null part
    count as records but not as groups. With ``tasks`` the keys are dealt out over so
    many tasks to be counted.
    """
    no_null = F.lit(True)
    for k in keys:
        no_null = no_null & F.col(k).isNotNull()
    dup = (
        dealt(feed.select(*keys), keys, tasks)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.sum("n").alias("n_records"), F.count_if(no_null).alias("n_groups"))
    )
    return dup.filter(F.col("n_records") > 0).select(
        F.col("n_records").cast("bigint").alias("n_records"),
        F.col("n_groups").cast("bigint").alias("n_groups"),
        F.lit("PRIMARY_KEY_ISSUE").alias("error_type"),
        F.concat(F.lit("Primary key constraint violated. Found "), _text("n_records"),
                 F.lit(" duplicate  records across "), _text("n_groups"), F.lit(" groups.")).alias("error_message"),
    )


# ------------------------------------------------------------- outliers


def check_zscore(feed: DataFrame, threshold: float = 5.0,
                 measures: tuple[str, ...] = ("measure_one", "measure_two")) -> DataFrame:
    """Z_SCORE_ISSUE per row and measure with |value - mean| / sd_pop above ``threshold``.

    A series with a null or infinite value in a measure, or with zero spread, gives
    nothing for that measure. No value of n is further than sqrt(n - 1) from the mean, so series
    too short to exceed the threshold are left out, whatever rounding would say. Statistics are whole-series window aggregates: after cleaning a series
    has at most one row per calendar day, so a window partition is bounded by the
    series' span, and on a feed already partitioned by series no exchange is added.
    """
    series = Window.partitionBy(*SERIES_KEY)
    n = F.count(F.lit(1)).over(series)
    stats = feed.select(
        *SERIES_KEY, "trading_datetime", *measures,
        # Zero spread is tested exactly (max > min): a standard deviation computed
        # in floating point can come out a hair above zero for a constant series.
        *[F.when((n > F.lit(threshold ** 2 + 1)) & (F.count(m).over(series) == n) & (F.max(m).over(series) > F.min(m).over(series)),
                 F.struct(F.avg(m).over(series).alias("mean"), F.stddev_pop(m).over(series).alias("sd")))
          .alias(f"_s_{m}") for m in measures],
    )
    per_measure = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(m).cast("double").alias("value"),
                    (F.col(m).cast("string") if dict(feed.dtypes)[m] in ("bigint", "int")
                     else F.lit(None).cast("string")).alias("int_text"),
                    F.try_divide(F.abs(F.col(m).cast("double") - F.col(f"_s_{m}.mean")), F.col(f"_s_{m}.sd")).alias("z_score"),
                )
                for m in measures
            ]
        )
    ).alias("_m")
    flagged = (
        stats.select(*SERIES_KEY, "trading_datetime", per_measure)
        .select(*SERIES_KEY, "trading_datetime", "_m.*")
        .filter((F.col("z_score") > F.lit(threshold)) & ~F.isnan("z_score"))
    )
    value_text = F.coalesce(F.col("int_text"), float_text("value"))
    return flagged.select(
        *SERIES_KEY,
        "trading_datetime",
        "measure",
        "value",
        "z_score",
        F.lit("Z_SCORE_ISSUE").alias("error_type"),
        F.concat(
            F.lit("Potential outlier: broker="), F.col("broker"),
            F.lit(", stock_id="), _text("stock_id"),
            F.lit(", trading_datetime="), utc_text("trading_datetime"),
            F.lit(", measure="), F.col("measure"),
            F.lit(", value="), value_text,
            F.lit(", z_score="), two_decimals("z_score"),
        ).alias("error_message"),
    )


# ------------------------------------------------------------- calendar gaps


def check_missing_weekdays(feed: DataFrame) -> DataFrame:
    """MISSING_DATA_ISSUE per Monday-Friday day with no row inside a series' own span.

    One grouped pass per series gathers its first day, last day and the set of
    days it has (one entry per calendar day, so bounded by the span); the missing
    weekdays are the span's weekdays minus that set. No holiday calendar.
    """
    spans = feed.groupBy(*SERIES_KEY).agg(
        F.min(F.to_date("trading_datetime")).alias("_first"),
        F.max(F.to_date("trading_datetime")).alias("_last"),
        F.collect_set(F.to_date("trading_datetime")).alias("_days"),
    )
    inner = F.when(
        F.datediff("_last", "_first") > 1,
        F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1)),
    ).otherwise(F.array().cast("array<date>"))
    weekdays = F.filter(inner, lambda d: F.weekday(d) < 5)
    missing = spans.select(*SERIES_KEY, F.explode(F.array_except(weekdays, F.col("_days"))).alias("missing_date"))
    return missing.select(
        *SERIES_KEY,
        "missing_date",
        F.lit("MISSING_DATA_ISSUE").alias("error_type"),
        F.concat(F.lit("Missing data for broker="), F.col("broker"), F.lit(", stock_id="), _text("stock_id"),
                 F.lit(" on date: "), F.date_format("missing_date", "yyyy-MM-dd")).alias("error_message"),
    )


# ------------------------------------------------------------- combined findings

CHECK_ORDER = {
    "broker": 1,
    "key_nulls": 2,
    "key_duplicates": 3,
    "null_measures": 4,
    "outliers": 5,
    "exact_value": 6,
    "missing_weekdays": 7,
}

# check_rank of the validate stage: key checks share one rank.
CHECK_RANK = {"broker": 1, "key_nulls": 2, "key_duplicates": 2, "null_measures": 3,
              "outliers": 4, "exact_value": 5, "missing_weekdays": 6}


def _detail_frame(df: DataFrame, check: str) -> DataFrame:
    cols = [F.col("error_type"), F.col("error_message")]
    for name, dtype in DETAIL_COLUMNS.items():
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    cols.append(F.lit(CHECK_ORDER[check]).alias("check_order"))
    cols.append(F.lit(CHECK_RANK[check]).alias("check_rank"))
    return df.select(*cols)


def default_checks(z_threshold: float = 5.0, exact_value: float = 1.0) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The six feed checks, keyed by name, in check order."""
    return {
        "broker": check_low_volume,
        "key_nulls": check_key_nulls,
        "key_duplicates": check_key_duplicates,
        "null_measures": check_null_measures,
        "outliers": lambda f: check_zscore(f, z_threshold),
        "exact_value": lambda f: check_exact_value(f, exact_value),
        "missing_weekdays": check_missing_weekdays,
    }


def findings_union(feed: DataFrame, checks: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """All findings in one table: type, message, typed details, check order and rank.

    Each check's output is put in the common schema (even when empty) and the
    results are concatenated without removing anything.
    """
    checks = checks or default_checks()
    frames = [_detail_frame(fn(feed), name) for name, fn in checks.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def findings_sort_columns() -> list[Column]:
    """Check order, then each check's own detail order; never the message text."""
    desc_ts = F.col("error_type").isin("NULL_VALUE_ISSUE", "MEASURE_ONE_ISSUE")
    micros = F.unix_micros("trading_datetime")
    return [
        F.col("check_order").asc(),
        F.col("broker").asc_nulls_first(),
        F.col("stock_id").asc_nulls_first(),
        F.col("measure").asc_nulls_first(),
        F.when(desc_ts, -micros).otherwise(micros).asc_nulls_first(),
        F.col("missing_date").asc_nulls_first(),
    ]


def sort_findings(findings: DataFrame) -> DataFrame:
    """Findings with ``position``, their 1-based rank in check and detail order."""
    return with_global_position(findings, findings_sort_columns(), "position")


def findings_summary(findings: DataFrame) -> DataFrame:
    """Findings per type, all six types present, largest first, ties by type rank."""
    spark = findings.sparkSession
    types = spark.createDataFrame([(t, i + 1) for i, t in enumerate(FINDING_TYPES)], "error_type string, type_rank int")
    counts = findings.groupBy("error_type").agg(F.count(F.lit(1)).alias("n_findings"))
    # Six rows at most: a single ordered window over them is bounded.
    rank = Window.orderBy(F.col("n_findings").desc(), F.col("type_rank").asc())
    return (
        types.join(F.broadcast(counts), "error_type", "left")
        .select("error_type", "type_rank", F.coalesce(F.col("n_findings"), F.lit(0)).cast("bigint").alias("n_findings"))
        .withColumn("position", F.row_number().over(rank).cast("int"))
    )


class FindingsGateError(RuntimeError):
    """Raised by the quality gate when findings exist and the gate is on."""


def quality_gate(findings: DataFrame, raise_on_findings: bool = False, sample_size: int = 10) -> DataFrame:
    """One row (n_findings, passed). With the gate on, raise when findings exist.

    Call it after the findings are written: the error carries per-type counts and
    up to ``sample_size`` messages, so it is raised only once they are safe.
    """
    spark = findings.sparkSession
    n = findings.count()
    if raise_on_findings and n > 0:
        counts = [(r["error_type"], r["n_findings"]) for r in findings_summary(findings).collect()]
        sample = [r["error_message"] for r in findings.select("error_message").limit(sample_size).collect()]
        raise FindingsGateError(f"{n} findings; per type {counts}; sample messages {sample}")
    return spark.createDataFrame([(n, n == 0)], "n_findings bigint, passed boolean")
