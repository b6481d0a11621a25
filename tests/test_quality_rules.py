"""Check rules on small made-up feeds: thresholds, rounding, gaps, ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from landfall.operators import cleaning, quality
from landfall.operators.ordering import with_global_position

FEED = ("broker string, stock_id bigint, trading_datetime timestamp, measure_one double, measure_two bigint")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def test_zscore_needs_enough_rows(spark):
    # One spike among n-1 equal values has z = sqrt(n-1): 4.90 with 25 rows, 5.10 with 27.
    small = [("A", 1, day(i), 1.0 if i else 50.0, 10) for i in range(25)]
    large = [("B", 2, day(i), 1.0 if i else 50.0, 10) for i in range(27)]
    with_null = [("C", 3, day(i), (1.0 if i else 50.0) if i != 5 else None, 10) for i in range(40)]
    out = quality.check_zscore(feed(spark, small + large + with_null)).collect()
    assert [(r["broker"], r["measure"]) for r in out] == [("B", "measure_one")]
    assert out[0]["error_message"].endswith("measure=measure_one, value=50.0, z_score=5.10")


def test_low_volume_needs_six_brokers(spark):
    five = [(b, i, day(i), 1.0, 1) for b in "ABCD" for i in range(20)] + [("E", 1, day(0), 1.0, 1)]
    assert quality.check_low_volume(feed(spark, five)).count() == 0
    six = [(b, i, day(i), 1.0, 1) for b in "ABCDE" for i in range(20)] + [("F", 1, day(0), 1.0, 1)]
    out = quality.check_low_volume(feed(spark, six)).collect()
    assert [(r["broker"], r["error_message"]) for r in out] == [("F", "Broker F count: 1 (below threshold)")]


def test_missing_weekdays(spark):
    # 2024-01-05 is a Friday; 2024-01-06/07 the weekend.
    rows = [
        ("A", 1, dt.datetime(2024, 1, 5), 1.0, 1), ("A", 1, dt.datetime(2024, 1, 8), 1.0, 1),  # Fri -> Mon
        ("B", 1, dt.datetime(2024, 1, 6), 1.0, 1), ("B", 1, dt.datetime(2024, 1, 14), 1.0, 1),  # Sat -> Sun
        ("C", 1, dt.datetime(2024, 1, 3), 1.0, 1),  # single row
        ("D", 1, dt.datetime(2023, 12, 29), 1.0, 1), ("D", 1, dt.datetime(2024, 1, 3), 1.0, 1),  # year end
    ]
    got = sorted((r["broker"], r["missing_date"].isoformat()) for r in quality.check_missing_weekdays(
        feed(spark, rows)).collect())
    assert got == [("B", f"2024-01-{d:02d}") for d in (8, 9, 10, 11, 12)] + [("D", "2024-01-01"), ("D", "2024-01-02")]


def test_key_checks_on_uncleaned_rows(spark):
    rows = [("A", 1, day(0), 1.0, 1), ("A", 1, day(0), 2.0, 1), (None, 2, day(0), 1.0, 1),
            (None, 2, day(0), 1.0, 1), ("B", None, None, 1.0, 1)]
    dup = quality.check_key_duplicates(feed(spark, rows)).collect()[0]
    assert (dup["n_records"], dup["n_groups"]) == (4, 1)
    nulls = quality.check_key_nulls(feed(spark, rows)).collect()[0]
    assert nulls["error_message"] == ("Primary key columns contain null values: broker: 2, stock_id: 1, "
                                      "trading_datetime: 1")
    assert quality.check_key_nulls(feed(spark, rows[:2])).count() == 0


def test_keep_first_follows_file_order_and_ignores_partitioning(spark):
    rows = spark.createDataFrame(
        [("z.zip", 1, 5, "2024-01-02", "B", 2.0, 1), ("a.zip", 2, 5, "2024-1-2", "B", 3.0, 1),
         ("a.zip", 3, 5, "2024-01-02", "B", 4.0, 1), ("a.zip", 1, 5, "2024-01-02", "A", 1.0, 1),
         ("a.zip", 4, 5, "2024-01-02", "A", None, 1), ("b.zip", 1, 5, "2024-01-02", "A", 9.0, 1)],
        "archive string, row_no bigint, id bigint, date string, source string, measure_one double, measure_two bigint")
    clean = {r["broker"]: r["measure_one"] for r in cleaning.clean_feed(rows).collect()}
    assert clean == {"B": 3.0, "A": None}
    again = cleaning.clean_feed(rows.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, cleaning.clean_feed(rows).collect()))


def test_global_position_is_consecutive(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(7)
    out = with_global_position(df, [F.col("k").desc()], "pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(1, 5001))
    assert all(r["pos"] == 5000 - r["k"] for r in out)


def test_findings_summary_has_six_types(spark):
    clean = feed(spark, [("A", 1, day(0), None, 1)])
    summary = quality.findings_summary(quality.findings_union(clean)).orderBy("position").collect()
    assert [(r["error_type"], r["n_findings"]) for r in summary][:2] == [("NULL_VALUE_ISSUE", 1), ("BROKER_ISSUE", 0)]
    assert len(summary) == 6


def test_keep_first_with_a_hot_key(spark):
    # A third of the rows share one key; they are spread over many partitions.
    n = 30_000
    rows = (spark.range(n)
            .select(F.concat(F.lit("d/2024/01/"), F.format_string("%02d", (F.col("id") % 28) + 1), F.lit("/a.zip")).alias("archive"),
                    (F.col("id") + 1).alias("row_no"),
                    F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("id"),
                    F.lit("2024-01-02").alias("date"), F.lit("B").alias("source"),
                    F.col("id").cast("double").alias("measure_one"), F.lit(1).cast("bigint").alias("measure_two"))
            .repartition(16))
    clean = cleaning.clean_feed(rows)
    hot = clean.filter("stock_id = 7").collect()
    assert len(hot) == 1
    # The first row in file order: the smallest archive, then the smallest row number there.
    first = rows.filter("id = 7").orderBy("archive", "row_no").first()
    assert hot[0]["measure_one"] == first["measure_one"]
    assert clean.count() == rows.select("id").distinct().count()
