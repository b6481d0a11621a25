"""Feed queries over unpacked rows agree with plain SQL statements of their rules."""

from __future__ import annotations

import pytest

from landfall.plans import feed_sql, feed_tables
from tests.compare import assert_same

CASES = [
    ("clean_loan_rows", feed_sql.FEED_CLEAN_SQL),
    ("rename_project", feed_sql.RENAME_PROJECT_SQL),
    ("dedup_keep_first", feed_sql.DEDUP_KEEP_FIRST_SQL),
    ("parse_dates", feed_sql.PARSE_DATES_SQL),
    ("check_null_measures", feed_sql.CHECK_NULL_MEASURES_SQL),
    ("check_exact_value", feed_sql.CHECK_EXACT_VALUE_SQL),
    ("check_missing_weekdays", feed_sql.CHECK_MISSING_WEEKDAYS_SQL),
    ("check_low_volume", feed_sql.CHECK_LOW_VOLUME_SQL),
    ("check_key_nulls", feed_sql.CHECK_KEY_NULLS_SQL),
    ("check_key_duplicates", feed_sql.CHECK_KEY_DUPLICATES_SQL),
    ("broker_daily_metrics", feed_sql.BROKER_DAILY_METRICS_SQL),
    ("sort_feed", feed_sql.SORT_FEED_SQL),
    ("chronological_consistency", feed_sql.CHRONOLOGICAL_CONSISTENCY_SQL),
    ("feed_row_audit", feed_sql.FEED_ROW_AUDIT_SQL),
    ("stale_values", feed_sql.STALE_VALUES_SQL),
    ("drop_blank_id", feed_sql.DROP_BLANK_ID_SQL),
    ("drop_sentinel", feed_sql.DROP_SENTINEL_SQL),
    ("drop_null_keys", feed_sql.DROP_NULL_KEYS_SQL),
    ("calendar_features", feed_sql.CALENDAR_FEATURES_SQL),
    ("late_deliveries", feed_sql.LATE_DELIVERIES_SQL),
    ("missing_deliveries", feed_sql.MISSING_DELIVERIES_SQL),
    ("finding_messages", feed_sql.FINDING_MESSAGES_SQL),
    ("feed_validate", feed_sql.FEED_VALIDATE_SQL),
    ("feed_findings_summary", feed_sql.FEED_FINDINGS_SUMMARY_SQL),
    ("broker_allow_list", feed_sql.BROKER_ALLOW_LIST_SQL),
    ("sort_findings", feed_sql.SORT_FINDINGS_SQL),
    ("findings_union", feed_sql.FINDINGS_UNION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, sql):
    base = f"{data_root}/{scale}"
    assert_same(getattr(feed_tables, name)(spark, base), base, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, sql):
    base = f"{data_root}/odd"
    df = getattr(feed_tables, name)(spark, base)
    assert_same(df, base, sql)


def test_transform_stage_writes_quarantine_and_sorted_clean(spark, sf001, tmp_path):
    from landfall.operators import cleaning

    root = str(tmp_path / "stage")
    clean = feed_tables.transform_stage(spark, feed_tables.loan_rows(spark, sf001), root)
    assert_same(clean, sf001, feed_sql.FEED_CLEAN_SQL)
    assert_same(spark.read.parquet(f"{root}/quarantine"), sf001, feed_sql.DATE_QUARANTINE_SQL)
    import glob

    import pyarrow.parquet as pq

    # Written order: part files in name order, rows in file order.
    parts = sorted(glob.glob(f"{root}/clean/part-*.parquet"))
    keys = [k for p in parts for k in zip(*pq.read_table(p, columns=["broker", "stock_id", "trading_datetime"])
                                          .to_pydict().values())]
    assert len(keys) == clean.count()
    assert keys == sorted(sorted(keys, key=lambda k: k[2], reverse=True), key=lambda k: (k[0], k[1]))
    assert cleaning.date_quarantine(feed_tables.loan_rows(spark, sf001)).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_zscore_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(feed_tables.check_zscore(spark, base), base, feed_sql.CHECK_ZSCORE_SQL)


def test_table_load_matches_sql(spark, sf001):
    from landfall.plans import served

    assert_same(served.table_load(spark, sf001), sf001, feed_sql.TABLE_LOAD_SQL)
