"""Plain SQL statements of what the feed queries over ``loan_rows`` return.

They are written for DuckDB over views named after the tables and serve as
independent statements of the rules, used by the tests to check the Spark plans.
"""

# Clean feed: null ids and broker-A sentinels dropped, dates parsed, null keys
# dropped, first row in file order kept per key, calendar features added.
_CLEAN = """
WITH src AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(date, '%Y-%m-%d') END AS ts
  FROM loan_rows),
stage AS (
  SELECT source AS broker, id AS stock_id, ts AS trading_datetime,
         CASE WHEN isnan(measure_one) THEN NULL ELSE measure_one END AS measure_one,
         measure_two, archive AS meta_filename, row_no
  FROM src
  WHERE id IS NOT NULL
    AND NOT (measure_one IS NOT DISTINCT FROM 1.0 AND source IS NOT DISTINCT FROM 'A')
    AND source IS NOT NULL AND ts IS NOT NULL),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY broker, stock_id, trading_datetime
                                 ORDER BY meta_filename, row_no) AS rn
    FROM stage) WHERE rn = 1),
clean AS (
  SELECT broker, stock_id, trading_datetime, measure_one, measure_two,
         CAST(year(trading_datetime) AS INTEGER) AS stats__year,
         CAST(month(trading_datetime) AS INTEGER) AS stats__month,
         CAST(day(trading_datetime) AS INTEGER) AS stats__day,
         CAST(isodow(trading_datetime) - 1 AS INTEGER) AS stats__dow,
         CASE WHEN isodow(trading_datetime) >= 6 THEN 1 ELSE 0 END AS stats__is_weekend,
         meta_filename
  FROM firsts)
"""

FEED_CLEAN_SQL = _CLEAN + "SELECT * FROM clean"

CHECK_NULL_MEASURES_SQL = _CLEAN + """
SELECT broker, stock_id, trading_datetime,
       concat_ws(', ', CASE WHEN measure_one IS NULL THEN 'measure_one' END,
                       CASE WHEN measure_two IS NULL THEN 'measure_two' END) AS null_measures,
       'NULL_VALUE_ISSUE' AS error_type,
       'Null measure(s) ' || concat_ws(', ', CASE WHEN measure_one IS NULL THEN 'measure_one' END,
                                            CASE WHEN measure_two IS NULL THEN 'measure_two' END)
         || ' found: stock_id=' || stock_id || ', broker=' || broker || ', trading_datetime='
         || strftime(trading_datetime, '%Y-%m-%d %H:%M:%S') || '+00:00' AS error_message
FROM clean WHERE measure_one IS NULL OR measure_two IS NULL
"""

CHECK_EXACT_VALUE_SQL = _CLEAN + """
SELECT broker, stock_id, trading_datetime, 'MEASURE_ONE_ISSUE' AS error_type,
       'measure_one exactly 1.0: broker=' || broker || ', stock_id=' || stock_id
         || ', trading_datetime=' || strftime(trading_datetime, '%Y-%m-%d %H:%M:%S') || '+00:00' AS error_message
FROM clean WHERE measure_one = 1.0
"""

CHECK_MISSING_WEEKDAYS_SQL = _CLEAN + """
, spans AS (
  SELECT broker, stock_id, min(CAST(trading_datetime AS DATE)) AS first_day,
         max(CAST(trading_datetime AS DATE)) AS last_day
  FROM clean GROUP BY broker, stock_id),
days AS (
  SELECT broker, stock_id, CAST(d AS DATE) AS missing_date
  FROM spans, LATERAL generate_series(CAST(first_day AS TIMESTAMP) + INTERVAL 1 DAY,
                                      CAST(last_day AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE last_day - first_day > 1 AND isodow(d) <= 5)
SELECT broker, stock_id, missing_date, 'MISSING_DATA_ISSUE' AS error_type,
       'Missing data for broker=' || broker || ', stock_id=' || stock_id || ' on date: '
         || strftime(missing_date, '%Y-%m-%d') AS error_message
FROM days
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.broker = days.broker AND c.stock_id = days.stock_id
                  AND CAST(c.trading_datetime AS DATE) = days.missing_date)
"""

CHECK_LOW_VOLUME_SQL = _CLEAN + """
, counts AS (SELECT broker, count(*) AS n_rows FROM clean GROUP BY broker),
t AS (SELECT greatest(avg(n_rows) - 2 * stddev_pop(n_rows), 1.0) AS threshold FROM counts)
SELECT broker, n_rows, threshold, 'BROKER_ISSUE' AS error_type,
       'Broker ' || broker || ' count: ' || n_rows || ' (below threshold)' AS error_message
FROM counts, t WHERE n_rows < threshold
"""

_RENAMED = """
WITH renamed AS (
  SELECT source AS broker, id AS stock_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(date, '%Y-%m-%d') END AS trading_datetime,
         CASE WHEN isnan(measure_one) THEN NULL ELSE measure_one END AS measure_one,
         measure_two, archive AS meta_filename, row_no
  FROM loan_rows)
"""

RENAME_PROJECT_SQL = _RENAMED + "SELECT * FROM renamed"

CHECK_KEY_NULLS_SQL = _RENAMED + """
, c AS (SELECT count(*) FILTER (WHERE broker IS NULL) AS null_broker,
               count(*) FILTER (WHERE stock_id IS NULL) AS null_stock_id,
               count(*) FILTER (WHERE trading_datetime IS NULL) AS null_trading_datetime FROM renamed)
SELECT null_broker, null_stock_id, null_trading_datetime, 'PRIMARY_KEY_ISSUE' AS error_type,
       'Primary key columns contain null values: ' || concat_ws(', ',
          CASE WHEN null_broker > 0 THEN 'broker: ' || null_broker END,
          CASE WHEN null_stock_id > 0 THEN 'stock_id: ' || null_stock_id END,
          CASE WHEN null_trading_datetime > 0 THEN 'trading_datetime: ' || null_trading_datetime END) AS error_message
FROM c WHERE null_broker + null_stock_id + null_trading_datetime > 0
"""

CHECK_KEY_DUPLICATES_SQL = _RENAMED + """
, g AS (SELECT broker, stock_id, trading_datetime, count(*) AS n FROM renamed
        GROUP BY broker, stock_id, trading_datetime HAVING count(*) > 1),
s AS (SELECT sum(n) AS n_records,
             count(*) FILTER (WHERE broker IS NOT NULL AND stock_id IS NOT NULL
                              AND trading_datetime IS NOT NULL) AS n_groups FROM g)
SELECT CAST(n_records AS BIGINT) AS n_records, n_groups, 'PRIMARY_KEY_ISSUE' AS error_type,
       'Primary key constraint violated. Found ' || CAST(n_records AS BIGINT) || ' duplicate  records across '
         || n_groups || ' groups.' AS error_message
FROM s WHERE n_records > 0
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT archive, row_no, id, date, source, measure_one, measure_two FROM (
  SELECT *, row_number() OVER (PARTITION BY source, id, date ORDER BY archive, row_no) AS rn
  FROM loan_rows WHERE source IS NOT NULL AND id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
"""

PARSE_DATES_SQL = """
SELECT archive, row_no, date,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(date, '%Y-%m-%d') END AS trading_datetime,
       CASE WHEN date IS NULL THEN 'missing'
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS date_status
FROM loan_rows
"""

BROKER_DAILY_METRICS_SQL = _CLEAN + """
SELECT broker, CAST(trading_datetime AS DATE) AS trading_day, count(*) AS n_stocks,
       sum(measure_one) AS sum_measure_one, avg(measure_one) AS avg_measure_one,
       CAST(sum(measure_two) AS BIGINT) AS sum_measure_two,
       count(*) FILTER (WHERE measure_one IS NULL) AS n_null_measure_one,
       count(*) FILTER (WHERE measure_two IS NULL) AS n_null_measure_two
FROM clean GROUP BY broker, CAST(trading_datetime AS DATE)
"""

SORT_FEED_SQL = _CLEAN + """
SELECT broker, stock_id, trading_datetime,
       row_number() OVER (ORDER BY broker, stock_id, trading_datetime DESC) AS sort_rank
FROM clean
"""

CHRONOLOGICAL_CONSISTENCY_SQL = _RENAMED + """
, k AS (SELECT * FROM renamed WHERE broker IS NOT NULL AND stock_id IS NOT NULL AND trading_datetime IS NOT NULL),
p AS (SELECT *, max(trading_datetime) OVER (PARTITION BY broker, stock_id ORDER BY meta_filename, row_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM k)
SELECT meta_filename, row_no, broker, stock_id, trading_datetime, prior_max
FROM p WHERE trading_datetime < prior_max
"""

FEED_ROW_AUDIT_SQL = _RENAMED + """
, lab AS (
  SELECT l.*, CASE WHEN l.id IS NULL THEN 'null_id'
                   WHEN l.measure_one IS NOT DISTINCT FROM 1.0 AND l.source IS NOT DISTINCT FROM 'A' THEN 'sentinel'
                   WHEN l.source IS NULL OR r.trading_datetime IS NULL THEN 'null_key' END AS step0,
         r.trading_datetime
  FROM loan_rows l JOIN renamed r ON l.archive = r.meta_filename AND l.row_no = r.row_no),
ranked AS (
  SELECT *, CASE WHEN step0 IS NOT NULL THEN step0
                 WHEN row_number() OVER (PARTITION BY step0 IS NULL, source, id, trading_datetime
                                         ORDER BY archive, row_no) > 1 THEN 'duplicate_key'
                 ELSE 'kept' END AS step
  FROM lab),
steps(step, step_rank) AS (VALUES ('null_id', 1), ('sentinel', 2), ('null_key', 3), ('duplicate_key', 4), ('kept', 5))
SELECT s.step, CAST(s.step_rank AS INTEGER) AS step_rank, count(r.step) AS n_rows
FROM steps s LEFT JOIN ranked r ON r.step = s.step GROUP BY s.step, s.step_rank
"""

STALE_VALUES_SQL = _CLEAN + """
, m AS (SELECT *, CASE WHEN measure_one IS NOT NULL AND measure_two IS NOT NULL
                        AND lag(measure_one) OVER w = measure_one AND lag(measure_two) OVER w = measure_two
                       THEN 0 ELSE 1 END AS start
        FROM clean WINDOW w AS (PARTITION BY broker, stock_id ORDER BY trading_datetime)),
r AS (SELECT *, sum(start) OVER (PARTITION BY broker, stock_id ORDER BY trading_datetime
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT broker, stock_id, min(trading_datetime) AS run_start, max(trading_datetime) AS run_end,
       CAST(count(*) AS INTEGER) AS run_length, any_value(measure_one) AS measure_one,
       any_value(measure_two) AS measure_two
FROM r WHERE measure_one IS NOT NULL AND measure_two IS NOT NULL
GROUP BY broker, stock_id, run HAVING count(*) >= 3
"""

DROP_BLANK_ID_SQL = "SELECT * FROM loan_rows WHERE id IS NOT NULL"

DROP_SENTINEL_SQL = """
SELECT * FROM loan_rows
WHERE NOT (measure_one IS NOT DISTINCT FROM 1.0 AND source IS NOT DISTINCT FROM 'A')
"""

DROP_NULL_KEYS_SQL = _RENAMED + """
SELECT * FROM renamed WHERE broker IS NOT NULL AND stock_id IS NOT NULL AND trading_datetime IS NOT NULL
"""

CALENDAR_FEATURES_SQL = """
WITH d AS (
  SELECT archive, row_no, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                               THEN try_strptime(date, '%Y-%m-%d') END AS ts
  FROM loan_rows)
SELECT archive, row_no, CAST(year(ts) AS INTEGER) AS stats__year, CAST(month(ts) AS INTEGER) AS stats__month,
       CAST(day(ts) AS INTEGER) AS stats__day, CAST(isodow(ts) - 1 AS INTEGER) AS stats__dow,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS stats__is_weekend
FROM d WHERE ts IS NOT NULL
"""

LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT archive, row_no, source AS broker, id AS stock_id,
         CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS trading_day,
         CAST(try_strptime(regexp_extract(archive, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)
           AS delivery_day
  FROM loan_rows)
SELECT *, CAST(delivery_day - trading_day AS INTEGER) AS lag_days FROM d
WHERE trading_day IS NOT NULL AND delivery_day IS NOT NULL
  AND (delivery_day - trading_day > 1 OR delivery_day - trading_day < 0)
"""

LATE_ARCHIVES_SQL = """
WITH f AS (
  SELECT path,
         CAST(try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^[^_]*_([0-9]{8})_', 1), '%Y%m%d')
              AS DATE) AS named_day,
         CAST(modification_time AT TIME ZONE 'UTC' AS DATE) AS landed_day
  FROM feed_archives)
SELECT path, named_day, landed_day, CAST(landed_day - named_day AS INTEGER) AS lag_days
FROM f WHERE named_day IS NOT NULL AND landed_day - named_day > 1
"""


DATE_QUARANTINE_SQL = """
SELECT *, 'malformed_date' AS reason FROM loan_rows
WHERE date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
"""

CHECK_ZSCORE_SQL = _CLEAN + """
, s AS (
  SELECT *, count(*) OVER w AS n,
         count(measure_one) OVER w AS c1, avg(measure_one) OVER w AS m1, stddev_pop(measure_one) OVER w AS s1,
         count(measure_two) OVER w AS c2, avg(measure_two) OVER w AS m2, stddev_pop(measure_two) OVER w AS s2,
         min(measure_one) OVER w AS min1, max(measure_one) OVER w AS max1,
         min(measure_two) OVER w AS min2, max(measure_two) OVER w AS max2
  FROM clean WINDOW w AS (PARTITION BY broker, stock_id)),
z AS (
  SELECT broker, stock_id, trading_datetime, 'measure_one' AS measure, measure_one AS value,
         CAST(measure_one AS VARCHAR) AS value_text, abs(measure_one - m1) / s1 AS z_score
  FROM s WHERE c1 = n AND max1 > min1
  UNION ALL
  SELECT broker, stock_id, trading_datetime, 'measure_two', CAST(measure_two AS DOUBLE),
         CAST(measure_two AS VARCHAR), abs(measure_two - m2) / s2
  FROM s WHERE c2 = n AND max2 > min2)
SELECT broker, stock_id, trading_datetime, measure, value, z_score, 'Z_SCORE_ISSUE' AS error_type,
       'Potential outlier: broker=' || broker || ', stock_id=' || stock_id || ', trading_datetime='
         || strftime(trading_datetime, '%Y-%m-%d %H:%M:%S') || '+00:00' || ', measure=' || measure
         || ', value=' || value_text || ', z_score=' || printf('%.2f', z_score) AS error_message
FROM z WHERE z_score > 5.0
"""

MISSING_DELIVERIES_SQL = """
WITH d AS (
  SELECT DISTINCT regexp_extract(archive, '/([^/]+)/[0-9]{4}/[0-9]{2}/[0-9]{2}/', 1) AS broker,
         CAST(try_strptime(regexp_extract(archive, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS day
  FROM loan_rows),
ok AS (SELECT * FROM d WHERE broker <> '' AND day IS NOT NULL),
spans AS (SELECT broker, min(day) AS first_day, max(day) AS last_day FROM ok GROUP BY broker),
days AS (
  SELECT broker, CAST(t.d AS DATE) AS missing_day
  FROM spans, LATERAL generate_series(CAST(first_day AS TIMESTAMP) + INTERVAL 1 DAY,
                                      CAST(last_day AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE last_day - first_day > 1 AND isodow(t.d) <= 5)
SELECT broker, missing_day FROM days
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.broker = days.broker AND ok.day = days.missing_day)
"""

FINDING_MESSAGES_SQL = _CLEAN + """
SELECT broker, stock_id, trading_datetime,
       strftime(trading_datetime, '%Y-%m-%d %H:%M:%S') || '+00:00' AS ts_text,
       CAST(measure_one AS VARCHAR) AS measure_one_text,
       CAST(measure_two AS VARCHAR) AS measure_two_text,
       'measure_one exactly 1.0: broker=' || broker || ', stock_id=' || stock_id || ', trading_datetime='
         || strftime(trading_datetime, '%Y-%m-%d %H:%M:%S') || '+00:00' AS exact_one_message
FROM clean
"""

# All findings of the clean feed with their check rank. The key checks find
# nothing on a clean feed (keys there are complete and unique), so they add no rows.
FEED_VALIDATE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({rank} AS INTEGER) AS check_rank, error_type, error_message FROM ({sql})"
    for rank, sql in [
        (1, CHECK_LOW_VOLUME_SQL),
        (3, CHECK_NULL_MEASURES_SQL),
        (4, CHECK_ZSCORE_SQL),
        (5, CHECK_EXACT_VALUE_SQL),
        (6, CHECK_MISSING_WEEKDAYS_SQL),
    ]
)

FEED_FINDINGS_SUMMARY_SQL = f"""
WITH f AS ({FEED_VALIDATE_SQL}),
types(error_type, type_rank) AS (
  VALUES ('BROKER_ISSUE', 1), ('PRIMARY_KEY_ISSUE', 2), ('NULL_VALUE_ISSUE', 3), ('Z_SCORE_ISSUE', 4),
         ('MEASURE_ONE_ISSUE', 5), ('MISSING_DATA_ISSUE', 6)),
c AS (SELECT error_type, count(*) AS n FROM f GROUP BY error_type)
SELECT t.error_type, CAST(t.type_rank AS INTEGER) AS type_rank, coalesce(c.n, 0) AS n_findings,
       CAST(row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, t.type_rank) AS INTEGER) AS position
FROM types t LEFT JOIN c USING (error_type)
"""

# Brokers outside the single-letter upper-case codes A to Y.
BROKER_ALLOW_LIST_SQL = _CLEAN + """
SELECT broker, count(*) AS n_rows, min(CAST(trading_datetime AS DATE)) AS first_day,
       max(CAST(trading_datetime AS DATE)) AS last_day
FROM clean
GROUP BY broker
"""

# Positions of findings: check order, then each check's own detail order.
SORT_FINDINGS_SQL = f"""
WITH f AS (
  SELECT 1 AS check_order, broker, CAST(NULL AS BIGINT) AS stock_id, CAST(NULL AS VARCHAR) AS measure,
         CAST(NULL AS BIGINT) AS ts_key, CAST(NULL AS DATE) AS missing_date, error_type, error_message
  FROM ({CHECK_LOW_VOLUME_SQL})
  UNION ALL
  SELECT 4, broker, stock_id, NULL, -epoch_us(trading_datetime), NULL, error_type, error_message
  FROM ({CHECK_NULL_MEASURES_SQL})
  UNION ALL
  SELECT 5, broker, stock_id, measure, epoch_us(trading_datetime), NULL, error_type, error_message
  FROM ({CHECK_ZSCORE_SQL})
  UNION ALL
  SELECT 6, broker, stock_id, NULL, -epoch_us(trading_datetime), NULL, error_type, error_message
  FROM ({CHECK_EXACT_VALUE_SQL})
  UNION ALL
  SELECT 7, broker, stock_id, NULL, NULL, missing_date, error_type, error_message
  FROM ({CHECK_MISSING_WEEKDAYS_SQL}))
SELECT error_type, error_message,
       row_number() OVER (ORDER BY check_order, broker NULLS FIRST, stock_id NULLS FIRST, measure NULLS FIRST,
                                   ts_key NULLS FIRST, missing_date NULLS FIRST) AS position
FROM f
"""

# All findings with typed details; the key checks find nothing on a clean feed.
FINDINGS_UNION_SQL = f"""
SELECT error_type, error_message, broker, CAST(NULL AS BIGINT) AS stock_id, CAST(NULL AS TIMESTAMP) AS trading_datetime,
       CAST(NULL AS VARCHAR) AS measure, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS z_score,
       CAST(NULL AS DATE) AS missing_date, n_rows
FROM ({CHECK_LOW_VOLUME_SQL})
UNION ALL
SELECT error_type, error_message, broker, stock_id, trading_datetime, NULL, NULL, NULL, NULL, NULL
FROM ({CHECK_NULL_MEASURES_SQL})
UNION ALL
SELECT error_type, error_message, broker, stock_id, trading_datetime, measure, value, z_score, NULL, NULL
FROM ({CHECK_ZSCORE_SQL})
UNION ALL
SELECT error_type, error_message, broker, stock_id, trading_datetime, NULL, NULL, NULL, NULL, NULL
FROM ({CHECK_EXACT_VALUE_SQL})
UNION ALL
SELECT error_type, error_message, broker, stock_id, NULL, NULL, NULL, NULL, missing_date, NULL
FROM ({CHECK_MISSING_WEEKDAYS_SQL})
"""

TABLE_LOAD_SQL = _CLEAN + """
SELECT 'stock_loan__transformed' AS table_name, count(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns,
       count(*) > 0 AS loaded
FROM clean
"""
