"""Plain SQL statements of what the profile and company-line queries return.

Written for DuckDB over views named after the tables; the tests compare the
Spark jobs with them.
"""

# hasIPODate as its string value; null for invalid JSON, non-objects, absent,
# JSON null or non-string members.
_PROFILE_DATES = """
WITH prof AS (
  SELECT org_perm_id, CASE WHEN json_valid(profile) THEN profile END AS profile FROM company_profiles),
raw AS (
  SELECT org_perm_id,
         CASE WHEN json_type(profile) = 'OBJECT' AND json_type(profile, '$.hasIPODate') = 'VARCHAR'
              THEN json_extract_string(profile, '$.hasIPODate') END AS ipo_date_raw
  FROM prof),
dates AS (
  SELECT org_perm_id, ipo_date_raw,
         CASE WHEN ipo_date_raw IS NULL OR ipo_date_raw = '' THEN NULL
              WHEN regexp_full_match(ipo_date_raw,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?')
                   AND try_strptime(substr(ipo_date_raw, 1, 10), '%Y-%m-%d') IS NOT NULL
              THEN substr(ipo_date_raw, 1, 10)
              ELSE ipo_date_raw END AS ipo_date
  FROM raw)
"""

NORMALIZE_IPO_DATE_SQL = _PROFILE_DATES + "SELECT org_perm_id, ipo_date_raw, ipo_date FROM dates"

ENRICH_IPO_DATE_SQL = _PROFILE_DATES + """
, companies AS (SELECT org_perm_id, bool_or(is_public) AS is_public FROM company_aliases GROUP BY org_perm_id)
SELECT c.org_perm_id, c.is_public, CASE WHEN c.is_public THEN d.ipo_date_raw END AS ipo_date_raw
FROM companies c LEFT JOIN dates d ON d.org_perm_id = c.org_perm_id
"""

COMPANY_LINE_SQL = _PROFILE_DATES + """
, companies AS (SELECT DISTINCT org_perm_id, org_name, ticker_symbol, is_public FROM company_aliases),
enriched AS (
  SELECT c.*, CASE WHEN c.is_public THEN d.ipo_date END AS ipo_date
  FROM companies c LEFT JOIN dates d ON d.org_perm_id = c.org_perm_id)
SELECT org_perm_id, org_name, ticker_symbol, is_public, ipo_date,
       org_perm_id || ',''' || org_name || ''',' || coalesce(nullif(ticker_symbol, ''), 'NULL') || ','
         || coalesce(nullif(ipo_date, ''), 'NULL') AS line
FROM enriched
"""
