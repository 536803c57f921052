"""Reference SQL (DuckDB dialect) for the data-quality jobs, built from the raw-table schemas."""

from __future__ import annotations

from envlake.plans.quality import CHECKED_TABLES, TABLE_KEYS
from envlake.sources.tables import SCHEMAS


def _not_null_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        for f in SCHEMAS[t].fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, count(*) AS rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _text(t: str, col: str) -> str:
    if SCHEMAS[t][col].dataType.typeName() == "timestamp":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({col} AS VARCHAR)"


def _unique_sql() -> str:
    parts = []
    for t, keys in TABLE_KEYS.items():
        cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        text = " || '|' || ".join(_text(t, k) for k in keys)
        parts.append(f"SELECT '{t}' AS table_name, {text} AS key_value, count(*) AS occurrences FROM {t} "
                     f"WHERE {cond} GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

CHECK_UNIQUE_SQL = _unique_sql()

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'stations' AS table_name, 'iso2' AS column_name, iso2 AS value, count(*) AS rows FROM stations
WHERE iso2 IS NOT NULL AND iso2 NOT IN (SELECT iso2 FROM countries WHERE eu_member) GROUP BY iso2
UNION ALL
SELECT 'sensors', 'parameter.id', CAST(parameter.id AS VARCHAR), count(*) FROM sensors
WHERE parameter.id IS NOT NULL AND parameter.id NOT IN (1, 2, 3, 4, 6, 7, 19, 98, 100) GROUP BY parameter.id
UNION ALL
SELECT 'who_records', 'time_dim_type', time_dim_type, count(*) FROM who_records
WHERE time_dim_type IS NOT NULL AND time_dim_type <> 'YEAR' GROUP BY time_dim_type
UNION ALL
SELECT 'who_records', 'spatial_dim_type', spatial_dim_type, count(*) FROM who_records
WHERE spatial_dim_type IS NOT NULL AND spatial_dim_type NOT IN ('COUNTRY', 'REGION', 'WORLDBANKINCOMEGROUP', 'GLOBAL')
GROUP BY spatial_dim_type
UNION ALL
SELECT 'ecdc_weekly', 'indicator', indicator, count(*) FROM ecdc_weekly
WHERE indicator IS NOT NULL AND indicator NOT IN ('cases', 'deaths') GROUP BY indicator
"""

CHECK_SCHEMA_SQL = """
WITH h AS (
  SELECT 'hourly_records' AS source_table,
         concat_ws('|', run_id, CAST(sensor_id AS VARCHAR), CAST(record_ord AS VARCHAR)) AS row_ref,
         list_sort(list_filter([
           CASE WHEN value IS NULL OR isnan(value) THEN 'null_value' END,
           CASE WHEN value = -999 THEN 'sentinel' END,
           CASE WHEN value < 0 AND value <> -999 THEN 'negative' END,
           CASE WHEN NOT (hour_utc >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND hour_utc < TIMESTAMPTZ '2027-01-01 00:00:00+00')
                THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS reasons
  FROM hourly_records
),
e AS (
  SELECT *, TRY_CAST(substr(year_week, 1, 4) AS INTEGER) AS y, TRY_CAST(substr(year_week, 6, 2) AS INTEGER) AS w,
         coalesce(regexp_full_match(year_week, '[0-9]{4}-[0-9]{2}'), false) AS shaped
  FROM ecdc_weekly
),
ec AS (
  SELECT 'ecdc_weekly' AS source_table, concat_ws('|', run_id, country, indicator, year_week) AS row_ref,
         list_sort(list_filter([
           CASE WHEN weekly_count IS NULL THEN 'null_count' END,
           CASE WHEN NOT shaped OR NOT (w BETWEEN 1 AND week(make_date(y, 12, 28))) THEN 'bad_week' END,
           CASE WHEN coalesce(lower(trim(indicator)) IN ('cases', 'deaths'), false) = false THEN 'bad_indicator' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM e
),
c AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM eurostat_cubes
),
cu AS (
  SELECT 'eurostat_cubes' AS source_table, concat_ws('|', run_id, dataset) AS row_ref,
         list_sort(list_filter([
           CASE WHEN NOT ok THEN 'invalid_json' END,
           CASE WHEN NOT ok THEN NULL
                WHEN json_array_length(payload, '$.id') IS DISTINCT FROM json_array_length(payload, '$.size')
                OR json_array_length(payload, '$.id') IS NULL
                OR len(list_filter(CAST(json_extract(payload, '$.id') AS VARCHAR[]),
                       lambda d: json_extract(payload, '$.dimension."' || d || '".category.index') IS NULL)) > 0
                THEN 'bad_shape' END], lambda x: x IS NOT NULL)) AS reasons
  FROM c
)
SELECT * FROM (SELECT * FROM h UNION ALL SELECT * FROM ec UNION ALL SELECT * FROM cu) WHERE len(reasons) > 0
"""
