"""Reference SQL (DuckDB dialect) for the landing reports over hourly_records.

The approximate coverage estimate has no statement here; its test checks the error bound.
"""

from __future__ import annotations

RUN_SUMMARY_SQL = """
SELECT run_id, min(ingested_at) AS ingested_at, count(*) AS rows, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT (sensor_id, hour_utc)) AS sensor_hours, min(hour_utc) AS first_hour, max(hour_utc) AS last_hour,
       count(*) - count(DISTINCT (sensor_id, record_ord)) AS repeated_rows
FROM hourly_records GROUP BY run_id
"""

PAGE_INTEGRITY_SQL = """
SELECT * FROM (
  SELECT run_id, sensor_id, max(page) AS pages,
         CAST(max(page) - count(DISTINCT page) FILTER (WHERE page >= 1) AS BIGINT) AS missing_pages,
         CAST(max(record_ord) + 1 - count(DISTINCT record_ord) AS BIGINT) AS ord_holes,
         CAST(count(*) - count(DISTINCT record_ord) AS BIGINT) AS repeated_rows
  FROM hourly_records GROUP BY run_id, sensor_id
) WHERE missing_pages > 0 OR ord_holes > 0 OR repeated_rows > 0
"""

RECORDS_PER_SENSOR_SQL = """
WITH firsts AS (
  SELECT run_id, sensor_id, found,
         row_number() OVER (PARTITION BY run_id, sensor_id ORDER BY record_ord) AS rn
  FROM hourly_records WHERE page = 1
),
per AS (
  SELECT run_id, sensor_id, count(*) AS stored, count(DISTINCT hour_utc) AS distinct_hours, max(page) AS pages
  FROM hourly_records GROUP BY run_id, sensor_id
)
SELECT p.run_id, p.sensor_id, f.found AS claimed, p.stored, p.distinct_hours, p.pages,
       coalesce(f.found IS NOT NULL AND f.found <> p.distinct_hours, false) AS mismatch
FROM per p LEFT JOIN (SELECT * FROM firsts WHERE rn = 1) f ON p.run_id = f.run_id AND p.sensor_id = f.sensor_id
"""

LATE_ARRIVALS_SQL = """
WITH firsts AS (
  SELECT sensor_id, hour_utc, ingested_at, run_id,
         row_number() OVER (PARTITION BY sensor_id, hour_utc ORDER BY ingested_at, run_id) AS rn
  FROM hourly_records
),
late AS (
  SELECT run_id, epoch_us(ingested_at) - epoch_us(hour_utc + INTERVAL 1 HOUR) AS delay_us
  FROM firsts WHERE rn = 1 AND epoch_us(ingested_at) - epoch_us(hour_utc + INTERVAL 1 HOUR) > 15 * 86400000000
)
SELECT run_id, count(*) AS late_hours, CAST(max(floor(delay_us / 3600000000)) AS BIGINT) AS max_delay_hours
FROM late GROUP BY run_id
"""

VALUE_REVISIONS_SQL = """
WITH considered AS (
  SELECT * FROM hourly_records WHERE value IS NOT NULL AND NOT isnan(value)
),
ranked AS (
  SELECT sensor_id, hour_utc, value,
         row_number() OVER (PARTITION BY sensor_id, hour_utc ORDER BY ingested_at, run_id, record_ord) AS rn_first,
         row_number() OVER (PARTITION BY sensor_id, hour_utc ORDER BY ingested_at DESC, run_id DESC, record_ord DESC) AS rn_last
  FROM considered
),
revised AS (
  SELECT sensor_id, hour_utc FROM considered GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
),
runs AS (
  SELECT sensor_id, hour_utc, count(DISTINCT run_id) AS runs FROM hourly_records GROUP BY 1, 2
)
SELECT r.sensor_id, r.hour_utc, n.runs,
       max(CASE WHEN k.rn_first = 1 THEN k.value END) AS first_value,
       max(CASE WHEN k.rn_last = 1 THEN k.value END) AS last_value
FROM revised r JOIN runs n ON r.sensor_id = n.sensor_id AND r.hour_utc = n.hour_utc
JOIN ranked k ON r.sensor_id = k.sensor_id AND r.hour_utc = k.hour_utc
GROUP BY r.sensor_id, r.hour_utc, n.runs
"""

DATA_FRESHNESS_SQL = """
SELECT sensor_id, max(hour_utc) AS last_hour, max(ingested_at) AS last_ingested,
       CAST(floor((epoch_us((SELECT max(ingested_at) FROM hourly_records)) - epoch_us(max(hour_utc))) / 3600000000) AS BIGINT) AS lag_hours
FROM hourly_records GROUP BY sensor_id
"""
