"""Reference SQL (DuckDB dialect) for the versions of the hourly silver table and the withdrawal of its newest run."""

from __future__ import annotations

SILVER_VERSIONS_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY min(ingested_at), run_id) AS n FROM hourly_records GROUP BY run_id
),
versions AS (
  SELECT v.n, h.sensor_id, h.hour_utc,
         arg_max(struct_pack(x := CASE WHEN isnan(h.value) THEN NULL ELSE h.value END), (h.ingested_at, h.run_id, h.record_ord)).x AS value
  FROM runs v JOIN runs r ON r.n <= v.n JOIN hourly_records h ON h.run_id = r.run_id
  GROUP BY v.n, h.sensor_id, h.hour_utc
)
SELECT r.run_id, count(*) AS sensor_hours, count(*) FILTER (WHERE b.n IS NULL) AS new_hours,
       count(*) FILTER (WHERE b.n IS NOT NULL AND b.value IS DISTINCT FROM a.value) AS revised_hours,
       r.n > (SELECT max(n) FROM runs) - 3 AS readable
FROM versions a JOIN runs r ON r.n = a.n
LEFT JOIN versions b ON b.n = a.n - 1 AND b.sensor_id = a.sensor_id AND b.hour_utc = a.hour_utc
GROUP BY r.run_id, r.n
"""

WITHDRAW_RUN_SQL = """
WITH newest AS (SELECT run_id FROM hourly_records ORDER BY ingested_at DESC, run_id DESC LIMIT 1),
records AS (
  SELECT sensor_id, hour_utc, run_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, ingested_at, record_ord,
         run_id = (SELECT run_id FROM newest) AS gone
  FROM hourly_records
),
before AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY sensor_id, hour_utc ORDER BY ingested_at DESC, run_id DESC, record_ord DESC) = 1
),
after AS (
  SELECT * FROM records WHERE NOT gone
  QUALIFY row_number() OVER (PARTITION BY sensor_id, hour_utc ORDER BY ingested_at DESC, run_id DESC, record_ord DESC) = 1
)
SELECT b.sensor_id, b.hour_utc, b.value AS withdrawn_value, a.value AS restored_value, a.run_id AS restored_run_id
FROM before b LEFT JOIN after a ON a.sensor_id = b.sensor_id AND a.hour_utc = b.hour_utc WHERE b.gone
"""
