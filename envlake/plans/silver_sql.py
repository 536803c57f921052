"""Reference SQL (DuckDB dialect) for the silver jobs over the raw tables.

The Eurostat cells need JSON-stat decoding; their test decodes the documents in plain Python.
"""

from __future__ import annotations



SILVER_AIR_QUALITY_SQL = """
SELECT sensor_id, hour_utc, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, observed_count, run_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, hour_utc
                                   ORDER BY ingested_at DESC, run_id DESC, record_ord DESC) AS rn
      FROM hourly_records) WHERE rn = 1
"""

WHO_KEPT = """
WITH runs AS (SELECT indicator_code, run_id, max(ingested_at) AS ing FROM who_records GROUP BY 1, 2),
latest AS (
  SELECT indicator_code, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_code ORDER BY ing DESC, run_id DESC) AS rn FROM runs)
  WHERE rn = 1
),
kept AS (
  SELECT w.*, c.iso2 FROM who_records w
  JOIN latest l ON w.indicator_code = l.indicator_code AND w.run_id = l.run_id
  JOIN countries c ON w.spatial_dim = c.iso3 AND c.eu_member
  WHERE w.time_dim_type = 'YEAR'
),
silver_who AS (
  SELECT indicator_code, iso2, year, breakdown, value, low, high FROM (
    SELECT indicator_code, iso2, time_dim AS year,
           coalesce(nullif(concat_ws('|', dim1, dim2), ''), 'ALL') AS breakdown,
           numeric_value AS value, low, high,
           row_number() OVER (PARTITION BY indicator_code, iso2, time_dim,
                              coalesce(nullif(concat_ws('|', dim1, dim2), ''), 'ALL') ORDER BY record_id DESC) AS rn
    FROM kept) WHERE rn = 1
)
"""

SILVER_WHO_SQL = WHO_KEPT + "SELECT * FROM silver_who"

ECDC_SILVER = """
WITH runs AS (SELECT run_id, max(ingested_at) AS ing FROM ecdc_weekly GROUP BY 1),
latest AS (SELECT run_id FROM runs ORDER BY ing DESC, run_id DESC LIMIT 1),
rows AS (
  SELECT c.iso2, e.year_week, lower(trim(e.indicator)) AS ind, e.weekly_count,
         TRY_CAST(substr(e.year_week, 1, 4) AS INTEGER) AS y, TRY_CAST(substr(e.year_week, 6, 2) AS INTEGER) AS w
  FROM ecdc_weekly e JOIN latest l ON e.run_id = l.run_id
  JOIN countries c ON e.country_code = c.iso3 AND c.eu_member
  WHERE regexp_full_match(e.year_week, '[0-9]{4}-[0-9]{2}')
),
weeks AS (
  SELECT iso2, ind, weekly_count, CAST(date_trunc('week', make_date(y, 1, 4)) AS DATE) + (w - 1) * 7 AS week_start
  FROM rows WHERE w BETWEEN 1 AND week(make_date(y, 12, 28))
),
silver_ecdc AS (
  SELECT iso2, week_start, max(weekly_count) FILTER (WHERE ind = 'cases') AS cases,
         max(weekly_count) FILTER (WHERE ind = 'deaths') AS deaths
  FROM weeks WHERE ind IN ('cases', 'deaths') GROUP BY 1, 2
)
"""

SILVER_ECDC_SQL = ECDC_SILVER + "SELECT * FROM silver_ecdc"

FILTER_EU_YEARLY_SQL = """
SELECT w.record_id, w.indicator_code, w.spatial_dim, w.time_dim, w.dim1, w.dim2, w.numeric_value, w.run_id
FROM who_records w JOIN countries c ON w.spatial_dim = c.iso3 AND c.eu_member
WHERE w.time_dim_type = 'YEAR'
"""


