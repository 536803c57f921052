"""Reference SQL (DuckDB dialect) for the WHO and ECDC jobs."""

from __future__ import annotations

from envlake.plans.silver_sql import ECDC_SILVER, WHO_KEPT

INDICATOR_ENVELOPES_SQL = WHO_KEPT + """
, codes(indicator_code) AS (VALUES ('AIR_10'), ('AIR_12'), ('AIR_15'), ('AIR_16'), ('AIR_35'), ('AIR_42'), ('AIR_46'),
    ('AIR_6'), ('AIR_60'), ('AIR_62'), ('MORT_500'), ('MORT_700'), ('TOTENV_3'), ('TOTENV_90')),
nested AS (
  SELECT indicator_code,
         list({'record_id': record_id, 'spatial_dim': spatial_dim, 'time_dim': time_dim, 'numeric_value': numeric_value}
              ORDER BY record_id, spatial_dim, time_dim, numeric_value) AS records
  FROM kept GROUP BY indicator_code
)
SELECT c.indicator_code, coalesce(n.records, []) AS records
FROM codes c LEFT JOIN nested n ON c.indicator_code = n.indicator_code
"""

HEALTH_TRENDS_SQL = WHO_KEPT + """
SELECT s.indicator_code, s.iso2, s.breakdown, s.year, s.value, s.value - p.value AS yoy_change,
       CASE WHEN count(s.value) OVER w >= 2 THEN regr_slope(s.value, CAST(s.year AS DOUBLE)) OVER w END AS slope
FROM silver_who s LEFT JOIN silver_who p
  ON s.indicator_code = p.indicator_code AND s.iso2 = p.iso2 AND s.breakdown = p.breakdown AND p.year = s.year - 1
WINDOW w AS (PARTITION BY s.indicator_code, s.iso2, s.breakdown)
"""

WHO_FACT_HISTORY_SQL = """
WITH per_run AS (
  SELECT record_id, run_id, max(ingested_at) AS ingested_at, any_value(numeric_value) AS numeric_value,
         any_value(indicator_code) AS indicator_code
  FROM who_records GROUP BY record_id, run_id
),
flagged AS (
  SELECT *, row_number() OVER w AS rn, lag(numeric_value) OVER w AS prev
  FROM per_run WINDOW w AS (PARTITION BY record_id ORDER BY ingested_at, run_id)
),
versions AS (SELECT * FROM flagged WHERE rn = 1 OR prev IS DISTINCT FROM numeric_value)
SELECT record_id, indicator_code, numeric_value, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at, run_id) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at, run_id) IS NULL AS is_current
FROM versions
"""

WEEKLY_COVID_TRENDS_SQL = ECDC_SILVER + """
SELECT s.iso2, s.week_start, s.cases, s.deaths, s.cases - p.cases AS cases_change, s.deaths - p.deaths AS deaths_change,
       avg(s.cases) OVER w AS cases_4wk_mean, avg(s.deaths) OVER w AS deaths_4wk_mean
FROM silver_ecdc s LEFT JOIN silver_ecdc p ON s.iso2 = p.iso2 AND p.week_start = s.week_start - 7
WINDOW w AS (PARTITION BY s.iso2 ORDER BY s.week_start RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
"""

ECDC_CUMULATIVE_CHECK_SQL = """
WITH runs AS (SELECT run_id, max(ingested_at) AS ing FROM ecdc_weekly GROUP BY 1),
latest AS (SELECT run_id FROM runs ORDER BY ing DESC, run_id DESC LIMIT 1),
rows AS (
  SELECT DISTINCT e.* FROM ecdc_weekly e JOIN latest l ON e.run_id = l.run_id
),
series AS (
  SELECT lower(trim(country)) AS country, lower(trim(indicator)) AS indicator, year_week, weekly_count, cumulative_count
  FROM rows
),
sums AS (
  SELECT *, sum(coalesce(weekly_count, 0)) OVER (PARTITION BY country, indicator ORDER BY year_week
                                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
  FROM series
)
SELECT country, indicator, year_week, CAST(running_sum AS BIGINT) AS running_sum, cumulative_count
FROM sums WHERE running_sum IS DISTINCT FROM cumulative_count
"""
