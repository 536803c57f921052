"""Reference SQL (DuckDB dialect) for the gold analyses of the chosen city series.

The approximate percentiles, sigma clipping and gap filling have no statement here; their tests
compare them with exact computations instead.
"""

from __future__ import annotations

from envlake.plans.air_sql import CHAIN, RANGE

AIR_QUALITY_TRENDS_SQL = CHAIN + """
, monthly AS (
  SELECT iso2, city, pollutant, CAST(date_trunc('month', hour_utc) AS DATE) AS month,
         avg(value) AS mean, min(value) AS min_value, max(value) AS max_value, count(value) AS hours
  FROM valid GROUP BY 1, 2, 3, 4
)
SELECT m.iso2, m.city, m.pollutant, m.month, m.mean, m.min_value, m.max_value, m.hours, m.mean - p.mean AS change
FROM monthly m LEFT JOIN monthly p
  ON m.iso2 = p.iso2 AND m.city = p.city AND m.pollutant = p.pollutant
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

AIR_QUALITY_DAILY_SQL = CHAIN + """
SELECT iso2, city, pollutant, CAST(hour_utc AS DATE) AS day, avg(value) AS mean, count(value) AS hours
FROM valid GROUP BY 1, 2, 3, 4
"""

AIR_QUALITY_ANNUAL_SQL = CHAIN + """
SELECT iso2, city, pollutant, CAST(year(hour_utc) AS INTEGER) AS year, avg(value) AS mean,
       max(value) AS max_value, count(value) AS hours
FROM valid GROUP BY 1, 2, 3, 4
"""

DIURNAL_PROFILE_SQL = CHAIN + """
SELECT iso2, city, pollutant, CAST(hour(hour_utc) AS INTEGER) AS hour_of_day, avg(value) AS mean, count(value) AS hours
FROM valid GROUP BY 1, 2, 3, 4
"""

COUNTRY_YEAR_EXPOSURE_SQL = CHAIN + """
SELECT iso2, pollutant, CAST(year(hour_utc) AS INTEGER) AS year, avg(value) AS mean, count(value) AS hours,
       count(DISTINCT city) AS cities
FROM valid GROUP BY 1, 2, 3
"""

MONTHLY_COMPLETENESS_SQL = CHAIN + """
, months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)),
counts AS (
  SELECT iso2, city, pollutant, CAST(date_trunc('month', hour_utc) AS DATE) AS month, count(*) AS n
  FROM valid GROUP BY 1, 2, 3, 4
)
SELECT w.iso2, w.city, w.pollutant, w.sensor_id, m.month,
       CAST(coalesce(c.n, 0) AS BIGINT) AS valid_hours,
       CAST((epoch(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)) - epoch(CAST(m.month AS TIMESTAMP))) / 3600 AS BIGINT) AS month_hours,
       coalesce(c.n, 0) / ((epoch(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)) - epoch(CAST(m.month AS TIMESTAMP))) / 3600) AS completeness
FROM winners w CROSS JOIN months m
LEFT JOIN counts c ON c.iso2 = w.iso2 AND c.city = w.city AND c.pollutant = w.pollutant AND c.month = m.month
"""

MOST_POLLUTED_CITIES_SQL = CHAIN + """
, annual AS (
  SELECT iso2, city, pollutant, CAST(year(hour_utc) AS INTEGER) AS year, avg(value) AS mean, count(value) AS hours
  FROM valid GROUP BY 1, 2, 3, 4
)
SELECT year, rank, iso2, city, mean, hours FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY mean DESC, iso2, city) AS INTEGER) AS rank
  FROM annual WHERE pollutant = 'pm25' AND hours >= 720
) WHERE rank <= 10
"""

GUIDELINE_EXCEEDANCE_DAYS_SQL = CHAIN + """
, daily AS (
  SELECT iso2, city, pollutant, CAST(hour_utc AS DATE) AS day, sum(CAST(value AS DECIMAL(38, 6))) AS total,
         count(value) AS hours
  FROM valid GROUP BY 1, 2, 3, 4
)
SELECT iso2, city, pollutant, CAST(year(day) AS INTEGER) AS year, count(*) AS valid_days,
       count(*) FILTER (WHERE total > CASE pollutant WHEN 'pm25' THEN 15.0 WHEN 'no2' THEN 25.0 END * hours) AS exceedance_days
FROM daily WHERE hours >= 18 GROUP BY 1, 2, 3, 4
"""

SENSOR_OUTAGES_SQL = CHAIN + """
, nxt AS (
  SELECT iso2, city, pollutant, sensor_id, hour_utc,
         lead(hour_utc) OVER (PARTITION BY iso2, city, pollutant ORDER BY hour_utc) AS next_hour
  FROM valid
)
SELECT iso2, city, pollutant, sensor_id, hour_utc + INTERVAL 1 HOUR AS gap_start, next_hour AS gap_end,
       CAST((epoch(next_hour) - epoch(hour_utc)) / 3600 - 1 AS BIGINT) AS hours
FROM nxt WHERE next_hour IS NOT NULL AND (epoch(next_hour) - epoch(hour_utc)) / 3600 - 1 >= 6
"""

SENSOR_AGREEMENT_SQL = CHAIN + f"""
, others AS (
  SELECT c.iso2, c.city, c.pollutant, s.sensor_id, s.hour_utc, s.value
  FROM candidates c JOIN silver s ON c.sensor_id = s.sensor_id
  WHERE {RANGE.format(col='s.hour_utc')} AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value >= 0
),
pairs AS (
  SELECT v.iso2, v.city, v.pollutant, v.sensor_id AS chosen_sensor_id, o.sensor_id AS other_sensor_id,
         v.value AS chosen_value, o.value AS other_value
  FROM valid v JOIN others o ON v.iso2 = o.iso2 AND v.city = o.city AND v.pollutant = o.pollutant AND v.hour_utc = o.hour_utc
  WHERE o.sensor_id <> v.sensor_id
)
SELECT iso2, city, pollutant, chosen_sensor_id, other_sensor_id, count(*) AS common_hours,
       CASE WHEN count(*) >= 2 AND stddev_samp(chosen_value) > 0 AND stddev_samp(other_value) > 0
            THEN covar_samp(chosen_value, other_value) / (stddev_samp(chosen_value) * stddev_samp(other_value)) END AS r,
       avg(other_value - chosen_value) AS mean_difference
FROM pairs GROUP BY 1, 2, 3, 4, 5
"""

POLLUTANT_COUPLING_SQL = CHAIN + """
, pairs AS (
  SELECT p.iso2, p.city, CAST(date_trunc('month', p.hour_utc) AS DATE) AS month, p.value AS pm25, n.value AS no2
  FROM valid p JOIN valid n ON p.iso2 = n.iso2 AND p.city = n.city AND p.hour_utc = n.hour_utc
  WHERE p.pollutant = 'pm25' AND n.pollutant = 'no2'
)
SELECT iso2, city, month, count(*) AS common_hours,
       CASE WHEN count(*) >= 2 AND stddev_samp(pm25) > 0 AND stddev_samp(no2) > 0
            THEN covar_samp(pm25, no2) / (stddev_samp(pm25) * stddev_samp(no2)) END AS r
FROM pairs GROUP BY 1, 2, 3
"""

ANNUAL_GUIDELINE_COMPLIANCE_SQL = CHAIN + """
, annual AS (
  SELECT iso2, city, pollutant, CAST(year(hour_utc) AS INTEGER) AS year, avg(value) AS mean, count(value) AS hours,
         sum(CAST(value AS DECIMAL(38, 6))) AS total
  FROM valid GROUP BY 1, 2, 3, 4
)
SELECT iso2, city, pollutant, year, mean, hours,
       hours / (datediff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) * 24) AS data_capture,
       CASE pollutant WHEN 'pm25' THEN 5.0 WHEN 'no2' THEN 10.0 END AS level,
       total <= CASE pollutant WHEN 'pm25' THEN 5.0 WHEN 'no2' THEN 10.0 END * hours AS meets_level
FROM annual
"""

EXCEEDANCE_EPISODES_SQL = CHAIN + """
, daily AS (
  SELECT iso2, city, pollutant, CAST(hour_utc AS DATE) AS day, avg(value) AS mean, count(value) AS hours,
         sum(CAST(value AS DECIMAL(38, 6))) AS total
  FROM valid GROUP BY 1, 2, 3, 4
),
hot AS (
  SELECT *, (day - DATE '1970-01-01') - row_number() OVER (PARTITION BY iso2, city, pollutant ORDER BY day) AS run_key
  FROM daily
  WHERE hours >= 18 AND total > CASE pollutant WHEN 'pm25' THEN 15.0 WHEN 'no2' THEN 25.0 END * hours
)
SELECT iso2, city, pollutant, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(mean) AS peak_mean
FROM hot GROUP BY iso2, city, pollutant, run_key
"""
