"""Reference SQL (DuckDB dialect) for the ingestion-run jobs, under the default run id 'local'.

The manifests' map column and the stored file paths have no statement here; their tests read
the written folders back instead.
"""

from __future__ import annotations

from envlake.plans.air_sql import CHAIN, RANGE, norm_sql

_CHOSEN_FIRST = f"""
, chosen_first AS (
  SELECT w.iso2, w.city, w.pollutant, s.sensor_id, s.hour_utc, s.value, s.observed_count
  FROM winners_first w JOIN silver s ON w.sensor_id = s.sensor_id
  WHERE {RANGE.format(col='s.hour_utc')}
),
slugs AS (SELECT iso2, city, replace({norm_sql('city')}, ' ', '-') AS city_slug FROM selected),
latest_runs AS (
  SELECT sensor_id, run_id FROM (
    SELECT sensor_id, run_id, row_number() OVER (PARTITION BY sensor_id ORDER BY max(ingested_at) DESC, run_id DESC) AS rn
    FROM hourly_records WHERE sensor_id IN (SELECT sensor_id FROM winners_first) GROUP BY sensor_id, run_id)
  WHERE rn = 1
),
claims AS (
  SELECT sensor_id, found FROM (
    SELECT h.sensor_id, h.found, row_number() OVER (PARTITION BY h.sensor_id ORDER BY h.record_ord) AS rn
    FROM hourly_records h JOIN latest_runs l ON h.sensor_id = l.sensor_id AND h.run_id = l.run_id
    WHERE h.page = 1)
  WHERE rn = 1
),
report AS (
  SELECT iso2 || ':' || city AS status_key, 'WARN: no locations found in OpenAQ' AS status
  FROM selected WHERE city_id NOT IN (SELECT city_id FROM matches)
  UNION ALL
  SELECT l.iso2 || ':' || l.city || '_' || p.pollutant, 'WARN: no sensor for parameter'
  FROM (SELECT DISTINCT iso2, city_id, city FROM matches) l, (VALUES ('pm25'), ('no2')) p(pollutant)
  WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.city_id = l.city_id AND c.pollutant = p.pollutant)
  UNION ALL
  SELECT w.iso2 || ':' || w.city || '_' || w.pollutant,
         'OK: sensor ' || w.sensor_id || ', records=' || coalesce(c.found, 0)
  FROM winners_first w LEFT JOIN claims c ON w.sensor_id = c.sensor_id
)
"""

RUN_REPORT_SQL = CHAIN + _CHOSEN_FIRST + "SELECT status_key, status FROM report"

OPENAQ_INGEST_RUN_SQL = RUN_REPORT_SQL

WRITE_HOURLY_BRONZE_SQL = CHAIN + _CHOSEN_FIRST + """
SELECT 'local' AS run_id, c.iso2, s.city_slug, c.pollutant, c.sensor_id,
       CAST(1 + floor((row_number() OVER (PARTITION BY c.iso2, c.city, c.pollutant, c.sensor_id ORDER BY c.hour_utc) - 1) / 1000) AS INTEGER) AS page,
       c.hour_utc, c.value
FROM chosen_first c JOIN slugs s ON c.iso2 = s.iso2 AND c.city = s.city
"""

BRONZE_OBJECT_KEYS_SQL = CHAIN + _CHOSEN_FIRST + """
, tags AS (
  SELECT w.sensor_id, w.iso2, w.pollutant, s.city_slug FROM winners_first w JOIN slugs s ON w.iso2 = s.iso2 AND w.city = s.city
),
pages AS (
  SELECT run_id, sensor_id, page, max(max(ingested_at)) OVER (PARTITION BY run_id, sensor_id) AS landed_at
  FROM hourly_records WHERE sensor_id IN (SELECT sensor_id FROM tags) GROUP BY run_id, sensor_id, page
)
SELECT p.run_id, p.sensor_id, p.page,
       'bronze/openaq/v3/eu27/' || t.iso2 || '/' || t.city_slug || '/' || t.pollutant || '/sensor=' || p.sensor_id
       || '/page=' || p.page || '_' || p.run_id || '_' || strftime(p.landed_at, '%Y%m%dT%H%M%SZ') || '.json' AS object_key
FROM pages p JOIN tags t ON p.sensor_id = t.sensor_id
"""

WINNER_HISTORY_SQL = CHAIN + f"""
, runs AS (
  SELECT run_id, run_start, row_number() OVER (ORDER BY run_start, run_id) AS run_no
  FROM (SELECT run_id, min(ingested_at) AS run_start FROM hourly_records GROUP BY run_id)
),
firsts AS (
  SELECT sensor_id, hour_utc, min(ingested_at) AS first_at FROM hourly_records
  WHERE {RANGE.format(col='hour_utc')} AND sensor_id IN (SELECT sensor_id FROM candidates)
  GROUP BY sensor_id, hour_utc
),
cov AS (
  SELECT c.city_id, c.iso2, c.city, c.pollutant, c.sensor_id, c.location_ord, c.sensor_ord, r.run_no, r.run_id,
         (SELECT count(*) FROM firsts f WHERE f.sensor_id = c.sensor_id AND f.first_at <= r.run_start) AS coverage
  FROM candidates c, runs r
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, pollutant, run_no
                                 ORDER BY coverage DESC, location_ord, sensor_ord, sensor_id) AS rn
    FROM cov) WHERE rn = 1
),
flagged AS (
  SELECT *, lag(sensor_id) OVER (PARTITION BY city_id, pollutant ORDER BY run_no) AS previous_sensor_id FROM best
)
SELECT iso2, city, pollutant, run_id, sensor_id, CAST(coverage AS BIGINT) AS observed_hours, previous_sensor_id
FROM flagged WHERE run_no = 1 OR previous_sensor_id <> sensor_id
"""

COLOCATED_STATION_GROUPS_SQL = """
WITH RECURSIVE pts AS (
  SELECT location_id, iso2, radians(latitude) AS p, radians(longitude) AS l FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
links AS (
  SELECT a.location_id AS a, b.location_id AS b FROM pts a JOIN pts b ON a.iso2 = b.iso2 AND a.location_id <> b.location_id
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((b.p - a.p) / 2), 2)
        + cos(a.p) * cos(b.p) * pow(sin((b.l - a.l) / 2), 2)))) <= 50
),
reach(node, other) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.node, k.b FROM reach r JOIN links k ON r.other = k.a
),
groups AS (SELECT node, least(node, min(other)) AS group_id FROM reach GROUP BY node)
SELECT node AS location_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

_WHO_CURRENT = """
WITH runs AS (SELECT indicator_code, run_id, max(ingested_at) AS ing FROM who_records GROUP BY 1, 2),
latest AS (
  SELECT indicator_code, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator_code ORDER BY ing DESC, run_id DESC) AS rn FROM runs) WHERE rn = 1
),
kept AS (
  SELECT w.indicator_code FROM who_records w
  JOIN latest l ON w.indicator_code = l.indicator_code AND w.run_id = l.run_id
  JOIN countries c ON w.spatial_dim = c.iso3 AND c.eu_member
  WHERE w.time_dim_type = 'YEAR'
),
codes(indicator_code) AS (VALUES ('AIR_10'), ('AIR_12'), ('AIR_15'), ('AIR_16'), ('AIR_35'), ('AIR_42'), ('AIR_46'),
    ('AIR_6'), ('AIR_60'), ('AIR_62'), ('MORT_500'), ('MORT_700'), ('TOTENV_3'), ('TOTENV_90'))
"""

WHO_INGEST_RUN_SQL = _WHO_CURRENT + """
SELECT 'local' AS run_id, c.indicator_code, CAST(count(k.indicator_code) AS BIGINT) AS records_kept
FROM codes c LEFT JOIN kept k ON c.indicator_code = k.indicator_code GROUP BY c.indicator_code
"""

_EUROSTAT_CURRENT = """
WITH runs AS (SELECT dataset, run_id, max(ingested_at) AS ing FROM eurostat_cubes GROUP BY 1, 2),
latest AS (
  SELECT dataset, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY ing DESC, run_id DESC) AS rn FROM runs) WHERE rn = 1
),
current AS (SELECT e.* FROM eurostat_cubes e JOIN latest l ON e.dataset = l.dataset AND e.run_id = l.run_id)
"""

EUROSTAT_INGEST_RUN_SQL = _EUROSTAT_CURRENT + """
SELECT 'local' AS run_id, dataset, CAST(octet_length(encode(payload)) AS BIGINT) AS payload_bytes,
       CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid_json
FROM current
"""

_ECDC_CURRENT = """
WITH runs AS (SELECT run_id, max(ingested_at) AS ing FROM ecdc_weekly GROUP BY 1),
latest AS (SELECT run_id FROM runs ORDER BY ing DESC, run_id DESC LIMIT 1),
feed AS (SELECT e.* FROM ecdc_weekly e JOIN latest l ON e.run_id = l.run_id)
"""

ECDC_INGEST_RUN_SQL = _ECDC_CURRENT + """
SELECT 'local' AS run_id, count(*) AS records, count(DISTINCT country_code) AS countries,
       count(DISTINCT year_week) AS weeks
FROM feed
"""

WRITE_DATASET_BRONZE_SQL = _WHO_CURRENT + """
, euro_runs AS (SELECT dataset, run_id, max(ingested_at) AS ing FROM eurostat_cubes GROUP BY 1, 2),
euro AS (
  SELECT dataset FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY ing DESC, run_id DESC) AS rn FROM euro_runs) WHERE rn = 1
),
ecdc_runs AS (SELECT run_id, max(ingested_at) AS ing FROM ecdc_weekly GROUP BY 1),
ecdc_latest AS (SELECT run_id FROM ecdc_runs ORDER BY ing DESC, run_id DESC LIMIT 1)
SELECT 'who' AS source, c.indicator_code AS dataset, 'local' AS run_id, CAST(count(k.indicator_code) AS BIGINT) AS rows
FROM codes c LEFT JOIN kept k ON c.indicator_code = k.indicator_code GROUP BY c.indicator_code
UNION ALL
SELECT 'eurostat', dataset, 'local', 1 FROM euro
UNION ALL
SELECT 'ecdc', 'ecdc_covid', 'local', count(*) FROM ecdc_weekly e JOIN ecdc_latest l ON e.run_id = l.run_id
"""

SCHEDULED_REFRESH_SQL = CHAIN + """
SELECT 'openaq' AS source, 'OK' AS status, CAST((SELECT count(DISTINCT city_id) FROM matches) AS BIGINT) AS objects
UNION ALL SELECT 'who', 'OK', 14
UNION ALL SELECT 'eurostat', 'OK', CAST((SELECT count(DISTINCT dataset) FROM eurostat_cubes) AS BIGINT)
UNION ALL SELECT 'ecdc', 'OK', 1
"""
