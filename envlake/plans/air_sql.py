"""Reference SQL (DuckDB dialect) for the city and sensor-choice jobs, over the raw tables
registered as views under their own names. Tests compare each job with its statement.

Place keys are written with DuckDB's ``strip_accents`` plus a fold of full-width forms to ASCII;
on accented, full-width, cased and padded labels this equals the NFKD key of the jobs.
"""

from __future__ import annotations

# Full-width ASCII variants U+FF01..U+FF5E and the ASCII characters they fold to.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''")
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def norm_sql(expr: str) -> str:
    """DuckDB expression of the place match key of ``expr``."""
    return f"coalesce(lower(trim(strip_accents(translate({expr}, '{_FULLWIDTH}', '{_ASCII}')), {_WS})), '')"


RANGE = "{col} >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND {col} < TIMESTAMPTZ '2027-01-01 00:00:00+00'"

CHAIN = f"""
WITH caps(iso2, k) AS (VALUES ('DE', 3), ('FR', 3), ('IT', 2), ('ES', 2), ('PL', 2)),
ranked AS (
  SELECT city_id, iso2, city, city_rank,
         row_number() OVER (PARTITION BY iso2 ORDER BY city_rank, city_id) AS city_pos
  FROM city_targets
),
selected AS (
  SELECT r.city_id, r.iso2, r.city, r.city_rank, CAST(r.city_pos AS INTEGER) AS city_pos
  FROM ranked r LEFT JOIN caps c ON r.iso2 = c.iso2
  WHERE r.city_pos <= coalesce(c.k, 1)
),
spellings AS (
  SELECT city_id, iso2, city, city AS spelling FROM city_targets
  UNION ALL
  SELECT city_id, iso2, city, unnest(aliases) AS spelling FROM city_targets
),
keys AS (
  SELECT DISTINCT city_id, iso2, city, {norm_sql('spelling')} AS place_norm
  FROM spellings WHERE spelling IS NOT NULL AND {norm_sql('spelling')} <> ''
),
labelled AS (
  SELECT location_id, iso2, coalesce(nullif(locality, ''), nullif(name, '')) AS label, location_ord
  FROM stations
),
matches AS (
  SELECT DISTINCT l.location_id, l.iso2, k.city_id, k.city, l.location_ord
  FROM labelled l JOIN keys k ON l.iso2 = k.iso2 AND {norm_sql('l.label')} = k.place_norm
  WHERE l.label IS NOT NULL AND k.city_id IN (SELECT city_id FROM selected)
),
city_sensor_rows AS (
  SELECT m.iso2, m.city, m.city_id, m.location_id, m.location_ord, s.sensor_id, s.sensor_ord,
         s.parameter.id AS parameter_id
  FROM matches m JOIN sensors s ON m.location_id = s.location_id
),
candidates AS (
  SELECT c.iso2, c.city, c.city_id, p.pollutant, c.location_id, c.location_ord, c.sensor_id, c.sensor_ord
  FROM city_sensor_rows c JOIN (VALUES ('pm25', 2), ('no2', 7)) p(pollutant, parameter_id)
    ON c.parameter_id = p.parameter_id
),
hours AS (
  SELECT sensor_id, count(DISTINCT hour_utc) AS hours FROM hourly_records
  WHERE {RANGE.format(col='hour_utc')} GROUP BY sensor_id
),
coverage_hours AS (
  SELECT c.*, CAST(coalesce(h.hours, 0) AS BIGINT) AS coverage
  FROM candidates c LEFT JOIN hours h ON c.sensor_id = h.sensor_id
),
first_rows AS (
  SELECT sensor_id, observed_count,
         row_number() OVER (PARTITION BY sensor_id ORDER BY hour_utc, ingested_at DESC, run_id DESC, record_ord) AS rn
  FROM hourly_records
  WHERE {RANGE.format(col='hour_utc')} AND sensor_id IN (SELECT sensor_id FROM candidates)
),
coverage_first AS (
  SELECT c.*, CAST(coalesce(f.observed_count, 0) AS BIGINT) AS coverage
  FROM candidates c LEFT JOIN (SELECT * FROM first_rows WHERE rn = 1) f ON c.sensor_id = f.sensor_id
),
winners AS (
  SELECT iso2, city, city_id, pollutant, sensor_id, coverage AS observed_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, pollutant
                                 ORDER BY coverage DESC, location_ord, sensor_ord, sensor_id) AS rn
    FROM coverage_hours) WHERE rn = 1
),
winners_first AS (
  SELECT iso2, city, city_id, pollutant, sensor_id, coverage AS observed_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, pollutant
                                 ORDER BY coverage DESC, location_ord, sensor_ord, sensor_id) AS rn
    FROM coverage_first) WHERE rn = 1
),
silver AS (
  SELECT sensor_id, hour_utc, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         observed_count, run_id, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, hour_utc
                                     ORDER BY ingested_at DESC, run_id DESC, record_ord DESC) AS rn
        FROM hourly_records) WHERE rn = 1
),
chosen AS (
  SELECT w.iso2, w.city, w.pollutant, s.sensor_id, s.hour_utc, s.value, s.observed_count
  FROM winners w JOIN silver s ON w.sensor_id = s.sensor_id
  WHERE {RANGE.format(col='s.hour_utc')}
),
valid AS (
  SELECT * FROM chosen WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0
)
"""

TOP_CITIES_SQL = CHAIN + "SELECT city_id, iso2, city, city_rank, city_pos FROM selected"

CITY_KEYS_SQL = CHAIN + "SELECT city_id, iso2, city, place_norm FROM keys"

RESOLVE_LOCALITY_SQL = CHAIN + "SELECT location_id, iso2, label, location_ord FROM labelled WHERE label IS NOT NULL"

MATCH_CITIES_SQL = CHAIN + "SELECT location_id, iso2, city_id, city, location_ord FROM matches"

CITIES_WITHOUT_LOCATIONS_SQL = CHAIN + """
SELECT iso2, city, iso2 || ':' || city AS status_key, 'WARN: no locations found in OpenAQ' AS status
FROM selected WHERE city_id NOT IN (SELECT city_id FROM matches)
"""

CITY_SENSORS_SQL = CHAIN + """
SELECT iso2, city, location_id, location_ord, sensor_id, sensor_ord, parameter_id FROM city_sensor_rows
"""

FILTER_POLLUTANT_SENSORS_SQL = CHAIN + """
SELECT iso2, city, pollutant, location_id, location_ord, sensor_id, sensor_ord FROM candidates
"""

STATION_INVENTORY_SQL = CHAIN + """
, grid AS (SELECT s.city_id, s.iso2, s.city, p.pollutant FROM selected s, (VALUES ('pm25'), ('no2')) p(pollutant))
SELECT g.iso2, g.city, g.pollutant,
       CAST((SELECT count(DISTINCT location_id) FROM matches m WHERE m.city_id = g.city_id) AS BIGINT) AS stations,
       CAST((SELECT count(DISTINCT sensor_id) FROM candidates c
             WHERE c.city_id = g.city_id AND c.pollutant = g.pollutant) AS BIGINT) AS sensors,
       CAST((SELECT count(DISTINCT c.sensor_id) FROM candidates c JOIN stations st ON c.location_id = st.location_id
             WHERE c.city_id = g.city_id AND c.pollutant = g.pollutant AND st.is_monitor) AS BIGINT) AS monitors
FROM grid g
"""

SENSOR_COVERAGE_HOURS_SQL = CHAIN + """
SELECT iso2, city, pollutant, sensor_id, location_ord, sensor_ord, coverage FROM coverage_hours
"""

SENSOR_COVERAGE_FIRST_RECORD_SQL = CHAIN + """
SELECT iso2, city, pollutant, sensor_id, location_ord, sensor_ord, coverage FROM coverage_first
"""

BEST_SENSOR_SQL = CHAIN + "SELECT iso2, city, pollutant, sensor_id, observed_hours FROM winners"

BEST_SENSOR_FIRST_RECORD_SQL = CHAIN + "SELECT iso2, city, pollutant, sensor_id, observed_hours FROM winners_first"

MISSING_POLLUTANTS_SQL = CHAIN + """
, located AS (SELECT DISTINCT iso2, city_id, city FROM matches)
SELECT l.iso2, l.city, p.pollutant, l.iso2 || ':' || l.city || '_' || p.pollutant AS status_key,
       'WARN: no sensor for parameter' AS status
FROM located l, (VALUES ('pm25'), ('no2')) p(pollutant)
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.city_id = l.city_id AND c.pollutant = p.pollutant)
"""

CHOSEN_MEASUREMENTS_SQL = CHAIN + "SELECT iso2, city, pollutant, sensor_id, hour_utc, value, observed_count FROM chosen"

FILTER_DATE_RANGE_SQL = f"""
SELECT sensor_id, hour_utc, value, observed_count, found, page, record_ord, run_id, ingested_at
FROM hourly_records WHERE {RANGE.format(col='hour_utc')}
"""

STATION_PROVIDER_COVERAGE_SQL = """
WITH st AS (
  SELECT location_id, iso2, coalesce(provider, 'unknown') AS provider, coalesce(is_monitor, false) AS is_monitor
  FROM stations
),
per_station AS (
  SELECT iso2, provider, count(*) AS stations, avg(CAST(is_monitor AS DOUBLE)) AS monitor_share FROM st GROUP BY 1, 2
),
sens AS (
  SELECT st.iso2, st.provider,
         count(DISTINCT s.sensor_id) FILTER (WHERE s.parameter.id = 2) AS pm25_sensors,
         count(DISTINCT s.sensor_id) FILTER (WHERE s.parameter.id = 7) AS no2_sensors
  FROM sensors s JOIN st ON s.location_id = st.location_id WHERE s.parameter.id IN (2, 7) GROUP BY 1, 2
)
SELECT p.iso2, p.provider, p.stations, p.monitor_share,
       CAST(coalesce(s.pm25_sensors, 0) AS BIGINT) AS pm25_sensors, CAST(coalesce(s.no2_sensors, 0) AS BIGINT) AS no2_sensors
FROM per_station p LEFT JOIN sens s ON p.iso2 = s.iso2 AND p.provider = s.provider
"""
