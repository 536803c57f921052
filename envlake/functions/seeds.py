"""Fixed parameters of the ingestion jobs.

These values define which data the jobs take: the pollutants and their API parameter ids, the
number of cities taken per country, the WHO indicator codes, the Eurostat dataset codes, the
study range and the texts of the run report.
"""

from __future__ import annotations

import datetime as dt

# Pollutants taken for each city, with the air-quality API's parameter id.
POLLUTANTS = {"pm25": 2, "no2": 7}

# Number of target cities per country, by ISO-2 code; every other country takes one.
CITY_LIMITS = {"DE": 3, "FR": 3, "IT": 2, "ES": 2, "PL": 2}
DEFAULT_CITY_LIMIT = 1

# WHO Global Health Observatory indicator codes fetched by the WHO job.
WHO_INDICATORS = [
    "AIR_10", "AIR_12", "AIR_15", "AIR_16", "AIR_35", "AIR_42", "AIR_46",
    "AIR_6", "AIR_60", "AIR_62", "MORT_500", "MORT_700", "TOTENV_3", "TOTENV_90",
]

# Eurostat dataset codes fetched by the Eurostat job.
EUROSTAT_DATASETS = [
    "hlth_cd_aro", "hlth_cd_asdr2", "env_air_emis", "env_ac_ainah_r2", "env_air_gge", "nama_10_pc",
    "ilc_di12", "ilc_li02", "edat_lfse_03", "hlth_silc_08", "ilc_lvho05a", "ilc_mdho06a",
]

# Eurostat datasets holding counts, whose member-country cells add up to the EU-27 total.
EUROSTAT_COUNT_DATASETS = ["hlth_cd_aro", "env_air_emis", "env_ac_ainah_r2", "env_air_gge"]

EU_AGGREGATE_GEO = "EU27_2020"

# Study range of the hourly series: half-open, UTC.
DATE_FROM = dt.datetime(2024, 1, 1)
DATE_TO = dt.datetime(2027, 1, 1)

# Page size of the air-quality API.
PAGE_SIZE = 1000

# Object key prefix of landed hourly pages.
HOURLY_KEY_PREFIX = "bronze/openaq/v3/eu27/"

# Texts of the air-quality run report.
STATUS_NO_LOCATIONS = "WARN: no locations found in OpenAQ"
STATUS_NO_SENSOR = "WARN: no sensor for parameter"

# Daily guideline levels for exceedance counts, in the units as landed.
GUIDELINE_LEVELS = {"pm25": 15.0, "no2": 25.0}

# Annual guideline levels (WHO 2021 air quality guidelines, annual means, in ug/m3).
ANNUAL_GUIDELINE_LEVELS = {"pm25": 5.0, "no2": 10.0}

# Sensor parameter ids the air-quality API lists.
KNOWN_PARAMETER_IDS = [1, 2, 3, 4, 6, 7, 19, 98, 100]

WHO_SPATIAL_TYPES = ["COUNTRY", "REGION", "WORLDBANKINCOMEGROUP", "GLOBAL"]
ECDC_INDICATORS = ["cases", "deaths"]

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8
