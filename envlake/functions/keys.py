"""Object keys of landed hourly pages, and parsing them back into columns.

A page of a sensor's hourly series is stored under
``bronze/openaq/v3/eu27/{ISO2}/{city_slug}/{pollutant}/sensor={id}/page={n}_{run_id}_{yyyyMMddTHHmmssZ}.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from envlake.functions import seeds

KEY = r"bronze/openaq/v3/eu27/([^/]+)/([^/]+)/([^/]+)/sensor=(\d+)/page=(\d+)_(.+)_(\d{8}T\d{6}Z)\.json"
KEY_PATTERN = f"^{KEY}$"


def hourly_object_key(iso2: Column, city_slug: Column, pollutant: Column, sensor_id: Column, page: Column,
                      run_id: Column, landed_at: Column, prefix: str = seeds.HOURLY_KEY_PREFIX) -> Column:
    stamp = F.date_format(landed_at, "yyyyMMdd'T'HHmmss'Z'")
    return F.concat(F.lit(prefix), iso2, F.lit("/"), city_slug, F.lit("/"), pollutant, F.lit("/sensor="),
                    sensor_id.cast("string"), F.lit("/page="), page.cast("string"), F.lit("_"), run_id, F.lit("_"),
                    stamp, F.lit(".json"))


def parse_hourly_object_key(key: Column) -> Column:
    """struct(iso2, city_slug, pollutant, sensor_id, page, run_id, landed_at) of a page key.

    The run id may itself hold underscores: the timestamp is matched last, the run id takes
    everything between the page number and it."""
    def part(i: int) -> Column:
        return F.regexp_extract(key, KEY_PATTERN, i)

    return F.struct(
        part(1).alias("iso2"), part(2).alias("city_slug"), part(3).alias("pollutant"),
        part(4).try_cast("bigint").alias("sensor_id"), part(5).try_cast("int").alias("page"), part(6).alias("run_id"),
        F.try_to_timestamp(part(7), F.lit("yyyyMMdd'T'HHmmss'Z'")).alias("landed_at"),
    )
