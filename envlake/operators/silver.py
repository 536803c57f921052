"""Silver tables: one typed, deduplicated row per natural key, latest delivery winning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.functions.jsonstat import cube_cells, has_cube_shape, is_json
from envlake.functions.weeks import iso_week_monday
from envlake.operators.common import broadcast_if_small, in_range, latest_run, latest_run_overall, nan_to_null

SILVER_AIR_COLUMNS = ["sensor_id", "hour_utc", "value", "observed_count", "run_id", "ingested_at"]


def filter_date_range(hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                      date_to: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Hourly records with ``date_from <= hour_utc < date_to``; the filter reaches the scan."""
    return hourly.where(in_range("hour_utc", date_from, date_to))


def silver_air_quality(hourly: DataFrame, *of_hour: str) -> DataFrame:
    """One row per (sensor_id, hour_utc): the record with the largest ingested_at, run_id, record_ord.

    An aggregate of ``max(struct(...))`` instead of a ranking window: partial aggregation folds
    the re-deliveries of a sensor-hour before the shuffle, so a sensor reloaded by every run
    costs no more than its distinct hours. NaN values become null. Columns `of_hour`, such as the
    month, depend on sensor and hour only and come first in the result; records dealt out by them are not shuffled again.
    """
    latest = F.max(F.struct(
        "ingested_at", "run_id", "record_ord",
        nan_to_null("value").alias("value"), F.col("observed_count"),
    )).alias("w")
    return (
        hourly.groupBy(*of_hour, "sensor_id", "hour_utc").agg(latest)
        .select(*of_hour, "sensor_id", "hour_utc", "w.value", "w.observed_count", "w.run_id", "w.ingested_at")
    )


def filter_eu_yearly(who: DataFrame, countries: DataFrame) -> DataFrame:
    """WHO records whose spatial_dim is an EU member's ISO-3 code and time_dim_type is 'YEAR'."""
    eu = countries.where(F.col("eu_member")).select(F.col("iso3").alias("spatial_dim"), "iso2")
    return (
        who.where(F.col("time_dim_type") == "YEAR")
        .join(broadcast_if_small(eu), "spatial_dim")
    )


def who_breakdown():
    return F.coalesce(F.nullif(F.concat_ws("|", "dim1", "dim2"), F.lit("")), F.lit("ALL"))


def silver_who(who: DataFrame, countries: DataFrame) -> DataFrame:
    """Typed WHO facts of each indicator's latest run, EU yearly, keyed by indicator, country,
    year and breakdown; a key with several rows keeps the largest record_id."""
    current = latest_run(who, ["indicator_code"])
    kept = filter_eu_yearly(current, countries)
    best = F.max(F.struct("record_id", "numeric_value", "low", "high")).alias("w")
    return (
        kept.withColumn("breakdown", who_breakdown())
        .groupBy("indicator_code", "iso2", F.col("time_dim").alias("year"), "breakdown").agg(best)
        .select("indicator_code", "iso2", "year", "breakdown",
                F.col("w.numeric_value").alias("value"), "w.low", "w.high")
    )


def silver_ecdc(ecdc: DataFrame, countries: DataFrame) -> DataFrame:
    """EU weekly cases and deaths of the latest run, one row per country and ISO week start."""
    eu = countries.where(F.col("eu_member")).select(F.col("iso3").alias("country_code"), "iso2")
    current = latest_run_overall(ecdc)
    ind = F.lower(F.trim("indicator"))
    rows = (
        current.join(broadcast_if_small(eu), "country_code")
        .withColumn("ind", ind)
        .where(F.col("ind").isin(*seeds.ECDC_INDICATORS))
        .withColumn("week_start", iso_week_monday(F.col("year_week")))
        .where(F.col("week_start").isNotNull())
    )
    return (
        rows.groupBy("iso2", "week_start")
        .agg(
            F.max(F.when(F.col("ind") == "cases", F.col("weekly_count"))).alias("cases"),
            F.max(F.when(F.col("ind") == "deaths", F.col("weekly_count"))).alias("deaths"),
        )
    )


def latest_valid_cubes(cubes: DataFrame) -> DataFrame:
    """Per dataset, the payload of its latest run that parses as JSON and has a cube's shape."""
    valid = cubes.where(is_json() & has_cube_shape())
    return latest_run(valid, ["dataset"])


def silver_eurostat(cubes: DataFrame) -> DataFrame:
    """One row per cell with a numeric value of each dataset's latest valid JSON-stat cube."""
    return cube_cells(latest_valid_cubes(cubes))


def quarantined_cubes(cubes: DataFrame) -> DataFrame:
    """Landed cubes whose payload is not valid JSON or no cube, kept aside with their reason."""
    return (
        cubes.where(~is_json() | ~has_cube_shape())
        .select("run_id", "dataset", "ingested_at",
                F.when(is_json(), "bad_shape").otherwise("invalid_json").alias("reason"), "payload")
    )
