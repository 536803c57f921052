"""From matched stations to candidate sensors, their coverage, and the chosen sensor per city.

Coverage has two modes. ``hours`` counts the distinct hours a sensor has records for in the
study range. ``first_record`` reads the observed count of the sensor's first record in range,
which is the rule the ingestion job applies when it probes the API with a one-record page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.common import HOUR_NUMBER, broadcast_if_small, distinct_numbers, in_range, pollutant_seed
from envlake.operators.silver import silver_air_quality

CANDIDATE_COLUMNS = ["iso2", "city", "pollutant", "sensor_id", "location_ord", "sensor_ord"]


def city_sensors(matches: DataFrame, sensors: DataFrame) -> DataFrame:
    """Matched stations expanded to their listed sensors, with both listing ordinals."""
    return (
        matches.join(sensors, "location_id")
        .select("iso2", "city", "city_id", "location_id", "location_ord", "sensor_id", "sensor_ord",
                F.col("parameter.id").alias("parameter_id"))
    )


def filter_pollutant_sensors(city_sensor_rows: DataFrame, pollutants: dict[str, int] | None = None) -> DataFrame:
    """City sensors of a wanted pollutant, by parameter id only; a null id drops the row."""
    seed = pollutant_seed(city_sensor_rows.sparkSession, seeds.POLLUTANTS if pollutants is None else pollutants)
    return (
        city_sensor_rows.join(F.broadcast(seed), "parameter_id")
        .select("iso2", "city", "city_id", "pollutant", "location_id", "location_ord", "sensor_id", "sensor_ord")
    )


def candidate_records(hourly: DataFrame, candidates: DataFrame, date_from: dt.datetime,
                      date_to: dt.datetime) -> DataFrame:
    """Hourly rows of candidate sensors in range: a range filter pushed to the scan plus a
    semi-join on the candidates' ids."""
    ids = broadcast_if_small(candidates.select("sensor_id").distinct())
    return hourly.where(in_range("hour_utc", date_from, date_to)).join(ids, "sensor_id", "left_semi")


def sensor_coverage_hours(candidates: DataFrame, hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                          date_to: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Distinct hours in range per candidate sensor, 0 when it has none.

    Hours are counted as bits, so a sensor whose hours are re-delivered by every run is folded map-side.
    """
    hours = (
        distinct_numbers(candidate_records(hourly, candidates, date_from, date_to), ["sensor_id"], HOUR_NUMBER)
        .groupBy("sensor_id").agg(F.sum("_n").alias("hours"))
    )
    return (
        candidates.join(hours, "sensor_id", "left")
        .withColumn("coverage", F.coalesce("hours", F.lit(0)).cast("bigint"))
        .drop("hours")
    )


def first_hour_records(rows: DataFrame, bound: int | None = None) -> DataFrame:
    """The records at each sensor's smallest hour_utc; `bound`, when known, limits the number of sensors.

    The hours are found by a hash aggregate, so that only these few records are sorted by what comes after."""
    hours = rows.groupBy("sensor_id").agg(F.min("hour_utc").alias("hour_utc"))
    return rows.join(broadcast_if_small(hours, bound=bound), ["sensor_id", "hour_utc"], "left_semi")


def sensor_coverage_first_record(candidates: DataFrame, hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                                 date_to: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Observed count of each candidate's first record in range, null read as 0, 0 when none.

    The first record is at the smallest hour_utc; among rows at that hour the latest
    ingested_at, then the greatest run_id, then the smallest record_ord.
    """
    rows = candidate_records(hourly, candidates, date_from, date_to)
    first = (
        first_hour_records(rows, bound=candidates.count()).groupBy("sensor_id")
        .agg(F.max(F.struct("ingested_at", "run_id", (-F.col("record_ord")).alias("neg_ord"), "observed_count")).alias("w"))
        .select("sensor_id", F.coalesce("w.observed_count", F.lit(0)).alias("first_count"))
    )
    return (
        candidates.join(first, "sensor_id", "left")
        .withColumn("coverage", F.coalesce("first_count", F.lit(0)).cast("bigint"))
        .drop("first_count")
    )


def pick_best_sensor(coverage: DataFrame) -> DataFrame:
    """Per (city, pollutant): highest coverage, then smallest location_ord, sensor_ord, sensor_id.

    Written as ``min(struct(-coverage, ...))`` in one hash aggregate: no sort of a whole city.
    A winner with coverage 0 is still chosen.
    """
    best = F.min(F.struct((-F.col("coverage")).alias("neg_cov"), "location_ord", "sensor_ord", "sensor_id",
                          "coverage")).alias("w")
    return (
        coverage.groupBy("iso2", "city_id", "city", "pollutant").agg(best)
        .select("iso2", "city_id", "city", "pollutant", F.col("w.sensor_id").alias("sensor_id"),
                F.col("w.coverage").alias("observed_hours"))
    )


def missing_pollutants(matches: DataFrame, candidates: DataFrame,
                       pollutants: dict[str, int] | None = None) -> DataFrame:
    """Located cities without any candidate sensor for a wanted pollutant."""
    names = list((seeds.POLLUTANTS if pollutants is None else pollutants).keys())
    located = matches.select("iso2", "city_id", "city").distinct()
    grid = located.withColumn("pollutant", F.explode(F.array(*[F.lit(p) for p in names])))
    return (
        grid.join(candidates.select("city_id", "pollutant").distinct(), ["city_id", "pollutant"], "left_anti")
        .select(
            "iso2", "city", "pollutant",
            F.concat(F.col("iso2"), F.lit(":"), F.col("city"), F.lit("_"), F.col("pollutant")).alias("status_key"),
            F.lit(seeds.STATUS_NO_SENSOR).alias("status"),
        )
    )


def station_inventory(selected: DataFrame, matches: DataFrame, candidates: DataFrame, stations: DataFrame,
                      pollutants: dict[str, int] | None = None) -> DataFrame:
    """Matched stations, candidate sensors and monitor-grade sensors per selected city and
    pollutant; zeros where nothing matches."""
    names = list((seeds.POLLUTANTS if pollutants is None else pollutants).keys())
    grid = selected.select("city_id", "iso2", "city").withColumn(
        "pollutant", F.explode(F.array(*[F.lit(p) for p in names])))
    n_stations = matches.groupBy("city_id").agg(F.count_distinct("location_id").alias("stations"))
    monitor = stations.select("location_id", F.coalesce("is_monitor", F.lit(False)).alias("is_monitor"))
    n_sensors = (
        candidates.join(monitor, "location_id", "left")
        .groupBy("city_id", "pollutant")
        .agg(F.count_distinct("sensor_id").alias("sensors"),
             F.count_distinct(F.when(F.col("is_monitor"), F.col("sensor_id"))).alias("monitors"))
    )
    return (
        grid.join(n_stations, "city_id", "left").join(n_sensors, ["city_id", "pollutant"], "left")
        .select("iso2", "city", "pollutant",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stations", "sensors", "monitors")])
    )


def chosen_measurements(winners: DataFrame, hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                        date_to: dt.datetime = seeds.DATE_TO, bound: int | None = None) -> DataFrame:
    """The silver rows of each winning sensor in range, tagged with its city and pollutant.

    Winners hold at most one row per selected city and pollutant (``bound``, when known, saves
    counting them), so they are broadcast; the records are reduced to winners before the per-hour
    deduplication.
    """
    tags = broadcast_if_small(winners.select("sensor_id", "iso2", "city", "pollutant"), bound=bound)
    ids = tags.select("sensor_id").distinct()
    rows = hourly.where(in_range("hour_utc", date_from, date_to)).join(ids, "sensor_id", "left_semi")
    return (
        silver_air_quality(rows).join(tags, "sensor_id")
        .select("iso2", "city", "pollutant", "sensor_id", "hour_utc", "value", "observed_count")
    )


def station_provider_coverage(stations: DataFrame, sensor_rows: DataFrame,
                              pollutants: dict[str, int] | None = None) -> DataFrame:
    """Per country and provider: listed stations, the share that are reference-grade monitors,
    and the sensors of each wanted pollutant on them (all listed stations, matched or not)."""
    seed = pollutant_seed(stations.sparkSession, seeds.POLLUTANTS if pollutants is None else pollutants)
    provider = F.coalesce("provider", F.lit("unknown")).alias("provider")
    st = stations.select("location_id", "iso2", provider, F.coalesce("is_monitor", F.lit(False)).alias("is_monitor"))
    per_station = st.groupBy("iso2", "provider").agg(
        F.count("*").alias("stations"), F.avg(F.col("is_monitor").cast("double")).alias("monitor_share"))
    sens = (sensor_rows.select("location_id", "sensor_id", F.col("parameter.id").alias("parameter_id"))
            .join(F.broadcast(seed), "parameter_id").join(st, "location_id")
            .groupBy("iso2", "provider")
            .pivot("pollutant", list((seeds.POLLUTANTS if pollutants is None else pollutants).keys()))
            .agg(F.count_distinct("sensor_id")))
    names = list((seeds.POLLUTANTS if pollutants is None else pollutants).keys())
    return per_station.join(sens, ["iso2", "provider"], "left").select(
        "iso2", "provider", "stations", "monitor_share",
        *[F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(f"{p}_sensors") for p in names])
