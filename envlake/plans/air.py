"""Jobs that select cities, match stations and choose one sensor per city and pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envlake.operators import places, sensors, silver
from envlake.plans.chain import AirChain
from envlake.sources.tables import Tables


def normalize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct place label of stations and target cities with its match key and slug."""
    t = Tables(spark, data_dir)
    return places.normalize_places(t.stations, t.city_targets).select("label", "place_norm", "slug")


def city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct match keys of every target city (name and aliases)."""
    return places.city_keys(Tables(spark, data_dir).city_targets).select("city_id", "iso2", "city", "place_norm")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target cities taken per country under the per-country caps."""
    return AirChain(spark, data_dir).selected


def resolve_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place label of every station: locality, else name."""
    return places.resolve_locality(Tables(spark, data_dir).stations)


def match_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations assigned to the selected target city whose key equals their label's key."""
    return AirChain(spark, data_dir).matches


def cities_without_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected cities that no station matches, with their run-report status."""
    c = AirChain(spark, data_dir)
    return places.cities_without_locations(c.selected, c.matches)


def city_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched stations expanded to their sensors."""
    return AirChain(spark, data_dir).city_sensor_rows.select(
        "iso2", "city", "location_id", "location_ord", "sensor_id", "sensor_ord", "parameter_id")


def filter_pollutant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """City sensors of the wanted pollutants (pm25, no2)."""
    return AirChain(spark, data_dir).candidates.select(
        "iso2", "city", "pollutant", "location_id", "location_ord", "sensor_id", "sensor_ord")


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched stations, candidate sensors and monitors per selected city and pollutant."""
    c = AirChain(spark, data_dir)
    return sensors.station_inventory(c.selected, c.matches, c.candidates, c.tables.stations)


def sensor_coverage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours in the study range per candidate sensor."""
    return AirChain(spark, data_dir).coverage_hours.select(*sensors.CANDIDATE_COLUMNS, "coverage")


def sensor_coverage_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed count of each candidate's first record in the study range."""
    return AirChain(spark, data_dir).coverage_first_record.select(*sensors.CANDIDATE_COLUMNS, "coverage")


def best_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected city and pollutant, the candidate with the most distinct hours."""
    return AirChain(spark, data_dir).winners.select("iso2", "city", "pollutant", "sensor_id", "observed_hours")


def best_sensor_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected city and pollutant, the candidate the ingestion job picks."""
    return AirChain(spark, data_dir).winners_first_record.select(
        "iso2", "city", "pollutant", "sensor_id", "observed_hours")


def missing_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located cities without a sensor for a wanted pollutant."""
    c = AirChain(spark, data_dir)
    return sensors.missing_pollutants(c.matches, c.candidates)


def chosen_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning sensors' deduplicated hourly series in the study range."""
    return AirChain(spark, data_dir).chosen


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records of the study range, unchanged."""
    return silver.filter_date_range(Tables(spark, data_dir).hourly_records)


def station_provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, monitor-grade share and PM2.5/NO2 sensors per country and provider."""
    t = Tables(spark, data_dir)
    return sensors.station_provider_coverage(t.stations, t.sensors)
