"""Landing reports over the raw hourly records, one job per function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envlake.operators import lineage
from envlake.sources.tables import Tables


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sensors, sensor-hours, hour span and repeats of each landed run."""
    return lineage.run_summary(Tables(spark, data_dir).hourly_records)


def page_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed series with missing pages, record-position holes or repeated records."""
    return lineage.page_integrity(Tables(spark, data_dir).hourly_records)


def records_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed against landed record counts per run and sensor."""
    return lineage.records_per_sensor(Tables(spark, data_dir).hourly_records)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-hours first delivered more than 15 days late, per run."""
    return lineage.late_arrivals(Tables(spark, data_dir).hourly_records)


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-hours whose value was revised between deliveries."""
    return lineage.value_revisions(Tables(spark, data_dir).hourly_records)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest hour and delivery per sensor and its lag behind the newest run."""
    return lineage.data_freshness(Tables(spark, data_dir).hourly_records)


def approx_coverage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hours in the study range per reporting sensor."""
    return lineage.approx_coverage_hours(Tables(spark, data_dir).hourly_records)
