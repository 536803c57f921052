"""WHO and ECDC jobs, one per function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envlake.operators import health, silver
from envlake.sources.tables import Tables


def indicator_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each WHO indicator's current EU yearly records nested under its code."""
    t = Tables(spark, data_dir)
    return health.indicator_envelopes(t.who_records, t.countries)


def health_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change and long-run slope of each WHO series."""
    t = Tables(spark, data_dir)
    return health.health_trends(silver.silver_who(t.who_records, t.countries))


def who_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each WHO fact's value across snapshots."""
    return health.who_fact_history(Tables(spark, data_dir).who_records).select(
        "record_id", "indicator_code", "numeric_value", "valid_from", "valid_to", "is_current")


def weekly_covid_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly COVID counts per EU country with weekly change and four-week means."""
    t = Tables(spark, data_dir)
    return health.weekly_covid_trends(silver.silver_ecdc(t.ecdc_weekly, t.countries))


def ecdc_cumulative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose cumulative count disagrees with the running sum of weekly counts."""
    return health.ecdc_cumulative_check(Tables(spark, data_dir).ecdc_weekly)
