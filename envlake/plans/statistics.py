"""Eurostat jobs and the cross-source panel, one per function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envlake.functions.jsonstat import cube_envelopes as decode_envelopes
from envlake.operators import air_stats, association, burden, panel, silver, statistics
from envlake.plans.chain import AirChain
from envlake.sources.tables import Tables


def cube_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of every landed JSON-stat document."""
    return decode_envelopes(Tables(spark, data_dir).eurostat_cubes)


def _cells(t: Tables) -> DataFrame:
    return silver.silver_eurostat(t.eurostat_cubes)


def emissions_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly emissions per country, pollutant and unit with percent change."""
    t = Tables(spark, data_dir)
    return statistics.emissions_trends(_cells(t), t.countries)


def eu_total_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU-27 totals of count datasets against the sums of their member countries."""
    t = Tables(spark, data_dir)
    return statistics.eu_total_consistency(_cells(t), t.countries)


def regional_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """NUTS-2 regions against their own country's value."""
    t = Tables(spark, data_dir)
    return statistics.regional_indicators(_cells(t), t.countries)


def build_panel(chain: AirChain) -> DataFrame:
    t = chain.tables
    exposure = air_stats.country_year_exposure(chain.chosen)
    who = silver.silver_who(t.who_records, t.countries)
    ecdc = silver.silver_ecdc(t.ecdc_weekly, t.countries)
    emissions = statistics.emissions_trends(_cells(t), t.countries)
    return panel.country_year_panel(exposure, who, ecdc, emissions, t.countries)


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air exposure, WHO outcomes, COVID counts and emissions per EU country and year."""
    return build_panel(AirChain(spark, data_dir))


def air_health_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation, slope and pair count of exposures against outcomes over the panel."""
    return panel.air_health_correlation(build_panel(AirChain(spark, data_dir)))


def adjusted_health_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rates against emissions, income, inequality and poverty within EU countries."""
    t = Tables(spark, data_dir)
    return association.adjusted_health_association(_cells(t), t.countries)


def excess_respiratory_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths from respiratory diseases against their level before the pandemic, beside COVID deaths."""
    t = Tables(spark, data_dir)
    return burden.excess_respiratory_deaths(_cells(t), silver.silver_ecdc(t.ecdc_weekly, t.countries), t.countries)
