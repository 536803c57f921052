"""Gold analyses of the chosen city series, one job per function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envlake.operators import air_stats, burden, forecast, silver
from envlake.operators.silver import silver_air_quality
from envlake.operators.sensors import candidate_records
from envlake.plans.chain import AirChain


def air_quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics and month-on-month change per selected city and pollutant."""
    return air_stats.monthly_trends(AirChain(spark, data_dir).chosen)


def air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and valid hours per selected city and pollutant."""
    return air_stats.daily_means(AirChain(spark, data_dir).chosen)


def air_quality_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean, maximum and valid hours per selected city and pollutant."""
    return air_stats.annual_means(AirChain(spark, data_dir).chosen)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean by UTC hour of day per selected city and pollutant."""
    return air_stats.diurnal_profile(AirChain(spark, data_dir).chosen)


def country_year_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of the chosen series per country and pollutant."""
    return air_stats.country_year_exposure(AirChain(spark, data_dir).chosen)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid hours per winner and calendar month of the study range."""
    c = AirChain(spark, data_dir)
    return air_stats.monthly_completeness(c.winners, c.chosen, c.date_from, c.date_to)


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten cities per year by annual mean PM2.5 among series with 720 valid hours or more."""
    return air_stats.most_polluted_cities(air_stats.annual_means(AirChain(spark, data_dir).chosen))


def guideline_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid days and days above the guideline level per city, pollutant and year."""
    return air_stats.guideline_exceedance_days(AirChain(spark, data_dir).chosen)


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p98 of hourly values per selected city and pollutant."""
    return air_stats.approx_percentiles(AirChain(spark, data_dir).chosen)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of six or more hours without a valid value inside each chosen series."""
    return air_stats.sensor_outages(AirChain(spark, data_dir).chosen)


def sigma_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values removed by iterated three-sigma clipping per chosen series."""
    return air_stats.sigma_clip_outliers(AirChain(spark, data_dir).chosen)


def hourly_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of each chosen series between its first and last valid hour, gaps filled
    from the city's other sensors or the series' seasonal pattern."""
    c = AirChain(spark, data_dir).with_stored_hours()
    nb = c.hourly.join(c.candidates.select("sensor_id", "iso2", "city", "pollutant"), "sensor_id")
    return air_stats.hourly_gap_imputation(c.chosen, nb.select("iso2", "city", "pollutant", "sensor_id",
                                                               "hour_utc", "value"))


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of each city's chosen sensor with the other candidate sensors over common hours."""
    c = AirChain(spark, data_dir).with_stored_hours()
    others = c.hourly.join(c.candidates.select("sensor_id", "iso2", "city", "pollutant"), "sensor_id")
    return air_stats.sensor_agreement(c.chosen, others.select("iso2", "city", "pollutant", "sensor_id", "hour_utc", "value"))


def pollutant_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly correlation of PM2.5 and NO2 per city over the hours both chosen series report."""
    return air_stats.pollutant_coupling(AirChain(spark, data_dir).chosen)


def annual_guideline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean per city and pollutant against the annual guideline level, with data capture."""
    return air_stats.annual_guideline_compliance(AirChain(spark, data_dir).chosen)


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days above the daily guideline level per city and pollutant."""
    return air_stats.exceedance_episodes(AirChain(spark, data_dir).chosen)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the last fifth of each series' days and of the day after, from earlier days only."""
    return forecast.next_day_forecasts(air_stats.daily_means(AirChain(spark, data_dir).chosen))


def provider_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-cost against reference-grade sensors over the hours that both kinds report."""
    c = AirChain(spark, data_dir)
    kinds = c.candidates.join(c.tables.stations.select("location_id", "is_monitor"), "location_id")
    return air_stats.provider_bias(kinds, silver_air_quality(candidate_records(c.hourly, c.candidates, c.date_from, c.date_to)))


def air_quality_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each selected city's air gets better or worse, seasons taken out."""
    return air_stats.air_quality_direction(air_stats.monthly_trends(AirChain(spark, data_dir).chosen))


def attributable_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per country and year due to fine particles above the guideline level."""
    c = AirChain(spark, data_dir)
    return burden.attributable_deaths(air_stats.country_year_exposure(c.chosen), silver.silver_who(c.tables.who_records, c.tables.countries))
