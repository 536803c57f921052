"""Eurostat cells: geographic filters, emissions trends, EU-total and regional comparisons.

Cells carry their non-geo, non-time codes as a ``dims`` map. Maps cannot be compared, so joins
and groupings use ``dims_key``, the JSON text of the map's entries sorted by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.common import broadcast_if_small


def dims_key(col: str = "dims") -> Column:
    return F.to_json(F.array_sort(F.map_entries(F.col(col))))


def filter_geo(cells: DataFrame, geos: list[str] | None = None) -> DataFrame:
    """Cells of the listed geo codes only (the EU-27 aggregate by default)."""
    return cells.where(F.col("geo").isin(*(geos or [seeds.EU_AGGREGATE_GEO])))


def _geo_countries(countries: DataFrame) -> DataFrame:
    return countries.where(F.col("eurostat_geo").isNotNull()).select(
        F.col("eurostat_geo").alias("geo"), "iso2", "eu_member")


def emissions_trends(cells: DataFrame, countries: DataFrame, dataset: str = "env_air_emis") -> DataFrame:
    """Yearly emissions per country, pollutant and unit with percent change from the year before."""
    rows = (
        cells.where(F.col("dataset") == dataset)
        .join(broadcast_if_small(_geo_countries(countries)), "geo")
        .select("iso2", F.col("dims")["airpol"].alias("airpol"), F.col("dims")["unit"].alias("unit"),
                F.col("period").cast("int").alias("year"), "value")
    )
    prior = rows.select("iso2", "airpol", "unit", (F.col("year") + 1).alias("year"), F.col("value").alias("prior"))
    return (
        rows.join(prior, ["iso2", "airpol", "unit", "year"], "left")
        .select("iso2", "airpol", "unit", "year", "value",
                F.when(F.col("prior") != 0, 100 * (F.col("value") - F.col("prior")) / F.col("prior")).alias("pct_change"))
    )


def eu_total_consistency(cells: DataFrame, countries: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """EU-27 cells of count datasets against the sum of their member-country cells."""
    datasets = seeds.EUROSTAT_COUNT_DATASETS if datasets is None else datasets
    scoped = cells.where(F.col("dataset").isin(*datasets)).withColumn("dk", dims_key())
    members = _geo_countries(countries).where(F.col("eu_member")).select("geo")
    country_sums = (
        scoped.join(broadcast_if_small(members), "geo")
        .groupBy("dataset", "period", "dk")
        .agg(F.sum("value").alias("country_sum"), F.count("*").alias("countries_present"))
    )
    eu = scoped.where(F.col("geo") == seeds.EU_AGGREGATE_GEO).select(
        "dataset", "period", "dk", "dims", F.col("value").alias("eu_value"))
    return (
        eu.join(country_sums, ["dataset", "period", "dk"], "left")
        .select("dataset", "period", "dims", "eu_value", "country_sum",
                F.coalesce("countries_present", F.lit(0)).cast("bigint").alias("countries_present"),
                F.when(F.col("eu_value") != 0, (F.col("country_sum") - F.col("eu_value")) / F.col("eu_value"))
                .alias("rel_diff"))
    )


def regional_indicators(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """NUTS-2 region cells next to their own country's cell of the same dataset, period and dims."""
    geo_c = broadcast_if_small(_geo_countries(countries).select(F.col("geo").alias("country_geo"), "iso2"))
    keyed = cells.withColumn("dk", dims_key())
    regions = (keyed.where(F.length("geo") == 4)
               .withColumn("country_geo", F.substring("geo", 1, 2))
               .join(geo_c, "country_geo"))
    country_cells = keyed.select("dataset", "period", "dk", F.col("geo").alias("country_geo"),
                                 F.col("value").alias("country_value"))
    return (
        regions.join(country_cells, ["dataset", "period", "dk", "country_geo"])
        .select("dataset", "iso2", F.col("geo").alias("region"), "period", "dims",
                F.col("value").alias("region_value"), "country_value",
                F.when(F.col("country_value") != 0, F.col("value") / F.col("country_value")).alias("ratio"))
    )
