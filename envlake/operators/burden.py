"""The health burden beside the air: deaths due to fine particles, and excess deaths from respiratory diseases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.common import broadcast_if_small

# Relative risk of death per 10 units of PM2.5, with its bounds (WHO 2021 air quality guidelines).
RELATIVE_RISK = {"attributable": 1.08, "attributable_low": 1.06, "attributable_high": 1.09}
BASE_YEARS = (2016, 2019)


def attributable_deaths(exposure: DataFrame, who: DataFrame, guideline: float = seeds.ANNUAL_GUIDELINE_LEVELS["pm25"],
                        risk: dict[str, float] | None = None, indicator: str = "MORT_500") -> DataFrame:
    """Deaths per country and year due to PM2.5 above the guideline, from the newest death count up to that year.

    `exposure` has a country's yearly means per pollutant, `who` the typed WHO facts. Without a death count the row
    stays, with nulls."""
    counts = who.where((F.col("indicator_code") == indicator) & (F.col("breakdown") == "ALL") & F.col("value").isNotNull() & ~F.isnan("value"))
    # At most one count per year: a country's list is short.
    years = counts.groupBy("iso2").agg(F.collect_list(F.struct(F.col("year").alias("deaths_year"), F.col("value").alias("deaths"))).alias("counts"))
    rows = exposure.where("pollutant = 'pm25'").select("iso2", F.col("year").cast("int").alias("year"), F.col("mean").alias("pm25_mean"))
    newest = F.array_max(F.filter("counts", lambda count: count["deaths_year"] <= F.col("year")))
    found = rows.join(broadcast_if_small(years), "iso2", "left").withColumn("newest", newest)
    excess = F.greatest(F.col("pm25_mean") - guideline, F.lit(0.0))
    fraction: dict[str, Column] = {name: 1 - F.pow(F.lit(rate), -excess / 10) for name, rate in (risk or RELATIVE_RISK).items()}
    return found.select("iso2", "year", "pm25_mean", "newest.deaths_year", "newest.deaths", fraction["attributable"].alias("fraction"),
                        *[(F.col("newest.deaths") * share).alias(name) for name, share in fraction.items()])


def excess_respiratory_deaths(cells: DataFrame, ecdc: DataFrame, countries: DataFrame, base: tuple[int, int] = BASE_YEARS) -> DataFrame:
    """Deaths from respiratory diseases per EU country and year since the base years, against their mean in those, with
    the COVID deaths reported for the year."""
    eu = countries.where("eu_member").select(F.col("eurostat_geo").alias("geo"), "iso2")
    codes = F.array_sort(F.map_entries("dims")) == F.expr(
        "array(named_struct('key', 'freq', 'value', 'A'), named_struct('key', 'icd10', 'value', 'J00-J99'), named_struct('key', 'unit', 'value', 'NR'))")
    deaths = (cells.where((F.col("dataset") == "hlth_cd_aro") & codes & F.col("period").rlike(r"^\d{4}$"))
              .join(broadcast_if_small(eu), "geo").select("iso2", F.col("period").try_cast("int").alias("year"), F.col("value").alias("deaths")))
    expected = deaths.where(F.col("year").between(*base)).groupBy("iso2").agg(F.avg("deaths").alias("expected"))
    covid = ecdc.groupBy("iso2", F.year("week_start").alias("year")).agg(F.sum("deaths").alias("covid_deaths"))
    excess = F.col("deaths") - F.col("expected")
    return (deaths.where(F.col("year") > base[1]).join(expected, "iso2", "left").join(covid, ["iso2", "year"], "left")
            .select("iso2", "year", "deaths", "expected", excess.alias("excess"),
                    F.when(F.col("expected") != 0, 100 * excess / F.col("expected")).alias("excess_pct"), "covid_deaths"))
