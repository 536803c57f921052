"""The EU country-year panel across sources and the exposure-outcome correlations over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.operators.common import broadcast_if_small

PANEL_METRICS = ["pm25_mean", "no2_mean", "air_42", "air_46", "covid_cases", "covid_deaths", "pm25_emissions"]
EXPOSURES = ["pm25_mean", "no2_mean", "pm25_emissions"]
OUTCOMES = ["air_42", "air_46", "covid_deaths"]


def _metric_rows(df: DataFrame, metric: str, value: str) -> DataFrame:
    cols = [F.col("iso2"), F.col("year").cast("int").alias("year")]
    for m in PANEL_METRICS:
        typ = "bigint" if m.startswith("covid") else "double"
        src = F.col(value) if m == metric else F.lit(None)
        cols.append(src.cast(typ).alias(m))
    return df.select(*cols)


def country_year_panel(exposure: DataFrame, who: DataFrame, ecdc: DataFrame, emissions: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """One row per EU country and year present in any source, the sources side by side.

    Written as a union of per-source rows and one aggregate by (iso2, year) instead of a chain
    of full outer joins: one shuffle, and every source contributes at most one value per metric.
    """
    covid = (ecdc.groupBy("iso2", F.year("week_start").alias("year"))
             .agg(F.sum("cases").alias("covid_cases"), F.sum("deaths").alias("covid_deaths")))
    parts = [
        _metric_rows(exposure.where(F.col("pollutant") == "pm25"), "pm25_mean", "mean"),
        _metric_rows(exposure.where(F.col("pollutant") == "no2"), "no2_mean", "mean"),
        _metric_rows(who.where((F.col("indicator_code") == "AIR_42") & (F.col("breakdown") == "ALL")), "air_42", "value"),
        _metric_rows(who.where((F.col("indicator_code") == "AIR_46") & (F.col("breakdown") == "SEX_BTSX")), "air_46", "value"),
        _metric_rows(covid, "covid_cases", "covid_cases"),
        _metric_rows(covid, "covid_deaths", "covid_deaths"),
        _metric_rows(emissions.where((F.col("airpol") == "PM2_5") & (F.col("unit") == "T")), "pm25_emissions", "value"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    eu = countries.where(F.col("eu_member")).select("iso2")
    return (rows.join(broadcast_if_small(eu), "iso2", "left_semi")
            .groupBy("iso2", "year").agg(*[F.max(m).alias(m) for m in PANEL_METRICS]))


def air_health_correlation(panel: DataFrame, xs: list[str] | None = None, ys: list[str] | None = None) -> DataFrame:
    """Pearson r, least-squares slope and pair count of each exposure against each outcome.

    Panel rows are unpivoted into (x, y) pairs and reduced by one aggregate per pair; r and
    slope are null with fewer than two pairs or a zero spread, never an error.
    """
    xs, ys = xs or EXPOSURES, ys or OUTCOMES
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.col(x).cast("double").alias("xv"), F.lit(y).alias("y"),
                 F.col(y).cast("double").alias("yv"))
        for x in xs for y in ys]))
    long = panel.select(pairs.alias("p")).select("p.*")
    both = F.col("xv").isNotNull() & F.col("yv").isNotNull()
    xv, yv = F.when(both, F.col("xv")), F.when(both, F.col("yv"))
    agg = long.groupBy("x", "y").agg(
        F.count_if(both).alias("pairs"), F.covar_samp(xv, yv).alias("cov"),
        F.stddev_samp(xv).alias("sx"), F.stddev_samp(yv).alias("sy"), F.var_samp(xv).alias("vx"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return agg.select(
        "x", "y", "pairs",
        F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("r"),
        F.when(ok, F.col("cov") / F.col("vx")).alias("slope"),
    )
