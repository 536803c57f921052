"""Statistics over the chosen city series (gold layer of the air-quality data).

Every series here is the deduplicated hourly series of one winning sensor in the study range, so
it holds at most one row per hour of the range. Windows and grouped-map functions partitioned
by series are therefore bounded by the length of the range, whatever the size of the raw data.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.functions.tasks import ship_by_value
from envlake.operators.common import broadcast_if_small, ts_lit, valid_value

ship_by_value(__name__)

SERIES = ["iso2", "city", "pollutant"]


def valid_series(chosen: DataFrame) -> DataFrame:
    """Chosen hourly rows with a usable value (not null, not NaN, at least 0)."""
    return chosen.where(valid_value("value"))


def _summary(df: DataFrame, keys: list[str | Column], with_min: bool = True) -> DataFrame:
    aggs = [F.avg("value").alias("mean")]
    if with_min:
        aggs.append(F.min("value").alias("min_value"))
    aggs += [F.max("value").alias("max_value"), F.count("value").alias("hours")]
    return df.groupBy(*keys).agg(*aggs)


def monthly_trends(chosen: DataFrame) -> DataFrame:
    """Monthly mean, min, max and hours per series, and the change from the previous calendar
    month (null when that month has no row)."""
    monthly = _summary(valid_series(chosen), [*SERIES, F.trunc("hour_utc", "month").alias("month")])
    w = Window.partitionBy(*SERIES).orderBy("month")
    prev_month, prev_mean = F.lag("month").over(w), F.lag("mean").over(w)
    return monthly.select(
        *SERIES, "month", "mean", "min_value", "max_value", "hours",
        F.when(prev_month == F.add_months("month", -1), F.col("mean") - prev_mean).alias("change"),
    )


def daily_means(chosen: DataFrame) -> DataFrame:
    """Daily mean and valid-hour count per series (UTC days)."""
    return (valid_series(chosen).groupBy(*SERIES, F.to_date("hour_utc").alias("day"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("hours")))


def annual_means(chosen: DataFrame) -> DataFrame:
    """Annual mean, maximum and valid hours per series (UTC years)."""
    return (valid_series(chosen).groupBy(*SERIES, F.year("hour_utc").alias("year"))
            .agg(F.avg("value").alias("mean"), F.max("value").alias("max_value"), F.count("value").alias("hours")))


def diurnal_profile(chosen: DataFrame) -> DataFrame:
    """Mean value by UTC hour of day per series."""
    return (valid_series(chosen).groupBy(*SERIES, F.hour("hour_utc").alias("hour_of_day"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("hours")))


def country_year_exposure(chosen: DataFrame) -> DataFrame:
    """Yearly mean of all valid hours of a country's chosen series, per pollutant."""
    return (valid_series(chosen).groupBy("iso2", "pollutant", F.year("hour_utc").alias("year"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("hours"),
                 F.count_distinct("city").alias("cities")))


def monthly_completeness(winners: DataFrame, chosen: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                         date_to: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Share of the hours of each calendar month of the range that have a valid value, per
    winner; every month is listed, zeros included."""
    months = F.sequence(F.trunc(ts_lit(date_from), "month"),
                        F.add_months(F.trunc(ts_lit(date_to - dt.timedelta(microseconds=1)), "month"), 0),
                        F.expr("INTERVAL 1 MONTH"))
    grid = winners.select(*SERIES, "sensor_id", F.explode(months).alias("month"))
    valid = (valid_series(chosen).groupBy(*SERIES, F.trunc("hour_utc", "month").alias("month"))
             .agg(F.count("value").alias("valid_hours")))
    month_hours = (F.unix_seconds(F.add_months("month", 1).cast("timestamp"))
                   - F.unix_seconds(F.col("month").cast("timestamp"))) / 3600
    return (
        grid.join(valid, [*SERIES, "month"], "left")
        .select(*SERIES, "sensor_id", "month",
                F.coalesce("valid_hours", F.lit(0)).cast("bigint").alias("valid_hours"),
                month_hours.cast("bigint").alias("month_hours"))
        .withColumn("completeness", F.col("valid_hours") / F.col("month_hours"))
    )


def most_polluted_cities(annual: DataFrame, pollutant: str = "pm25", min_hours: int = 720,
                         top: int = 10) -> DataFrame:
    """Top cities per year by annual mean, among series with enough valid hours."""
    w = Window.partitionBy("year").orderBy(F.desc("mean"), "iso2", "city")
    return (
        annual.where((F.col("pollutant") == pollutant) & (F.col("hours") >= min_hours))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "rank", "iso2", "city", "mean", "hours")
    )


def guideline_exceedance_days(chosen: DataFrame, levels: dict[str, float] | None = None,
                              min_hours: int = 18) -> DataFrame:
    """Valid days (at least ``min_hours`` valid hours) and days whose mean is above the
    pollutant's level.

    The test ``mean > level`` is made exact and independent of summation order by comparing a
    decimal sum of the day's values with ``level * hours``.
    """
    levels = seeds.GUIDELINE_LEVELS if levels is None else levels
    level = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(str(v)).cast("decimal(20,6)"))])
    daily = (valid_series(chosen).groupBy(*SERIES, F.to_date("hour_utc").alias("day"))
             .agg(F.sum(F.col("value").cast("decimal(38,6)")).alias("total"), F.count("value").alias("hours")))
    return (
        daily.where(F.col("hours") >= min_hours)
        .groupBy(*SERIES, F.year("day").alias("year"))
        .agg(F.count("*").alias("valid_days"),
             F.count_if(F.col("total") > level[F.col("pollutant")] * F.col("hours")).alias("exceedance_days"))
    )


def approx_percentiles(chosen: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p98 per series with ``percentile_approx`` (a mergeable sketch,
    partially aggregated before the shuffle); n is exact."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy)
    return (valid_series(chosen).groupBy(*SERIES)
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select(*SERIES, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p98")))


def sensor_outages(chosen: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive uncovered hours between covered hours.

    Only covered hours are rows: each one's successor in the series bounds the gap after it.
    """
    covered = valid_series(chosen).select(*SERIES, "sensor_id", "hour_utc")
    w = Window.partitionBy(*SERIES).orderBy("hour_utc")
    nxt = F.lead("hour_utc").over(w)
    gaps = covered.withColumn("next_hour", nxt).where(F.col("next_hour").isNotNull())
    n_uncovered = ((F.unix_seconds("next_hour") - F.unix_seconds("hour_utc")) / 3600 - 1).cast("bigint")
    return (
        gaps.withColumn("hours", n_uncovered)
        .where(F.col("hours") >= min_hours)
        .select(*SERIES, "sensor_id", (F.col("hour_utc") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                F.col("next_hour").alias("gap_end"), "hours")
    )


def _clip_series(pdf: pd.DataFrame, k: float) -> pd.DataFrame:
    values = pdf["value"].to_numpy(dtype="float64")
    kept = np.ones(len(values), dtype=bool)
    removed_at = np.zeros(len(values), dtype="int32")
    iteration = 0
    while kept.any():
        iteration += 1
        v = values[kept]
        mean, std = v.mean(), v.std()
        if std == 0:
            break
        out = kept & (np.abs(values - mean) > k * std)
        if not out.any():
            break
        removed_at[out] = iteration
        kept &= ~out
    hit = removed_at > 0
    res = pdf.loc[hit, ["iso2", "city", "pollutant", "sensor_id", "hour_utc", "value"]].copy()
    res["iteration"] = removed_at[hit]
    return res


def sigma_clip_outliers(chosen: DataFrame, k: float = 3.0) -> DataFrame:
    """Values removed by iterated k-sigma clipping per series, with the iteration removing them.

    Clipping is sequential within a series, so it runs as a grouped-map function per series;
    a series holds at most one row per hour of the study range.
    """
    schema = "iso2 string, city string, pollutant string, sensor_id bigint, hour_utc timestamp, value double, iteration int"
    rows = valid_series(chosen).select(*SERIES, "sensor_id", "hour_utc", "value")
    return rows.groupBy(*SERIES).applyInPandas(lambda pdf: _clip_series(pdf, k), schema)


def hourly_gap_imputation(chosen: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Fill every hour between a series' first and last valid hour.

    Observed valid hours keep their value (method 'observed'). A missing hour takes, in order:
    the mean of the other candidate sensors of the same city and pollutant at that hour, scaled
    by the series-to-neighbour ratio of means over the hours both report ('neighbours'); else the
    series' mean for that calendar month and hour of day ('seasonal'); else its mean for that
    hour of day ('diurnal').

    ``neighbours`` holds (iso2, city, pollutant, sensor_id, hour_utc, value) silver rows of the
    city's candidate sensors; rows of the winner itself are ignored.
    """
    valid = valid_series(chosen).select(*SERIES, "sensor_id", "hour_utc", "value")
    span = valid.groupBy(*SERIES, "sensor_id").agg(F.min("hour_utc").alias("lo"), F.max("hour_utc").alias("hi"))
    grid = span.select(*SERIES, "sensor_id",
                       F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"))
    others = (
        neighbours.where(valid_value("value"))
        .join(span.select(*SERIES, F.col("sensor_id").alias("winner_id")), SERIES)
        .where(F.col("sensor_id") != F.col("winner_id"))
        .groupBy(*SERIES, "hour_utc").agg(F.avg("value").alias("nb_value"))
    )
    both = valid.join(others, [*SERIES, "hour_utc"])
    ratio = (both.groupBy(*SERIES).agg(F.try_divide(F.sum("value"), F.sum("nb_value")).alias("ratio"))
             .where(F.col("ratio").isNotNull() & ~F.isnan("ratio")))
    seasonal = (valid.groupBy(*SERIES, F.month("hour_utc").alias("m"), F.hour("hour_utc").alias("h"))
                .agg(F.avg("value").alias("seasonal")))
    diurnal = valid.groupBy(*SERIES, F.hour("hour_utc").alias("h")).agg(F.avg("value").alias("diurnal"))
    filled = (
        grid.join(valid.select(*SERIES, "hour_utc", "value"), [*SERIES, "hour_utc"], "left")
        .join(others, [*SERIES, "hour_utc"], "left")
        .join(ratio, SERIES, "left")
        .withColumn("m", F.month("hour_utc")).withColumn("h", F.hour("hour_utc"))
        .join(seasonal, [*SERIES, "m", "h"], "left")
        .join(diurnal, [*SERIES, "h"], "left")
    )
    nb_est = F.col("nb_value") * F.col("ratio")
    return filled.select(
        *SERIES, "sensor_id", "hour_utc",
        F.coalesce("value", nb_est, "seasonal", "diurnal").alias("value"),
        F.when(F.col("value").isNotNull(), "observed").when(nb_est.isNotNull(), "neighbours")
        .when(F.col("seasonal").isNotNull(), "seasonal").otherwise("diurnal").alias("method"),
    )


def _pearson(x: str, y: str):
    """(pairs, r) over rows where both are present; r null with fewer than two pairs or no spread."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    sx, sy = F.stddev_samp(xv), F.stddev_samp(yv)
    r = F.when((F.count_if(both) >= 2) & (sx > 0) & (sy > 0), F.covar_samp(xv, yv) / (sx * sy))
    return F.count_if(both), r


def sensor_agreement(chosen: DataFrame, others: DataFrame) -> DataFrame:
    """How the chosen sensor of each city and pollutant agrees with every other candidate:
    common valid hours, Pearson r, and the mean difference (other minus chosen).

    ``others`` holds silver rows (iso2, city, pollutant, sensor_id, hour_utc, value) of the
    city's candidates; the chosen sensor's own rows are ignored. The join is on the hour, so each
    chosen hour meets at most one row per other sensor.
    """
    win = valid_series(chosen).select(*SERIES, F.col("sensor_id").alias("chosen_sensor_id"), "hour_utc",
                                      F.col("value").alias("chosen_value"))
    oth = valid_series(others).select(*SERIES, F.col("sensor_id").alias("other_sensor_id"), "hour_utc",
                                      F.col("value").alias("other_value"))
    pairs = win.join(oth, [*SERIES, "hour_utc"]).where(F.col("other_sensor_id") != F.col("chosen_sensor_id"))
    n, r = _pearson("chosen_value", "other_value")
    return pairs.groupBy(*SERIES, "chosen_sensor_id", "other_sensor_id").agg(
        n.alias("common_hours"), r.alias("r"),
        F.avg(F.col("other_value") - F.col("chosen_value")).alias("mean_difference"))


def pollutant_coupling(chosen: DataFrame) -> DataFrame:
    """Per city and calendar month: hours where both pollutants' chosen series have a valid value,
    and the Pearson correlation of PM2.5 with NO2 over them."""
    v = valid_series(chosen)
    pm = v.where(F.col("pollutant") == "pm25").select("iso2", "city", "hour_utc", F.col("value").alias("pm25"))
    no2 = v.where(F.col("pollutant") == "no2").select("iso2", "city", "hour_utc", F.col("value").alias("no2"))
    n, r = _pearson("pm25", "no2")
    return (pm.join(no2, ["iso2", "city", "hour_utc"])
            .groupBy("iso2", "city", F.trunc("hour_utc", "month").alias("month"))
            .agg(n.alias("common_hours"), r.alias("r")))


def annual_guideline_compliance(chosen: DataFrame, levels: dict[str, float] | None = None) -> DataFrame:
    """Per series and UTC year: annual mean of the valid hours, the share of the year's hours
    they cover, the annual level and whether the mean is at or below it.

    The comparison is exact and independent of summation order: a decimal sum of the values
    against ``level * hours``.
    """
    levels = seeds.ANNUAL_GUIDELINE_LEVELS if levels is None else levels
    level_map = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(str(v)).cast("decimal(20,6)"))])
    year = F.year("hour_utc")
    annual = (valid_series(chosen).groupBy(*SERIES, year.alias("year"))
              .agg(F.avg("value").alias("mean"), F.count("value").alias("hours"),
                   F.sum(F.col("value").cast("decimal(38,6)")).alias("total")))
    start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    year_hours = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), start) * 24
    level = level_map[F.col("pollutant")]
    return annual.where(level.isNotNull()).select(
        *SERIES, "year", "mean", "hours", (F.col("hours") / year_hours).alias("data_capture"),
        level.cast("double").alias("level"), (F.col("total") <= level * F.col("hours")).alias("meets_level"))


def exceedance_episodes(chosen: DataFrame, levels: dict[str, float] | None = None, min_hours: int = 18) -> DataFrame:
    """Runs of consecutive valid days whose daily mean is above the pollutant's level, per series:
    first and last day, days, and the peak daily mean.

    Days are valid as in the exceedance counts (``min_hours`` valid hours); the test is the exact
    decimal one. Runs are found by the gaps-and-islands rule (day number minus the row number
    among exceeding days is constant within a run) over one series' days, a window bounded by the
    days of the study range.
    """
    levels = seeds.GUIDELINE_LEVELS if levels is None else levels
    level = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(str(v)).cast("decimal(20,6)"))])
    daily = (valid_series(chosen).groupBy(*SERIES, F.to_date("hour_utc").alias("day"))
             .agg(F.avg("value").alias("mean"), F.count("value").alias("hours"),
                  F.sum(F.col("value").cast("decimal(38,6)")).alias("total")))
    hot = daily.where((F.col("hours") >= min_hours) & (F.col("total") > level[F.col("pollutant")] * F.col("hours")))
    w = Window.partitionBy(*SERIES).orderBy("day")
    keyed = hot.withColumn("run_key", F.unix_date("day") - F.row_number().over(w))
    return (keyed.groupBy(*SERIES, "run_key")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
                 F.max("mean").alias("peak_mean"))
            .drop("run_key"))


def provider_bias(sensor_kinds: DataFrame, series: DataFrame) -> DataFrame:
    """How far low-cost sensors read above (positive) or below reference-grade ones, per city and pollutant.

    `sensor_kinds` has a city's sensors with is_monitor (true: reference-grade; null: left out), `series` one row per
    sensor and hour. An hour counts if both kinds have a valid value, as the difference of their means."""
    kinds = sensor_kinds.where(F.col("is_monitor").isNotNull()).select(*SERIES, "sensor_id", "is_monitor").distinct()
    monitor = F.col("is_monitor")
    sensors = kinds.groupBy(*SERIES).agg(F.count_if(~monitor).alias("low_cost_sensors"), F.count_if(monitor).alias("reference_sensors"))
    hours = (valid_series(series).select("sensor_id", "hour_utc", "value").join(broadcast_if_small(kinds), "sensor_id")
             .groupBy(*SERIES, "hour_utc").agg((F.avg(F.when(~monitor, F.col("value"))) - F.avg(F.when(monitor, F.col("value")))).alias("difference"))
             .where(F.col("difference").isNotNull()))
    found = hours.groupBy(*SERIES).agg(F.count("*").alias("common_hours"), F.avg("difference").alias("mean_difference"))
    return sensors.join(found, SERIES, "left").select(
        *SERIES, "low_cost_sensors", "reference_sensors", F.coalesce("common_hours", F.lit(0)).alias("common_hours"), "mean_difference")


def air_quality_direction(monthly: DataFrame, significant: float = 1.96) -> DataFrame:
    """Whether each series gets better or worse over the years: the seasonal Mann-Kendall test and Sen's slope.

    Monthly means (rounded to 6 decimals) are compared with the same month of other years only, which takes the
    seasons out. A month of the calendar has at most one mean per year, so a series has few pairs."""
    months = monthly.select(*SERIES, F.month("month").alias("season"), F.year("month").alias("year"), F.round("mean", 6).alias("mean"))
    seasons = months.groupBy(*SERIES, "season").agg(F.array_sort(F.collect_list(F.struct("year", "mean"))).alias("means"), F.count("*").alias("n"))
    later = F.flatten(F.transform("means", lambda a: F.transform(
        F.filter("means", lambda b: b["year"] > a["year"]),
        lambda b: F.struct(((b["mean"] - a["mean"]) / (b["year"] - a["year"])).alias("change"), F.signum(b["mean"] - a["mean"]).alias("sign")))))
    values = F.transform("means", lambda m: m["mean"])
    ties = F.aggregate(F.array_distinct(values), F.lit(0).cast("bigint"), lambda total, value: total + _tie_term(
        F.size(F.filter(values, lambda other: other == value)).cast("bigint")))
    per_season = seasons.select(*SERIES, later.alias("pairs"), (_tie_term(F.col("n")) - ties).alias("v18"))
    series = per_season.groupBy(*SERIES).agg(F.flatten(F.collect_list("pairs")).alias("pairs"), (F.sum("v18") / 18).alias("v"))
    changes = F.sort_array(F.transform("pairs", lambda pair: pair["change"]))
    n = F.size("pairs")
    score = F.aggregate("pairs", F.lit(0.0), lambda total, pair: total + pair["sign"])
    found = series.select(*SERIES, "v", n.cast("bigint").alias("pairs"), score.alias("s"),
                          ((F.get(changes, F.floor((n - 1) / 2).cast("int")) + F.get(changes, F.floor(n / 2).cast("int"))) / 2).alias("yearly_change"))
    z = F.when(F.col("v") > 0, (F.col("s") - F.signum("s")) / F.sqrt("v"))
    return found.withColumn("z", z).select(*SERIES, "pairs", "yearly_change", "z", F.when(F.col("z") > significant, "worse").when(
        F.col("z") < -significant, "better").otherwise("unclear").alias("direction"))


def _tie_term(n: Column) -> Column:
    return n * (n - 1) * (2 * n + 5)
