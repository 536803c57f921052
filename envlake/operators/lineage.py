"""Reports on what the landing runs delivered: volumes, repeats, gaps, lateness, revisions.

All are aggregates over the raw hourly records keyed by run and/or sensor, with partial aggregation
before the shuffle, so a sensor that is reloaded by every run (or whose pages land several times) is
folded map-side instead of piling up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.common import HOUR_NUMBER, distinct_numbers, in_range, with_month


def _one_hour():
    return F.expr("INTERVAL 1 HOUR")


def run_summary(hourly: DataFrame) -> DataFrame:
    """Per run: first ingestion time, rows, sensors, sensor-hours, hour span and repeated rows."""
    series, rows = ["run_id", "sensor_id"], F.sum("rows").alias("rows")
    hours = distinct_numbers(hourly, series, HOUR_NUMBER, F.min("ingested_at").alias("ing"), F.count("*").alias("rows"),
                             F.min("hour_utc").alias("lo"), F.max("hour_utc").alias("hi"))
    per_sensor = hours.groupBy(*series).agg(F.min("ing").alias("ing"), rows, F.sum("_n").alias("hours"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    positions = distinct_numbers(hourly, series, "record_ord").groupBy("run_id").agg(F.sum("_n").alias("ords"))
    return per_sensor.groupBy("run_id").agg(
        F.min("ing").alias("ingested_at"), rows, F.count("*").alias("sensors"),
        F.sum("hours").alias("sensor_hours"), F.min("lo").alias("first_hour"), F.max("hi").alias("last_hour"),
    ).join(positions, "run_id").withColumn("repeated_rows", F.col("rows") - F.col("ords")).drop("ords")


def page_integrity(hourly: DataFrame) -> DataFrame:
    """(run, sensor) series with missing pages, holes in record positions or repeated records."""
    series = ["run_id", "sensor_id"]
    pages = (distinct_numbers(hourly.where("page >= 1"), series, "page").groupBy(*series)
             .agg(F.sum("_n").alias("n_pages")))
    records = (distinct_numbers(hourly, series, "record_ord", F.max("page").alias("last"), F.max("record_ord").alias("ord"), F.count("*").alias("n_rows"))
               .groupBy(*series).agg(F.max("last").alias("pages"), F.max("ord").alias("max_ord"), F.sum("_n").alias("n_ords"), F.sum("n_rows").alias("rows")))
    return (
        records.join(pages, series, "left").select(
            *series, "pages", (F.col("pages") - F.coalesce("n_pages", F.lit(0))).cast("bigint").alias("missing_pages"),
            (F.col("max_ord") + 1 - F.col("n_ords")).alias("ord_holes"),
            (F.col("rows") - F.col("n_ords")).alias("repeated_rows"),
        )
        .where((F.col("missing_pages") > 0) | (F.col("ord_holes") > 0) | (F.col("repeated_rows") > 0))
    )


def records_per_sensor(hourly: DataFrame) -> DataFrame:
    """Per (run, sensor): the record count the API claimed on its first page, the rows landed,
    their distinct hours and pages, and whether the claim disagrees with the hours."""
    series = ["run_id", "sensor_id"]
    # Numbers only: these fold in a hash aggregate, where structs would have every record sorted.
    first = F.when(F.col("page") == 1, F.coalesce("record_ord", F.lit(-1)))
    hours = distinct_numbers(hourly, series, HOUR_NUMBER, F.min(first).alias("first"), F.min_by("found", first).alias("claimed"),
                             F.count("*").alias("rows"), F.max("page").alias("last"))
    per = hours.groupBy(*series).agg(
        F.min_by("claimed", "first").alias("claimed"), F.sum("rows").alias("stored"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("distinct_hours"), F.max("last").alias("pages"))
    return per.select(
        *series, "claimed", "stored", "distinct_hours", "pages",
        (F.col("claimed").isNotNull() & (F.col("claimed") != F.col("distinct_hours"))).alias("mismatch"),
    )


def late_arrivals(hourly: DataFrame, days: int = 15) -> DataFrame:
    """Per run, sensor-hours first delivered more than ``days`` after the hour ended."""
    first = (hourly.groupBy("sensor_id", "hour_utc")
             .agg(F.min(F.struct("ingested_at", "run_id")).alias("f"))
             .select("sensor_id", "hour_utc", "f.ingested_at", "f.run_id"))
    end = F.col("hour_utc") + _one_hour()
    delay_us = F.unix_micros("ingested_at") - F.unix_micros(end)
    late = first.where(delay_us > F.lit(days * 86_400_000_000))
    return late.groupBy("run_id").agg(
        F.count("*").alias("late_hours"),
        F.max(F.floor(delay_us / F.lit(3_600_000_000))).cast("bigint").alias("max_delay_hours"),
    )


def value_revisions(hourly: DataFrame) -> DataFrame:
    """Sensor-hours whose considered values (not null, not NaN) differ across deliveries, with
    the first and the last delivered value and the number of runs that delivered the hour.

    Two aggregates, per (sensor, hour, run) and then per (sensor, hour): the second counts runs as rows, so no
    distinct count (and no row expansion) is needed; "at least two distinct values" is tested as min < max. Both work on
    records dealt out by month and sensor, which is the only shuffle.
    """
    considered = F.col("value").isNotNull() & ~F.isnan("value")
    keyed = F.when(considered, F.struct("ingested_at", "run_id", "record_ord", "value"))
    v = F.when(considered, F.col("value"))
    hour = ["month", "sensor_id", "hour_utc"]
    dealt = with_month(hourly, "sensor_id", "ingested_at", "run_id", "record_ord", "hour_utc", "value").repartition("month", "sensor_id")
    per_run = dealt.groupBy(*hour, "run_id").agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.min(keyed).alias("first"), F.max(keyed).alias("last"))
    per = per_run.groupBy(*hour).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count("*").alias("runs"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return (per.where(F.col("lo") < F.col("hi"))
            .select("sensor_id", "hour_utc", "runs", F.col("first.value").alias("first_value"),
                    F.col("last.value").alias("last_value")))


def data_freshness(hourly: DataFrame) -> DataFrame:
    """Per sensor: newest hour, newest delivery, and whole hours from its newest hour to the
    newest delivery of the whole table (a scalar subquery, no join)."""
    newest = hourly.agg(F.max("ingested_at")).scalar()
    per = hourly.groupBy("sensor_id").agg(F.max("hour_utc").alias("last_hour"),
                                          F.max("ingested_at").alias("last_ingested"))
    lag = F.floor((F.unix_micros(newest) - F.unix_micros("last_hour")) / F.lit(3_600_000_000)).cast("bigint")
    return per.select("sensor_id", "last_hour", "last_ingested", lag.alias("lag_hours"))


def approx_coverage_hours(hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                          date_to: dt.datetime = seeds.DATE_TO, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct hours in range per sensor (mergeable sketches,
    no exact distinct shuffle)."""
    return (hourly.where(in_range("hour_utc", date_from, date_to))
            .groupBy("sensor_id").agg(F.approx_count_distinct("hour_utc", rsd).alias("approx_hours")))
