"""How the chosen sensor of each city would change run by run as landed data accumulates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.sensors import candidate_records

CITY = ["iso2", "city_id", "city", "pollutant"]


def run_calendar(hourly: DataFrame) -> DataFrame:
    """(run_id, run_start, run_no): runs ordered by their smallest ingested_at, then run_id.

    One row per landing run, so the single ordered window runs over the run calendar only.
    """
    runs = hourly.groupBy("run_id").agg(F.min("ingested_at").alias("run_start"))
    return runs.withColumn("run_no", F.row_number().over(Window.orderBy("run_start", "run_id")))


def winner_history(candidates: DataFrame, hourly: DataFrame, date_from: dt.datetime = seeds.DATE_FROM,
                   date_to: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Rows where a city's winner (most distinct hours, ties by listing order) differs from the
    previous run's winner, or the first run.

    As of run R, a sensor's coverage counts the hours whose first delivery is at or before R's
    start. Each hour's first delivery is mapped to the first run starting at or after it, so
    coverage grows by per-run increments; winners are evaluated only at the runs where some
    candidate of the city gains hours (and at the first run), the only runs where they can change.
    """
    cal = run_calendar(hourly)
    firsts = (candidate_records(hourly, candidates, date_from, date_to)
              .groupBy("sensor_id", "hour_utc").agg(F.min("ingested_at").alias("first_at")))
    per_time = firsts.groupBy("sensor_id", "first_at").agg(F.count("*").alias("n"))
    # Map each distinct first-delivery time to the first run starting at or after it: an ordered
    # pass over the run starts and the distinct delivery times (both as small as the run calendar).
    times = per_time.select(F.col("first_at").alias("t")).distinct().select(
        "t", F.lit(None).cast("int").alias("run_no"), F.lit(1).alias("is_delivery"))
    events = cal.select(F.col("run_start").alias("t"), "run_no", F.lit(0).alias("is_delivery")).unionByName(times)
    w_next = Window.orderBy("t", F.desc("is_delivery"), "run_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    bucket = (events.withColumn("at_run", F.first("run_no", ignorenulls=True).over(w_next))
              .where(F.col("is_delivery") == 1).select(F.col("t").alias("first_at"), "at_run"))
    gains = (per_time.join(bucket, "first_at").where(F.col("at_run").isNotNull())
             .groupBy("sensor_id", F.col("at_run").alias("run_no")).agg(F.sum("n").alias("gain")))
    cand = candidates.select(*CITY, "sensor_id", "location_ord", "sensor_ord")
    change_runs = (gains.join(cand.select("sensor_id", *CITY), "sensor_id").select(*CITY, "run_no")
                   .unionByName(cand.select(*CITY).distinct().withColumn("run_no", F.lit(1)))
                   .distinct())
    grid = cand.join(change_runs, CITY).join(gains, ["sensor_id", "run_no"], "left")
    w_cum = Window.partitionBy(*CITY, "sensor_id").orderBy("run_no")
    cov = grid.withColumn("coverage", F.sum(F.coalesce("gain", F.lit(0))).over(w_cum))
    best = (cov.groupBy(*CITY, "run_no")
            .agg(F.min(F.struct((-F.col("coverage")).alias("neg"), "location_ord", "sensor_ord", "sensor_id",
                                "coverage")).alias("w"))
            .select(*CITY, "run_no", F.col("w.sensor_id").alias("sensor_id"), F.col("w.coverage").alias("observed_hours")))
    w_city = Window.partitionBy(*CITY).orderBy("run_no")
    prev = F.lag("sensor_id").over(w_city)
    flagged = best.select("*", prev.alias("previous_sensor_id"), F.row_number().over(w_city).alias("_rn"))
    changes = flagged.where((F.col("_rn") == 1) | (F.col("previous_sensor_id") != F.col("sensor_id")))
    return (changes.join(F.broadcast(cal.select("run_no", "run_id")), "run_no")
            .select("iso2", "city", "pollutant", "run_id", "sensor_id", "observed_hours", "previous_sensor_id"))
