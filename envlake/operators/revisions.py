"""How the hourly silver table changes from run to run: its versions, and what a run's withdrawal does to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envlake.operators.common import broadcast_if_small, nan_to_null, tasks_for, with_month

LAST = (1 << 31) - 1


def _latest_record(*extra: str):
    """The record that silver keeps of those it is given: largest ingested_at, run_id, record_ord."""
    return F.struct("ingested_at", "run_id", "record_ord", nan_to_null("value").alias("value"), *extra)


def numbered_runs(hourly: DataFrame, keep: int) -> DataFrame:
    """(run_id, run_no, readable): runs numbered from 1 by their smallest ingested_at, then run_id; the last `keep` are readable."""
    runs = hourly.groupBy("run_id").agg(F.min("ingested_at").alias("landed"))
    # One row per run: a single partition holds the run calendar.
    return runs.select("run_id", F.row_number().over(Window.orderBy("landed", "run_id")).alias("run_no"),
                       (F.row_number().over(Window.orderBy(F.desc("landed"), F.desc("run_id"))) <= keep).alias("readable"))


def hour_versions(hourly: DataFrame, runs: DataFrame) -> DataFrame:
    """Every record that silver holds of a sensor-hour at some version, with the versions `since` <= n < `until`.

    Version n is silver over the runs numbered up to n in `runs`; runs with the same number land together. The last
    record of an hour has no end (`LAST`). `is_new` marks an hour's first record, `is_revised` one whose value differs from
    the one before. The records are dealt out once, by ranges of `month` and sensor; a window sees at most one row per
    hour and number."""
    hour = ["month", "sensor_id", "hour_utc"]
    by_hour = Window.partitionBy(*hour).orderBy("run_no")
    best = F.max(_latest_record("observed_count")).alias("w")
    dealt = with_month(hourly.join(broadcast_if_small(runs), "run_id"), "run_no", "sensor_id", "ingested_at", "run_id", "record_ord",
                       "observed_count", "hour_utc", "value").repartitionByRange("month", "sensor_id")
    taken = (dealt.groupBy(*hour, "run_no").agg(best)
             .withColumn("kept", F.max("w").over(by_hour)).where("w = kept"))
    before = F.lag("w").over(by_hour)
    return taken.select(
        "month", "sensor_id", "hour_utc", "w.value", "w.observed_count", "w.run_id", "w.ingested_at", F.col("run_no").alias("since"),
        F.lead("run_no", 1, LAST).over(by_hour).alias("until"), before.isNull().alias("is_new"),
        (before.isNotNull() & ~before["value"].eqNullSafe(F.col("w.value"))).alias("is_revised"))


def version_report(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the hours of its version, those new in it, those with another value, and whether it is still readable."""
    changes = versions.groupBy(F.col("since").alias("run_no")).agg(
        F.count_if("is_new").alias("new_hours"), F.count_if("is_revised").alias("revised_hours"))
    calendar = Window.orderBy("run_no")
    return runs.join(changes, "run_no", "left").na.fill(0, ["new_hours", "revised_hours"]).select(
        "run_id", F.sum("new_hours").over(calendar).alias("sensor_hours"), "new_hours", "revised_hours", "readable")


def withdrawn_hours(hourly: DataFrame, run_id: str, tasks: int | None = None) -> DataFrame:
    """Sensor-hours whose silver record comes from the run, with the record of the other runs that takes its place.

    An hour that no other run has keeps null in both restored columns. Unless given, the number of tasks follows that of
    the records: merged by their compressed size, shuffled records would not fit into a task's memory."""
    of_run = F.col("run_id") == F.lit(run_id)
    dealt = with_month(hourly, "sensor_id", "ingested_at", "run_id", "record_ord", "hour_utc", "value").repartition(
        tasks or tasks_for(hourly), "month", "sensor_id")
    both = dealt.groupBy("month", "sensor_id", "hour_utc").agg(
        F.max(F.when(of_run, _latest_record())).alias("gone"), F.max(F.when(~of_run, _latest_record())).alias("rest"))
    return both.where("gone IS NOT NULL AND (rest IS NULL OR gone > rest)").select(
        "sensor_id", "hour_utc", F.col("gone.value").alias("withdrawn_value"), F.col("rest.value").alias("restored_value"),
        F.col("rest.run_id").alias("restored_run_id"))
