"""Jobs on the history of the hourly silver table: versions that stay readable, and runs taken out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.operators import revisions
from envlake.operators.common import read_in_tasks, tasks_for
from envlake.operators.silver import SILVER_AIR_COLUMNS
from envlake.plans.silver import accepted_records, build_silver_air_quality, silver_path, withdrawn_runs, write_withdrawal
from envlake.session import ensure_checkpoint_dir
from envlake.sources.tables import Tables
from envlake.streaming.versions import listing


# ---------------------------------------------------------------- versions

STORED_HOURS = ("sensor_id bigint, hour_utc timestamp, value double, observed_count bigint, run_id string, ingested_at timestamp, "
                "since int, until int, is_new boolean, is_revised boolean")


def _states(spark: SparkSession, path: str) -> dict[int, str]:
    return {int(name.removeprefix("state=")): place for name, place in listing(spark, path).items() if name.startswith("state=")}


def _complete_states(spark: SparkSession, path: str) -> dict[int, str]:
    return {n: place for n, place in _states(spark, path).items() if "_SUCCESS" in listing(spark, f"{place}/hours")}


def store_versions(hourly: DataFrame, path: str, keep: int) -> DataFrame:
    """Store the last `keep` versions of silver below `path` and report on the versions of all runs.

    Versions share the records they have in common. Of records that only expired versions held, no more is carried over
    than that they were new or revised, which the report counts. A new state of the store is written beside the one
    before and counts once it is complete, so a stop loses nothing."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    spark = hourly.sparkSession
    folder = f"{path}/state={max(_states(spark, path), default=0) + 1}"
    revisions.numbered_runs(hourly, keep).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    oldest = runs.where("readable").agg(F.min("run_no")).first()[0] or 1
    versions = revisions.hour_versions(hourly, runs)
    kept = F.col("until") > oldest
    (versions.select(*[F.when(kept, F.col(c)).alias(c) for c in SILVER_AIR_COLUMNS], "since", "until", "is_new", "is_revised", "month")
     .write.partitionBy("month").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/hours"))
    stored = spark.read.schema(STORED_HOURS).parquet(f"{folder}/hours")
    return revisions.version_report(stored, runs)


def read_version(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The silver table as it stood after the run; an error if that version is not kept."""
    complete = _complete_states(spark, path)
    folder = complete[max(complete)] if complete else None
    version = spark.read.parquet(f"{folder}/runs").where(F.col("readable") & (F.col("run_id") == run_id)).first() if folder else None
    if version is None:
        raise LookupError(f"no readable version of run {run_id!r}")
    of_version = (F.col("since") <= version["run_no"]) & (F.col("until") > version["run_no"])
    return spark.read.schema(STORED_HOURS).parquet(f"{folder}/hours").where(of_version).select(*SILVER_AIR_COLUMNS)


def superseded_states(spark: SparkSession, path: str) -> list[str]:
    """Folders of the store that no reader needs once running queries have ended: all before the newest complete one."""
    newest = max(_complete_states(spark, path), default=0)
    return [place for n, place in sorted(_states(spark, path).items()) if n < newest]


def silver_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Keep the hourly silver table readable as it stood after each of the last `keep` runs."""
    return store_versions(Tables(spark, data_dir).hourly_records, silver_path(spark, data_dir, "air_quality_versions"), keep)


# ---------------------------------------------------------------- withdrawal

def withdraw_run(spark: SparkSession, data_dir: str, run_id: str | None = None, path: str | None = None) -> DataFrame:
    """Take a run, by default the newest, out of an hourly silver table and report the hours that this changes.

    `path` is the silver table; by default `air_quality_accepted`, so that `air_quality` keeps every run until the
    report has been looked at. The withdrawal is noted beside the table before the table is rebuilt: after a stop the next
    refresh completes it, and every later refresh of the table leaves the run out. Withdrawing a run again gives the
    same report. A run that has not landed changes nothing."""
    hourly = Tables(spark, data_dir).hourly_records
    path = path or silver_path(spark, data_dir, "air_quality_accepted")
    if run_id is None:
        newest = hourly.agg(F.max(F.struct("ingested_at", "run_id"))).first()[0]
        run_id = newest and newest["run_id"]
    earlier = [other for other in withdrawn_runs(spark, path) if other != run_id]
    if run_id is not None and hourly.where(F.col("run_id") == run_id).limit(1).count():
        write_withdrawal(spark, path, run_id)
        build_silver_air_quality(spark, data_dir, path)
    ensure_checkpoint_dir(spark)
    tasks = tasks_for(hourly)
    with read_in_tasks(spark, tasks):
        return revisions.withdrawn_hours(accepted_records(hourly, earlier), run_id, tasks).checkpoint()
