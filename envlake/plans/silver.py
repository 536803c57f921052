"""Silver-layer jobs: rebuild each silver table from the landed raw tables and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envlake.operators import silver, statistics
from envlake.operators.common import read_in_tasks, tasks_for, with_month
from envlake.session import lake_root
from envlake.sources.lake import read_table, write_table
from envlake.sources.tables import Tables
from envlake.streaming.versions import listing

SILVER_AIR_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()), T.StructField("hour_utc", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("observed_count", T.LongType()),
    T.StructField("run_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("month", T.DateType()),
])


def silver_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{lake_root(spark, data_dir)}/silver/{table}"


def withdrawn_runs(spark: SparkSession, path: str) -> list[str]:
    """Runs that the hourly silver table at `path` leaves out."""
    noted = f"{path}_withdrawn"
    return [r["run_id"] for r in spark.read.schema("run_id string").parquet(noted).distinct().collect()] if listing(spark, noted) else []


def write_withdrawal(spark: SparkSession, path: str, run_id: str) -> None:
    """Note beside the hourly silver table at `path` that it leaves the run out from now on."""
    if run_id not in withdrawn_runs(spark, path):
        spark.createDataFrame([(run_id,)], "run_id string").write.mode("append").parquet(f"{path}_withdrawn")


def accepted_records(hourly: DataFrame, withdrawn: list[str]) -> DataFrame:
    return hourly.where(~F.col("run_id").isin(withdrawn)) if withdrawn else hourly


def build_silver_air_quality(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the hourly silver table, partitioned by month of hour_utc, and read it back; withdrawn runs stay out."""
    path = path or silver_path(spark, data_dir, "air_quality")
    landed = Tables(spark, data_dir).hourly_records
    hourly = accepted_records(landed, withdrawn_runs(spark, path))
    # Ranges of month and sensor give few files per month, and large months several tasks. The records are shuffled once;
    # the fold leaves them sorted by month and sensor, for min/max pruning.
    tasks = tasks_for(landed)
    dealt = with_month(hourly, *silver.SILVER_AIR_COLUMNS, "record_ord").repartitionByRange(tasks, "month", "sensor_id")
    with read_in_tasks(spark, tasks):
        write_table(silver.silver_air_quality(dealt, "month").sortWithinPartitions("month", "sensor_id"), path, ["month"])
    return read_table(spark, path, SILVER_AIR_SCHEMA).select(*silver.SILVER_AIR_COLUMNS)


def silver_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sensor and hour from all landed runs, the latest delivery winning."""
    return build_silver_air_quality(spark, data_dir)


def silver_who(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed EU yearly WHO facts of each indicator's latest snapshot, written and read back."""
    t = Tables(spark, data_dir)
    path = silver_path(spark, data_dir, "who")
    write_table(silver.silver_who(t.who_records, t.countries), path)
    return read_table(spark, path)


def silver_ecdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU weekly cases and deaths of the latest feed, written and read back."""
    t = Tables(spark, data_dir)
    path = silver_path(spark, data_dir, "ecdc")
    write_table(silver.silver_ecdc(t.ecdc_weekly, t.countries), path)
    return read_table(spark, path)


def silver_eurostat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each dataset's latest valid cube, written and read back; payloads that are not
    valid JSON are written to the quarantine instead."""
    t = Tables(spark, data_dir)
    root = lake_root(spark, data_dir)
    write_table(silver.quarantined_cubes(t.eurostat_cubes), f"{root}/quarantine/eurostat_cubes")
    path = f"{root}/silver/eurostat"
    cells = silver.silver_eurostat(t.eurostat_cubes).select("dataset", "geo", "period", "dims", "value", "status")
    write_table(cells, path)
    return read_table(spark, path)


def filter_eu_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """WHO records of EU members reported per year, from every run."""
    t = Tables(spark, data_dir)
    return silver.filter_eu_yearly(t.who_records, t.countries).select(
        "record_id", "indicator_code", "spatial_dim", "time_dim", "dim1", "dim2", "numeric_value", "run_id")


def filter_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eurostat cells of the EU-27 aggregate."""
    cells = silver.silver_eurostat(Tables(spark, data_dir).eurostat_cubes)
    return statistics.filter_geo(cells).select("dataset", "geo", "period", "dims", "value", "status")
