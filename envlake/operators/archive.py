"""Which landed files the silver tables still need. Every run stores all history again, so most files become idle.

A landed file is the rows of a raw table that share the columns in `FILE_KEYS`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envlake.operators.common import HOUR_NUMBER, latest_run, latest_run_overall, tasks_for, with_month
from envlake.operators.silver import latest_valid_cubes

FILE_KEYS = {
    "hourly_records": ["run_id", "sensor_id", "page"],
    "who_records": ["run_id", "indicator_code"],
    "eurostat_cubes": ["run_id", "dataset"],
    "ecdc_weekly": ["run_id"],
}


def _mark_idle_pages(hourly: DataFrame) -> DataFrame:
    """`mark_idle` of the hourly records, whose pages stay if one of their records is in the hourly silver table.

    The records are dealt out by sensor once. Both an hour's deliveries and a page lie in one task then."""
    dealt = with_month(hourly, *hourly.columns).repartition(tasks_for(hourly), "sensor_id")
    delivery = F.struct("ingested_at", "run_id", "record_ord", "page")
    wins = delivery.eqNullSafe(F.max(delivery).over(Window.partitionBy("sensor_id", "hour_utc")))
    # Pages are stored by hour, which compresses best.
    page = Window.partitionBy("sensor_id", "run_id", "page").orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    used = F.max("_wins").over(page)
    whole_key = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FILE_KEYS["hourly_records"]))
    absolute = F.col("record_ord") + F.coalesce(F.expr(HOUR_NUMBER), F.lit(0))  # with_month makes it relative
    return (dealt.withColumn("_wins", wins).withColumn("_used", used).withColumn("record_ord", absolute)
            .select(*hourly.columns, (~(F.col("_used") & whole_key)).alias("archived")))


USED_ROWS = {
    "who_records": lambda who: latest_run(who, ["indicator_code"]),
    "eurostat_cubes": latest_valid_cubes,
    "ecdc_weekly": latest_run_overall,
}


def mark_idle(rows: DataFrame, name: str) -> DataFrame:
    """The rows of a raw table with `archived`: true where no silver table needs their file."""
    if name == "hourly_records":
        return _mark_idle_pages(rows)
    used = USED_ROWS[name](rows).select(*FILE_KEYS[name]).distinct().withColumn("_used", F.lit(True))
    return rows.join(used, FILE_KEYS[name], "left").select(*rows.columns, F.col("_used").isNull().alias("archived"))


def archive_report(marked: DataFrame, name: str, source: str) -> DataFrame:
    """Per run: its files, the archived ones, and the rows in those."""
    files = marked.groupBy(*FILE_KEYS[name], "archived").agg(F.count("*").alias("n"))
    return files.groupBy(F.lit(source).alias("source"), "run_id").agg(
        F.count("*").alias("files"), F.count_if("archived").alias("archived_files"),
        F.sum(F.when(F.col("archived"), F.col("n")).otherwise(0)).alias("archived_rows"))
