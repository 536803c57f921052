"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side that is sent whole to every task as a broadcast join side, and the bytes a value counts for.
BROADCAST_MAX_BYTES = 64 << 20
_VALUE_BYTES = {"string": 64, "array": 256, "map": 256, "struct": 128}


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, bound: int | None = None) -> DataFrame:
    """Hint a broadcast join only when the side is proven small.

    ``bound`` is a known upper bound on the side's rows (e.g. pollutants times selected cities);
    without one, the check counts no more rows than fit into ``max_bytes``. A larger side keeps a
    shuffle join, and adaptive execution may still turn it into a broadcast from measured sizes.
    """
    max_rows = max_bytes // (16 + sum(_VALUE_BYTES.get(kind.partition("<")[0], 8) for _, kind in df.dtypes))
    n = bound if bound is not None else df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def ts_lit(value: dt.datetime) -> Column:
    """A UTC timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def in_range(col: str | Column, date_from: dt.datetime, date_to: dt.datetime) -> Column:
    """Half-open range test ``date_from <= col < date_to``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(date_from)) & (c < ts_lit(date_to))


def valid_value(col: str = "value") -> Column:
    """A measured value that can enter statistics: not null, not NaN, at least 0."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def nan_to_null(col: str = "value") -> Column:
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pollutant_seed(spark: SparkSession, pollutants: dict[str, int]) -> DataFrame:
    """(pollutant, parameter_id) rows; as small as the argument."""
    return spark.createDataFrame(list(pollutants.items()), "pollutant string, parameter_id int")


def latest_run(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows of each group's latest run: largest ingested_at, then largest run_id.

    The latest run is found by an aggregate (one row per group and run, partially aggregated
    before the shuffle), then the rows are kept by a join on it, so no group is sorted whole.
    """
    runs = (
        df.groupBy(*group_cols, "run_id").agg(F.max("ingested_at").alias("_ing"))
        .groupBy(*group_cols).agg(F.max(F.struct("_ing", "run_id")).alias("_latest"))
        .select(*group_cols, F.col("_latest.run_id").alias("run_id"))
    )
    return df.join(runs, [*group_cols, "run_id"], "left_semi")


def latest_run_overall(df: DataFrame) -> DataFrame:
    """Rows of the table's single latest run (largest ingested_at, then run_id)."""
    run = (
        df.groupBy("run_id").agg(F.max("ingested_at").alias("_ing"))
        .agg(F.max(F.struct("_ing", "run_id")).alias("_latest"))
        .select(F.col("_latest.run_id").alias("run_id"))
    )
    return df.join(F.broadcast(run), "run_id", "left_semi")


def distinct_numbers(rows: DataFrame, keys: list[str], number: str, *measures: Column) -> DataFrame:
    """Rows per `keys` and 64 neighbouring values of `number` (an SQL expression, whole and not negative): `_n`, the
    distinct values among them, and the measures.

    The values are bits of a 64-bit integer, so re-delivered ones fold away in a hash aggregate before the shuffle,
    which carries up to 64 times fewer rows than a distinct count, and sums of `_n` are exact."""
    bits = F.expr(f"bit_or(shiftleft(1L, CAST(({number}) % 64 AS int)))").alias("_bits")
    return (rows.groupBy(*keys, F.expr(f"({number}) div 64").alias("_word")).agg(bits, *measures)
            .withColumn("_n", F.bit_count("_bits").cast("bigint")).drop("_word", "_bits"))


HOUR_NUMBER = "unix_seconds(hour_utc) div 3600"
RECORDS_A_TASK = 1_000_000


def tasks_for(records: DataFrame) -> int:
    """Number of tasks in which records of a stored table are few enough to be sorted in memory, whatever the table's size."""
    return max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // RECORDS_A_TASK))


@contextmanager
def read_in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Queries that run inside read their files in about `tasks` tasks or more.

    A task that deals records out to many others holds all that it reads until it ends. Hourly records take some thirty
    times their size on disk then, so a split of the usual size does not fit into memory. Small files and row groups
    are not split further."""
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.set(key, max(tasks, int(before or 0)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def with_month(hourly: DataFrame, *columns: str) -> DataFrame:
    """`columns` of the hourly records and their `month`, ready to be dealt out by month and sensor.

    Few records share their hour, so folding them before a shuffle only sorts and spills them. Deal the records out first;
    aggregates and windows that have `month` and `sensor_id` among their keys then need no other shuffle. `record_ord` is
    taken relative to the hour: that keeps its order within an hour, and as it hardly changes along a series, the shuffled
    records compress better. So do they with the columns that change at the end."""
    hour = F.coalesce(F.expr(HOUR_NUMBER), F.lit(0))
    relative = {"record_ord": (F.col("record_ord") - hour).alias("record_ord")}
    last = ["observed_count", "hour_utc", "value"]
    ordered = [c for c in columns if c not in last] + [c for c in last if c in columns]
    return hourly.select(F.trunc("hour_utc", "month").alias("month"), *[relative.get(c, F.col(c)) for c in ordered])
