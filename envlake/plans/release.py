"""Publishing gold tables behind tests: readers get a table's newest release that passed, never a broken one.

Every release is a folder of its own, with a CSV copy and, written last, the Parquet table. It counts once that table
is complete, so a stop part-way leaves the release before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envlake.plans.gold import csv_ready, write_gold
from envlake.session import lake_root
from envlake.sources.lake import read_table
from envlake.streaming.versions import listing

# The columns that identify a row of each gold table.
KEYS = {
    "air_quality_trends": ["iso2", "city", "pollutant", "month"],
    "health_trends": ["indicator_code", "iso2", "breakdown", "year"],
    "weekly_covid_trends": ["iso2", "week_start"],
    "country_year_panel": ["iso2", "year"],
    "air_health_correlation": ["x", "y"],
    "regional_indicators": ["dataset", "region", "period", "dims"],
}


def table_failures(table: DataFrame, key: list[str]) -> dict[str, int]:
    """Rows with a null in a key column, rows that share their key with another, and 1 for a table without rows."""
    maps = {f.name for f in table.schema.fields if isinstance(f.dataType, T.MapType)}
    # Maps cannot be grouped by; their sorted entries can.
    parts = table.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c) for c in key])
    null = " OR ".join(f"`{c}` IS NULL" for c in key)
    rows, nulls = parts.agg(F.count("*"), F.count_if(F.expr(null))).first()
    repeated = parts.where(f"NOT ({null})").groupBy(*key).count().where("count > 1").agg(F.sum("count")).first()[0]
    return {"not_null": nulls, "unique": repeated or 0, "not_empty": int(rows == 0)}


def _releases(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    return {int(entry.removeprefix("release=")): path for entry, path in listing(spark, f"{root}/{name}").items() if entry.startswith("release=")}


def publish(table: DataFrame, root: str, name: str) -> None:
    """Add a release of the table; earlier ones stay as they are."""
    folder = f"{root}/{name}/release={max(_releases(table.sparkSession, root, name), default=0) + 1}"
    csv_ready(table).write.option("header", True).csv(f"{folder}/csv")
    table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/parquet")


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete release of a table, if there is any."""
    complete = {number: path for number, path in _releases(spark, root, name).items() if "_SUCCESS" in listing(spark, f"{path}/parquet")}
    return spark.read.parquet(f"{complete[max(complete)]}/parquet") if complete else None


def release_tables(tables: dict[str, DataFrame], keys: dict[str, list[str]], root: str) -> DataFrame:
    """Test every table, then publish those without a failure below `root`.

    The tables must be stored ones, so that what is published is what was tested. Returns (table_name, test, failures,
    published), a row per table and test."""
    failures = {name: table_failures(table, keys[name]) for name, table in tables.items()}
    passed = {name for name, found in failures.items() if not any(found.values())}
    for name in passed:
        publish(tables[name], root, name)
    rows = [(name, test, n, name in passed) for name, found in failures.items() for test, n in found.items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, test string, failures bigint, published boolean")


def tested_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables from refreshed silver, test them all, and publish the ones that pass."""
    paths = write_gold(spark, data_dir)
    return release_tables({name: read_table(spark, path) for name, path in paths.items()}, KEYS, f"{lake_root(spark, data_dir)}/releases")
