"""Splitting the raw layer into the files that silver needs and an archive of all others.

A split is a folder of its own. It counts once its last table is written, and readers use the newest one that counts,
so a stop part-way leaves the split before it, and no landed row is lost or doubled. The tables that were split stay
as they are; their owner may delete them when the split has ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envlake.operators.archive import FILE_KEYS, archive_report, mark_idle
from envlake.session import lake_root
from envlake.sources.tables import SCHEMAS, Tables
from envlake.streaming.versions import listing

SOURCES = {"hourly_records": "openaq", "who_records": "who", "eurostat_cubes": "eurostat", "ecdc_weekly": "ecdc"}


def _splits(spark: SparkSession, path: str) -> dict[int, str]:
    return {int(name.removeprefix("split=")): place for name, place in listing(spark, path).items() if name.startswith("split=")}


def _stored(spark: SparkSession, place: str, name: str) -> DataFrame:
    return spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("archived", T.BooleanType())])).parquet(place)


def split_layer(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every raw table below `path`, idle files apart from those in use; returns (source, run_id, files,
    archived_files, archived_rows)."""
    spark = tables["hourly_records"].sparkSession
    folder = f"{path}/split={max(_splits(spark, path), default=0) + 1}"
    reports = []
    for name in FILE_KEYS:
        (mark_idle(tables[name], name).write.partitionBy("archived")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/{name}"))
        reports.append(archive_report(_stored(spark, f"{folder}/{name}", name), name, SOURCES[name]))
    return reduce(DataFrame.unionByName, reports)


def read_layer(spark: SparkSession, path: str, name: str, archived: bool = False) -> DataFrame:
    """A raw table as the newest complete split left it: the files in use, or the archived ones."""
    last = list(FILE_KEYS)[-1]
    complete = [n for n, place in _splits(spark, path).items() if "_SUCCESS" in listing(spark, f"{place}/{last}")]
    if not complete:
        raise LookupError(f"no complete split below {path}")
    return _stored(spark, f"{path}/split={max(complete)}/{name}", name).where(F.col("archived") == archived).drop("archived")


def archive_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the landed files that no silver table needs any more into the archive of the lake."""
    t = Tables(spark, data_dir)
    return split_layer({name: getattr(t, name) for name in FILE_KEYS}, f"{lake_root(spark, data_dir)}/raw")
