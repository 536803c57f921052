"""Explicit schemas of the raw tables and a lazy reader over a folder of them.

Raw tables are Parquet files named ``<table>.parquet`` in one folder. They are always read with
an explicit schema, so a changed upstream type fails loudly instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from envlake.session import use_utc

_S, _L, _I, _D, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(("iso2", _S), ("iso3", _S), ("name", _S), ("eurostat_geo", _S), ("eu_member", _B)),
    "city_targets": _schema(("city_id", _L), ("iso2", _S), ("city", _S), ("city_rank", _I), ("aliases", T.ArrayType(_S))),
    "stations": _schema(
        ("location_id", _L), ("iso2", _S), ("locality", _S), ("name", _S), ("location_ord", _L),
        ("provider", _S), ("is_monitor", _B), ("latitude", _D), ("longitude", _D),
        ("datetime_first", _TS), ("datetime_last", _TS),
    ),
    "sensors": _schema(
        ("sensor_id", _L), ("location_id", _L),
        ("parameter", _schema(("id", _I), ("name", _S), ("units", _S))), ("sensor_ord", _I),
    ),
    "hourly_records": _schema(
        ("sensor_id", _L), ("hour_utc", _TS), ("value", _D), ("observed_count", _L), ("found", _L),
        ("page", _I), ("record_ord", _L), ("run_id", _S), ("ingested_at", _TS),
    ),
    "who_records": _schema(
        ("record_id", _L), ("indicator_code", _S), ("spatial_dim_type", _S), ("spatial_dim", _S),
        ("time_dim_type", _S), ("time_dim", _I), ("dim1_type", _S), ("dim1", _S), ("dim2_type", _S),
        ("dim2", _S), ("value", _S), ("numeric_value", _D), ("low", _D), ("high", _D),
        ("date_modified", _TS), ("run_id", _S), ("ingested_at", _TS),
    ),
    "eurostat_cubes": _schema(("run_id", _S), ("ingested_at", _TS), ("dataset", _S), ("payload", _S)),
    "ecdc_weekly": _schema(
        ("country", _S), ("country_code", _S), ("continent", _S), ("population", _L), ("indicator", _S),
        ("weekly_count", _L), ("year_week", _S), ("rate_14_day", _D), ("cumulative_count", _L),
        ("source", _S), ("note", _S), ("run_id", _S), ("ingested_at", _TS),
    ),
}

RAW_TABLES = list(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).hourly_records``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
