"""Fetching the WHO, Eurostat and ECDC services as Spark sources (unpaged requests, one per
indicator, dataset or feed, spread over tasks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.sources.api import or_stop, scan_pages
from envlake.sources.tables import SCHEMAS

_WHO_FIELDS = {
    "Id": ("record_id", "bigint"), "IndicatorCode": ("indicator_code", "string"),
    "SpatialDimType": ("spatial_dim_type", "string"), "SpatialDim": ("spatial_dim", "string"),
    "TimeDimType": ("time_dim_type", "string"), "TimeDim": ("time_dim", "int"), "Dim1Type": ("dim1_type", "string"),
    "Dim1": ("dim1", "string"), "Dim2Type": ("dim2_type", "string"), "Dim2": ("dim2", "string"),
    "Value": ("value", "string"), "NumericValue": ("numeric_value", "double"), "Low": ("low", "double"),
    "High": ("high", "double"), "Date": ("date_modified", "string"),
}
WHO_RESPONSE = "struct<value: array<struct<" + ", ".join(f"{k}: {t}" for k, (_, t) in _WHO_FIELDS.items()) + ">>>"


def _keys(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def scan_who(spark: SparkSession, conf: dict, indicators: list[str] | None = None) -> DataFrame:
    """WHO indicator records, one request per indicator; a response without ``value`` gives none."""
    return who_records(or_stop(who_pages(spark, conf, indicators)))


def who_pages(spark: SparkSession, conf: dict, indicators: list[str] | None = None, in_order: bool = False) -> DataFrame:
    """The WHO service's answer per indicator."""
    return scan_pages(_keys(spark, indicators or seeds.WHO_INDICATORS, "indicator"), "who", "{key}", conf,
                      paged=False, in_order=in_order)


def who_records(pages: DataFrame) -> DataFrame:
    """The records in answers of the WHO service."""
    recs = pages.select(F.explode(F.from_json("payload", WHO_RESPONSE)["value"]).alias("r"))
    return recs.select(*[F.col(f"r.{k}").alias(n) for k, (n, _) in _WHO_FIELDS.items()]).withColumn(
        "date_modified", F.to_timestamp("date_modified"))


def scan_eurostat(spark: SparkSession, conf: dict, datasets: list[str] | None = None, geo: str = seeds.EU_AGGREGATE_GEO,
                  lang: str = "EN") -> DataFrame:
    """(dataset, payload): each dataset's JSON-stat document, untouched; ``geo`` is sent to the
    service, which filters there."""
    return eurostat_pages(spark, conf, datasets, geo, lang).select(F.col("key").alias("dataset"), "payload", "attempts", "error")


def eurostat_pages(spark: SparkSession, conf: dict, datasets: list[str] | None = None, geo: str = seeds.EU_AGGREGATE_GEO,
                   lang: str = "EN", in_order: bool = False) -> DataFrame:
    """Eurostat's answer per dataset."""
    return scan_pages(_keys(spark, datasets or seeds.EUROSTAT_DATASETS, "dataset"), "eurostat", "{key}", conf,
                      params={"geo": geo, "lang": lang}, paged=False, raw=True, in_order=in_order)


def scan_ecdc(spark: SparkSession, conf: dict) -> DataFrame:
    """The cases-and-deaths feed: a root-level JSON array, one row per element."""
    return ecdc_records(or_stop(ecdc_pages(spark, conf)))


def ecdc_pages(spark: SparkSession, conf: dict, in_order: bool = False) -> DataFrame:
    """The ECDC service's answer: its whole feed."""
    return scan_pages(_keys(spark, ["ecdc_covid"], "feed"), "ecdc", "{key}", conf, paged=False, raw=True, in_order=in_order)


def ecdc_records(pages: DataFrame) -> DataFrame:
    """The records in an answer of the ECDC service."""
    schema = "array<struct<" + ", ".join(
        f"{f.name}: {f.dataType.simpleString()}" for f in SCHEMAS["ecdc_weekly"].fields
        if f.name not in ("run_id", "ingested_at")) + ">>"
    return pages.select(F.explode(F.from_json("payload", schema)).alias("r")).select("r.*")
