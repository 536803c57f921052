"""Cataloguing the bronze layer: infer each landed dataset's schema and register it for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.functions.documents import document_fields
from envlake.functions.jsonstat import is_json
from envlake.plans import ingest
from envlake.session import lake_root
from envlake.sources import bronze
from envlake.sources.tables import Tables


def catalog_bronze_tables(spark: SparkSession, root: str) -> DataFrame:
    """Infer schemas of the bronze JSON (and JSON-stat payloads) and register one temporary view per
    dataset family; returns (table_name, column_name, data_type, rows)."""
    views = {
        "bronze_openaq_hourly": spark.read.option("basePath", f"{root}/bronze/openaq/hourly").json(
            f"{root}/bronze/openaq/hourly"),
        "bronze_openaq_manifests": spark.read.option("basePath", f"{root}/bronze/openaq/manifests").json(
            f"{root}/bronze/openaq/manifests"),
        "bronze_who": spark.read.json(bronze.dataset_dir(root, "who")),
        "bronze_ecdc": spark.read.json(bronze.dataset_dir(root, "ecdc")),
        "bronze_eurostat": spark.read.parquet(bronze.dataset_dir(root, "eurostat"))
        .select(F.try_parse_json("payload").alias("document"), "dataset", "run_id"),
    }
    out = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        n = df.count()
        fields = [(name, f.name, f.dataType.simpleString(), n) for f in df.schema.fields]
        part = spark.createDataFrame(fields, "table_name string, column_name string, data_type string, rows bigint")
        out = part if out is None else out.unionByName(part)
    return out


def catalog_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a run of every source, then infer and register the bronze tables."""
    root = lake_root(spark, data_dir)
    ingest.write_hourly_bronze(spark, data_dir).count()
    ingest.city_manifest(spark, data_dir).count()
    ingest.write_dataset_bronze(spark, data_dir).count()
    return catalog_bronze_tables(spark, root)


def catalog_documents_of(cubes: DataFrame, view: str = "eurostat_documents") -> DataFrame:
    """(dataset, path, type, documents): the fields inside the valid JSON payloads of each dataset.

    Registers the documents as a view, whose column ``document`` SQL reads by field, such as
    ``document:dimension.geo.category``."""
    valid = cubes.where(is_json())
    valid.select("dataset", "run_id", F.try_parse_json("payload").alias("document")).createOrReplaceTempView(view)
    return (valid.select("dataset", F.explode(document_fields()).alias("field")).select("dataset", "field.*")
            .groupBy("dataset", "path", "type").agg(F.count("*").alias("documents")))


def catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and types inside all landed Eurostat documents."""
    return catalog_documents_of(Tables(spark, data_dir).eurostat_cubes)
