"""Gold build and publication: refresh silver, derive every gold table from silver, write them,
and export copies for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envlake.operators import air_stats, health, panel, statistics
from envlake.plans import silver as silver_jobs
from envlake.plans.chain import AirChain
from envlake.session import lake_root
from envlake.sources.lake import read_table, write_table
from envlake.sources.tables import Tables

GOLD_TABLES = ["air_quality_trends", "health_trends", "weekly_covid_trends", "country_year_panel",
               "air_health_correlation", "regional_indicators"]


def gold_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{lake_root(spark, data_dir)}/gold"


def build_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Refresh the silver tables, then the gold tables as DataFrames over silver."""
    air = silver_jobs.build_silver_air_quality(spark, data_dir).withColumn("record_ord", F.lit(0).cast("bigint"))
    who = silver_jobs.silver_who(spark, data_dir)
    ecdc = silver_jobs.silver_ecdc(spark, data_dir)
    cells = silver_jobs.silver_eurostat(spark, data_dir)
    countries = Tables(spark, data_dir).countries
    chain = AirChain(spark, data_dir, hourly=air)
    # The chosen series feed two gold tables; they are bounded by cities x pollutants x hours of
    # the range, so they are materialized once.
    chosen = chain.chosen.checkpoint()
    exposure = air_stats.country_year_exposure(chosen)
    emissions = statistics.emissions_trends(cells, countries)
    panel_df = panel.country_year_panel(exposure, who, ecdc, emissions, countries)
    return {
        "air_quality_trends": air_stats.monthly_trends(chosen),
        "health_trends": health.health_trends(who),
        "weekly_covid_trends": health.weekly_covid_trends(ecdc),
        "country_year_panel": panel_df,
        "air_health_correlation": panel.air_health_correlation(panel_df),
        "regional_indicators": statistics.regional_indicators(cells, countries),
    }


def write_gold(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write every gold table (a rerun replaces them); the panel is written before the
    correlations that read it."""
    root = gold_dir(spark, data_dir)
    tables = build_gold_tables(spark, data_dir)
    paths = {}
    panel_path = write_table(tables["country_year_panel"], f"{root}/country_year_panel")
    stored_panel = read_table(spark, panel_path)
    tables["air_health_correlation"] = panel.air_health_correlation(stored_panel)
    paths["country_year_panel"] = panel_path
    for name in GOLD_TABLES:
        if name not in paths:
            paths[name] = write_table(tables[name], f"{root}/{name}")
    return paths


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every gold table from refreshed silver; one row per table with its row count."""
    paths = write_gold(spark, data_dir)
    counts = [(name, read_table(spark, paths[name]).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def csv_ready(df: DataFrame) -> DataFrame:
    """Maps, arrays and structs become JSON text so the table fits CSV."""
    nested = (T.MapType, T.ArrayType, T.StructType)
    return df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each gold table as Parquet and as CSV with a header; count what reads back."""
    paths = write_gold(spark, data_dir)
    out = f"{lake_root(spark, data_dir)}/published"
    rows = []
    for name in GOLD_TABLES:
        table = read_table(spark, paths[name])
        pq = f"{out}/parquet/{name}"
        table.write.mode("overwrite").parquet(pq)
        back = spark.read.parquet(pq)
        rows.append((name, "parquet", back.count(), len(back.columns)))
        csv = f"{out}/csv/{name}"
        csv_ready(table).write.mode("overwrite").option("header", True).csv(csv)
        back = spark.read.option("header", True).option("multiLine", True).csv(csv)
        rows.append((name, "csv", back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "table_name string, format string, rows_read bigint, column_count int")
