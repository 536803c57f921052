"""Ingestion runs: choose and land the air-quality series, store the WHO, Eurostat and ECDC
snapshots, and the scheduled run that chains them and refreshes silver.

Every job takes a ``run_id`` (default 'local') and writes under the lake root; rerunning a
run_id replaces that run's output only.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.functions.jsonstat import is_json_object
from envlake.operators import geo, history, ingest, places, sensors
from envlake.operators.common import latest_run, latest_run_overall
from envlake.operators.silver import filter_eu_yearly
from envlake.plans.chain import AirChain
from envlake.session import lake_root
from envlake.sources import bronze
from envlake.sources.tables import Tables

DEFAULT_RUN_ID = "local"


# ---------------------------------------------------------------- air quality

def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of an air-quality run: cities without stations, pollutants without sensors,
    and the chosen sensor with the API's record claim."""
    c = AirChain(spark, data_dir)
    return ingest.run_report(places.cities_without_locations(c.selected, c.matches),
                             sensors.missing_pollutants(c.matches, c.candidates), c.winners_first_record, c.hourly)


def bronze_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object key of every landed page of a chosen sensor."""
    c = AirChain(spark, data_dir)
    return ingest.bronze_object_keys(c.winners_first_record, c.hourly, ingest.city_slugs(c.selected))


def winner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each city's chosen sensor changes run by run."""
    c = AirChain(spark, data_dir)
    return history.winner_history(c.candidates, c.hourly, c.date_from, c.date_to)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of one country within 50 m of each other, grouped transitively."""
    return geo.colocated_station_groups(Tables(spark, data_dir).stations)


def land_hourly(c: AirChain, run_id: str, root: str) -> str:
    pages = ingest.landed_pages(c.chosen_first_record, ingest.city_slugs(c.selected), run_id)
    return bronze.write_hourly_pages(pages, root, run_id)


def land_manifests(c: AirChain, run_id: str, root: str) -> str:
    slugs = ingest.city_slugs(c.selected)
    manifests = ingest.city_manifests(c.matches, c.winners_first_record, run_id, c.date_from, c.date_to).join(
        slugs, ["iso2", "city"])
    return bronze.write_manifests(manifests, root, run_id)


def write_hourly_bronze(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Land the winners' records of a run and read them back from the written folder."""
    root = lake_root(spark, data_dir)
    land_hourly(AirChain(spark, data_dir), run_id, root)
    return bronze.read_hourly_pages(spark, root, run_id).select(
        "run_id", "iso2", "city_slug", "pollutant", "sensor_id", "page", "hour_utc", "value")


def city_manifest(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                  run_day: dt.datetime = seeds.DATE_TO) -> DataFrame:
    """Write one manifest per located city for the run and read them back; ``run_day``, midnight UTC
    of the day of the run, ends the range of the series."""
    root = lake_root(spark, data_dir)
    land_manifests(AirChain(spark, data_dir, date_to=run_day), run_id, root)
    return bronze.read_manifests(spark, root, run_id).select(
        "run_id", "iso2", "city", "date_from", "date_to", "chosen_sensors")


def openaq_run(c: AirChain, run_id: str, root: str) -> DataFrame:
    """The whole air-quality run over landed records: land the winners' series, write the manifests, report."""
    land_hourly(c, run_id, root)
    land_manifests(c, run_id, root)
    return ingest.run_report(places.cities_without_locations(c.selected, c.matches),
                             sensors.missing_pollutants(c.matches, c.candidates), c.winners_first_record, c.hourly)


def openaq_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole air-quality ingestion run under the default run id; returns the run report."""
    return openaq_run(AirChain(spark, data_dir), DEFAULT_RUN_ID, lake_root(spark, data_dir))


# ---------------------------------------------------------------- datasets

def who_documents(who: DataFrame, countries: DataFrame, run_id: str,
                  indicators: list[str] | None = None) -> DataFrame:
    """One document per indicator: its current EU yearly records (latest run), possibly empty."""
    return indicator_documents(latest_run(who, ["indicator_code"]), countries, run_id,
                               seeds.WHO_INDICATORS if indicators is None else indicators)


def indicator_documents(current: DataFrame, countries: DataFrame, run_id: str, codes: list[str]) -> DataFrame:
    """One document per indicator code: its EU yearly records among the `current` ones, possibly none."""
    spark = current.sparkSession
    kept = filter_eu_yearly(current, countries)
    fields = [f.name for f in bronze.WHO_DOC_SCHEMA["records"].dataType.elementType.fields]
    nested = kept.groupBy("indicator_code").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("records"))
    code_df = spark.createDataFrame([(c,) for c in codes], "indicator_code string")
    empty = F.array().cast(bronze.WHO_DOC_SCHEMA["records"].dataType)
    return (F.broadcast(code_df).join(nested, "indicator_code", "left")
            .select(F.col("indicator_code").alias("indicator"), F.coalesce("records", empty).alias("records"),
                    F.col("indicator_code").alias("dataset"), F.lit(run_id).alias("run_id")))


def eurostat_documents(cubes: DataFrame, run_id: str) -> DataFrame:
    """Each dataset's current payload (latest run), unchanged, valid or not."""
    return latest_run(cubes, ["dataset"]).select("payload", "dataset",
                                                 F.lit(run_id).alias("run_id"))


def ecdc_documents(ecdc: DataFrame, run_id: str) -> DataFrame:
    """The current ECDC feed (latest run), unfiltered, one record per line."""
    cols = [f.name for f in bronze.ECDC_RECORD_SCHEMA.fields]
    return latest_run_overall(ecdc).select(*cols, F.lit("ecdc_covid").alias("dataset"), F.lit(run_id).alias("run_id"))


def store_who(t: Tables, run_id: str, root: str) -> DataFrame:
    bronze.write_snapshots(who_documents(t.who_records, t.countries, run_id), root, "who", "json")
    return bronze.read_snapshots(t.spark, root, "who", "json", bronze.WHO_DOC_SCHEMA, run_id)


def store_eurostat(t: Tables, run_id: str, root: str) -> DataFrame:
    bronze.write_snapshots(eurostat_documents(t.eurostat_cubes, run_id), root, "eurostat", "parquet")
    return bronze.read_snapshots(t.spark, root, "eurostat", "parquet", bronze.PAYLOAD_SCHEMA, run_id)


def store_ecdc(t: Tables, run_id: str, root: str) -> DataFrame:
    bronze.write_snapshots(ecdc_documents(t.ecdc_weekly, run_id), root, "ecdc", "json")
    return bronze.read_snapshots(t.spark, root, "ecdc", "json", bronze.ECDC_RECORD_SCHEMA, run_id)


def who_ingest_run(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Store one WHO snapshot per indicator for the run; report the records kept per indicator."""
    t = Tables(spark, data_dir)
    stored = store_who(t, run_id, lake_root(spark, data_dir))
    return stored.select("run_id", F.col("dataset").alias("indicator_code"),
                         F.size("records").cast("bigint").alias("records_kept"))


def eurostat_ingest_run(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Store each dataset's current JSON-stat document unchanged for the run."""
    t = Tables(spark, data_dir)
    stored = store_eurostat(t, run_id, lake_root(spark, data_dir))
    return stored.select("run_id", "dataset", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                         is_json_object().alias("valid_json"))


def ecdc_ingest_run(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Store the current ECDC feed unfiltered as one snapshot for the run."""
    t = Tables(spark, data_dir)
    stored = store_ecdc(t, run_id, lake_root(spark, data_dir))
    return stored.groupBy("run_id").agg(
        F.count("*").alias("records"), F.count_distinct("country_code").alias("countries"),
        F.count_distinct("year_week").alias("weeks"))


def write_dataset_bronze(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Store the WHO, Eurostat and ECDC snapshots of the run; count the records read back."""
    t = Tables(spark, data_dir)
    root = lake_root(spark, data_dir)
    src = F.col("stored_source").alias("source")
    who = store_who(t, run_id, root).select(src, "dataset", "run_id", F.size("records").cast("bigint").alias("rows"))
    euro = store_eurostat(t, run_id, root).groupBy(src, "dataset", "run_id").agg(F.count("*").alias("rows"))
    ecdc = store_ecdc(t, run_id, root).groupBy(src, "dataset", "run_id").agg(F.count("*").alias("rows"))
    return who.unionByName(euro).unionByName(ecdc)


def stored_files_index(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """After storing the run's snapshots, the files holding each (source, dataset)."""
    t = Tables(spark, data_dir)
    root = lake_root(spark, data_dir)
    parts = [store_who(t, run_id, root), store_eurostat(t, run_id, root), store_ecdc(t, run_id, root)]
    cols = ["run_id", F.col("stored_source").alias("source"), "dataset", "file_path"]
    files = parts[0].select(*cols)
    for p in parts[1:]:
        files = files.unionByName(p.select(*cols))
    return files.groupBy("run_id", "source", "dataset").agg(F.array_sort(F.collect_set("file_path")).alias("paths"))


# ---------------------------------------------------------------- scheduled run

def with_retries(job, delays: tuple[float, ...] = (10.0, 20.0, 40.0), sleep=time.sleep):
    """Run ``job()``; on failure retry after each delay in turn, then give up."""
    for delay in (*delays, None):
        try:
            return job()
        except Exception:
            if delay is None:
                raise
            sleep(delay)


def scheduled_refresh(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                      delays: tuple[float, ...] = (10.0, 20.0, 40.0)) -> DataFrame:
    """One scheduled run: air quality (retried), then WHO and Eurostat side by side, then ECDC,
    then the silver tables; one status row per source."""
    from envlake.plans import silver as silver_jobs

    root = lake_root(spark, data_dir)
    t = Tables(spark, data_dir)

    def openaq() -> int:
        openaq_run(AirChain(spark, data_dir), run_id, root)
        return bronze.read_manifests(spark, root, run_id).count()

    counts = {"openaq": with_retries(openaq, delays)}
    with ThreadPoolExecutor(max_workers=2) as pool:
        who_f = pool.submit(lambda: store_who(t, run_id, root).count())
        euro_f = pool.submit(lambda: store_eurostat(t, run_id, root).count())
        counts["who"], counts["eurostat"] = who_f.result(), euro_f.result()
    # The ECDC feed is stored as one snapshot of the run.
    counts["ecdc"] = 1 if store_ecdc(t, run_id, root).limit(1).count() else 0
    for build in (silver_jobs.build_silver_air_quality, silver_jobs.silver_who, silver_jobs.silver_ecdc,
                  silver_jobs.silver_eurostat):
        build(spark, data_dir).count()
    rows = [(s, "OK", int(counts[s])) for s in ("openaq", "who", "eurostat", "ecdc")]
    return spark.createDataFrame(rows, "source string, status string, objects bigint")
