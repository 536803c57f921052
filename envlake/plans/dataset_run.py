"""The run against the WHO, Eurostat and ECDC services: request every dataset, store each answer, report.

A service's datasets are requested in order, up to the first failure; what was answered before stays stored. The
ECDC feed comes last, after WHO and Eurostat have answered completely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.plans.ingest import DEFAULT_RUN_ID, indicator_documents
from envlake.sources import bronze, datasets

FEED = "ecdc_covid"


def _land(pages: DataFrame, folder: str) -> DataFrame:
    """The answers, written once so that no later step asks the service again."""
    pages.write.mode("overwrite").parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def _complete(pages: DataFrame) -> bool:
    return not pages.where(F.col("error").isNotNull()).limit(1).count()


def dataset_api_run(countries: DataFrame, conf: dict, root: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Fetch and store the current WHO indicators, Eurostat datasets and ECDC feed.

    Returns (source, dataset, status, records), a row per dataset: 'stored', 'failed', or 'not requested' after a
    failure. Beside the snapshots, the run leaves an index of their files per dataset and its outcome, which is
    'FAILED' if a request failed (``bronze.read_run_outcome``)."""
    spark, folder = countries.sparkSession, f"{root}/scans/datasets/run_id={run_id}"
    pages = {"who": _land(datasets.who_pages(spark, conf, in_order=True), f"{folder}/who"),
             "eurostat": _land(datasets.eurostat_pages(spark, conf, in_order=True), f"{folder}/eurostat")}
    if all(map(_complete, pages.values())):
        pages["ecdc"] = _land(datasets.ecdc_pages(spark, conf, in_order=True), f"{folder}/ecdc")
    answered = {source: answers.where("error IS NULL") for source, answers in pages.items()}

    run = F.lit(run_id).alias("run_id")
    indicators = [row["key"] for row in answered["who"].select("key").collect()]  # at most the codes asked for
    documents = {
        "who": indicator_documents(datasets.who_records(answered["who"]), countries, run_id, indicators) if indicators else None,
        "eurostat": answered["eurostat"].select("payload", F.col("key").alias("dataset"), run),
        "ecdc": datasets.ecdc_records(answered["ecdc"]).select("*", F.lit(FEED).alias("dataset"), run) if "ecdc" in answered else None}
    forms = {"who": ("json", bronze.WHO_DOC_SCHEMA, F.sum(F.size("records"))), "eurostat": ("parquet", bronze.PAYLOAD_SCHEMA, F.count("*")),
             "ecdc": ("json", bronze.ECDC_RECORD_SCHEMA, F.count("*"))}
    stored = []
    for source, docs in documents.items():
        if docs is not None and docs.limit(1).count():
            form, schema, records = forms[source]
            bronze.write_snapshots(docs, root, source, form)
            back = bronze.read_snapshots(spark, root, source, form, schema, run_id)
            stored.append(back.groupBy(F.col("stored_source").alias("source"), "dataset").agg(
                records.alias("records"), F.array_sort(F.collect_set("file_path")).alias("paths")))
    asked = ([("who", code) for code in seeds.WHO_INDICATORS] + [("eurostat", code) for code in seeds.EUROSTAT_DATASETS] + [("ecdc", FEED)])
    outcomes = reduce(DataFrame.unionByName, [answers.select(F.lit(source).alias("source"), F.col("key").alias("dataset"), "error")
                                              for source, answers in pages.items()]).withColumn("requested", F.lit(True))
    report = spark.createDataFrame(asked, "source string, dataset string").join(F.broadcast(outcomes), ["source", "dataset"], "left")
    empty = spark.createDataFrame([], "source string, dataset string, records bigint, paths array<string>")
    # Answers are few and small beside the data: one row per dataset.
    report = report.join(F.broadcast(reduce(DataFrame.unionByName, stored, empty)), ["source", "dataset"], "left").select(
        "source", "dataset", F.when(F.col("requested").isNull(), "not requested").when(F.col("error").isNull(), "stored")
        .otherwise("failed").alias("status"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "paths", "error")
    bronze.write_run_report(report, root, run_id)
    return bronze.read_run_report(spark, root, run_id).select("source", "dataset", "status", "records")
