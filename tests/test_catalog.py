"""What the landed files hold: fields of documents, tables of the raw layer, and where each dataset is stored."""

from __future__ import annotations

import json
import os

from envlake.functions import seeds
from envlake.operators import statistics
from envlake.plans import catalog, ingest
from tests.conftest import data_dir


def test_fields_of_documents_are_listed_by_path_and_type(spark):
    # Made-up documents of two shapes, and one with text behind its end.
    first = {"id": ["geo"], "value": {"0": 1, "7": None}, "dimension": {"geo": {"label": "place", "category": {"index": {"DE": 0}, "label": {"DE": "Germany"}}}}}
    second = {"value": [1.5, True], "a.b": {}, "status": {"value": {"x": "y"}}}
    rows = [("r1", "d", json.dumps(first)), ("r2", "d", json.dumps(second)), ("r3", "d", json.dumps(first) + "x"), ("r1", "e", "[[], 1]")]
    found = {(r["dataset"], "/".join(r["path"]), r["type"]): r["documents"] for r in catalog.catalog_documents_of(
        spark.createDataFrame(rows, "run_id string, dataset string, payload string"), "made_up_documents").collect()}
    one = {("", "object"): 2, ("id", "array"): 1, ("id/*", "string"): 1, ("value", "object"): 1, ("value/*", "number"): 2, ("value/*", "null"): 1,
           ("dimension", "object"): 1, ("dimension/geo", "object"): 1, ("dimension/geo/label", "string"): 1, ("dimension/geo/category", "object"): 1,
           ("dimension/geo/category/index", "object"): 1, ("dimension/geo/category/index/*", "number"): 1,
           ("dimension/geo/category/label", "object"): 1, ("dimension/geo/category/label/*", "string"): 1, ("value", "array"): 1,
           ("value/*", "boolean"): 1, ("a.b", "object"): 1, ("status", "object"): 1, ("status/*", "object"): 1, ("status/*/*", "string"): 1}
    assert found == {("d", *key): n for key, n in one.items()} | {("e", "", "array"): 1, ("e", "*", "array"): 1, ("e", "*", "number"): 1}
    assert spark.sql("SELECT document:dimension.geo.label::string FROM made_up_documents WHERE run_id = 'r1' AND dataset = 'd'").first()[0] == "place"


def test_the_raw_layer_is_catalogued_and_indexed(spark):
    folder = data_dir("sf0.001")
    columns = {(r["table_name"], r["column_name"]): r for r in catalog.catalog_bronze(spark, folder).collect()}
    assert columns["bronze_openaq_hourly", "sensor_id"]["data_type"] == "bigint" and columns["bronze_ecdc", "weekly_count"]["data_type"] == "bigint"
    assert columns["bronze_who", "indicator"]["rows"] == len(seeds.WHO_INDICATORS) and columns["bronze_eurostat", "document"]["data_type"] == "variant"
    assert spark.table("bronze_openaq_hourly").count() == columns["bronze_openaq_hourly", "page"]["rows"]
    files = {(r["source"], r["dataset"]): r["paths"] for r in ingest.stored_files_index(spark, folder).collect()}
    assert {dataset for source, dataset in files if source == "who"} == set(seeds.WHO_INDICATORS) and ("ecdc", "ecdc_covid") in files
    assert all(paths and all(f"dataset={dataset}/" in path and os.path.exists(path.removeprefix("file://").removeprefix("file:")) for path in paths)
               for (_, dataset), paths in files.items())


def test_a_scheduled_run_reports_every_source(spark):
    found = {r["source"]: (r["status"], r["objects"]) for r in ingest.scheduled_refresh(spark, data_dir("sf0.001"), "run_1", delays=()).collect()}
    cities = ingest.city_manifest(spark, data_dir("sf0.001")).count()
    assert found == {"openaq": ("OK", cities), "who": ("OK", 14), "eurostat": ("OK", found["eurostat"][1]), "ecdc": ("OK", 1)} and found["eurostat"][1] > 0


def test_cells_of_the_aggregate_only(spark):
    cells = spark.createDataFrame([("d", "EU27_2020", 1.0), ("d", "DE", 2.0), ("d", None, 3.0)], "dataset string, geo string, value double")
    assert [r["value"] for r in statistics.filter_geo(cells).collect()] == [1.0]
