"""Inputs that must not shorten a result without a sign: long chains, failed requests, broken cubes."""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse

import pytest
from pyspark.errors import PySparkException

from envlake.functions import jsonstat, seeds
from envlake.operators import geo
from envlake.operators.components import connected_components
from envlake.plans.dataset_run import dataset_api_run
from envlake.sources import  datasets
from envlake.sources.tables import SCHEMAS


def test_a_long_line_of_stations_is_one_group(spark):
    step = 40 / 111_195  # 40 m of latitude
    line = [(k, "DE", 50 + k * step, 8.0) for k in range(130)] + [(500 + k, "DE", 52.0, 8.0) for k in range(60)] + [(900, "DE", 53.0, 8.0)]
    stations = spark.createDataFrame(line, "location_id bigint, iso2 string, latitude double, longitude double")
    groups = {(r["group_id"], r["group_size"]) for r in geo.colocated_station_groups(stations).collect()}
    assert groups == {(0, 130), (500, 60)}


def test_components_of_stars_rings_and_single_links(spark):
    links = [(5, k) for k in range(6, 40)] + [(k, 100 + (k - 99) % 20) for k in range(100, 120)] + [(300, 299), (7, 7), (400, 400)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 5 for k in range(5, 40)} | {k: 100 for k in range(100, 120)} | {299: 299, 300: 299, 400: 400}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def record(root: str, endpoint: str, key: str, page: int, body, statuses=(200,), since: str | None = None) -> None:
    """Write a made-up response of a service, on request for the part of a series from `since` on."""
    part = f"/from={since}" if since else ""
    folder = f"{root}/endpoint={endpoint}/key={urllib.parse.quote(key, safe='')}{part}/page={page}"
    os.makedirs(folder)
    with open(f"{folder}/response.json", "w", encoding="utf-8") as file:
        json.dump({"statuses": list(statuses), "text": json.dumps(body)}, file)


PM25, NO2 = ({"id": seeds.POLLUTANTS[name]} for name in ("pm25", "no2"))


def hour(count, day="2025-01-01"):
    """A made-up hourly record."""
    return {"value": 1.0, "period": {"datetimeFrom": {"utc": f"{day}T00:00:00Z"}}, "coverage": {"observedCount": count}}


def record_series(root: str, sensor: str, count: int | None, pages: list[int], probe=(200,), last=(200,)) -> None:
    """A made-up sensor: its first record's count, the records on each page, and the answers to the probe and the last page."""
    record(root, "first_hour", sensor, 1, {"results": [] if count is None else [hour(count)]}, probe)
    for page, n in enumerate(pages, 1):
        record(root, "hourly", sensor, page, {"meta": {"found": sum(pages)}, "results": [hour(1)] * n}, last if page == len(pages) else (200,))


@pytest.fixture()
def service(monkeypatch, scratch_dir):
    """A recorded service with its key set, and the cities to ask for."""
    monkeypatch.setenv("OPENAQ_API_KEY", "made-up")
    return {"transport": "files", "root": f"{scratch_dir}/responses", "backoff": 0.0}


def cities(spark, *names: str):
    return spark.createDataFrame([(k, name[:2], name[3:], k, None) for k, name in enumerate(names, 1)], SCHEMAS["city_targets"])


def test_a_failed_indicator_stops_the_scan(spark, scratch_dir):
    record(scratch_dir, "who", "A", 1, {"value": [{"Id": 1}]})
    conf = {"transport": "files", "root": scratch_dir}
    assert datasets.scan_who(spark, conf, ["A"]).count() == 1
    with pytest.raises(PySparkException, match="404"):
        datasets.scan_who(spark, conf, ["A", "B"]).collect()


@pytest.mark.parametrize("payload,complete", [('{"a":1}', True), (' [1, 2] ', True), ('"x"', True), ("null", True), ('{"a":1} x', False), ('{"a":1}}', False),
                                              ('{"a":1} <html>error', False), ('{"a":1},"b":2', False), ('{"a":', False), ("", False), (None, False)])
def test_only_whole_documents_are_json(spark, payload, complete):
    # Made-up documents, some followed by other text.
    frame = spark.createDataFrame([("r", "d", payload)], "run_id string, dataset string, payload string")
    assert bool(frame.select(jsonstat.is_json()).first()[0]) == complete
    assert frame.select(jsonstat.is_json_object()).first()[0] in ([True] if complete and payload.startswith("{") else [False, None])
