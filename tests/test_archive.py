"""The archive of idle landed files: what stays is enough for silver, and nothing is lost."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from envlake.operators import silver
from envlake.operators.archive import FILE_KEYS, archive_report, mark_idle
from envlake.plans import archive
from envlake.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def report_of(marked, name):
    return {r["run_id"]: tuple(r)[2:] for r in archive_report(marked, name, "x").collect()}


def test_pages_stay_while_one_record_wins(spark):
    # Made-up pages (run, page, hour): run b brings page 1 again but not the second hour of page 2
    pages = [("a", 1, 0), ("a", 1, 0), ("a", 2, 1), ("a", 2, 2), ("b", 1, 0), ("b", 1, 1)]
    rows = [(7, DAY + dt.timedelta(hours=hour), None, 1, 1, page, hour, run, DAY + dt.timedelta(days=ord(run))) for run, page, hour in pages]
    assert report_of(mark_idle(spark.createDataFrame(rows, SCHEMAS["hourly_records"]), "hourly_records"), "hourly_records") == {
        "a": (2, 1, 2), "b": (1, 0, 0)}


def test_the_last_document_that_parses_stays(spark):
    # Made-up documents: the newest is broken
    cube = '{"id": ["geo"], "size": [1], "dimension": {"geo": {"category": {"index": {"DE": 0}}}}, "value": {"0": 1}}'
    rows = [(run, DAY + dt.timedelta(days=n), "d", text) for n, (run, text) in enumerate([("a", cube), ("b", cube), ("b", cube), ("c", cube + " <html>")])]
    rows.append(("c", DAY, "broken", "{"))
    marked = mark_idle(spark.createDataFrame(rows, SCHEMAS["eurostat_cubes"]), "eurostat_cubes")
    assert report_of(marked, "eurostat_cubes") == {"a": (1, 1, 1), "b": (1, 0, 0), "c": (2, 2, 2)}


def same(left, right):
    return Counter(map(repr, left.collect())) == Counter(map(repr, right.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_what_stays_gives_the_same_silver(spark, scratch_dir, folder):
    t = Tables(spark, data_dir(folder))
    everything = {name: getattr(t, name) for name in FILE_KEYS}
    with pytest.raises(LookupError):
        archive.read_layer(spark, scratch_dir, "ecdc_weekly")
    moved = archive.split_layer(everything, scratch_dir).collect()
    assert any(r["archived_files"] for r in moved) and {r["source"] for r in moved} == set(archive.SOURCES.values())
    stay = {name: archive.read_layer(spark, scratch_dir, name) for name in FILE_KEYS}
    for name, rows in everything.items():
        assert same(rows, stay[name].unionByName(archive.read_layer(spark, scratch_dir, name, archived=True)))
    assert same(silver.silver_air_quality(everything["hourly_records"]), silver.silver_air_quality(stay["hourly_records"]))
    assert same(silver.silver_who(everything["who_records"], t.countries), silver.silver_who(stay["who_records"], t.countries))
    assert same(silver.silver_ecdc(everything["ecdc_weekly"], t.countries), silver.silver_ecdc(stay["ecdc_weekly"], t.countries))
    assert same(silver.silver_eurostat(everything["eurostat_cubes"]), silver.silver_eurostat(stay["eurostat_cubes"]))
    assert not any(r["archived_files"] for r in archive.split_layer(stay, f"{scratch_dir}/again").collect())
