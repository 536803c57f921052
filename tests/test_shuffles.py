"""Jobs over all hourly records shuffle them once, and sort nothing before that."""

from __future__ import annotations

import contextlib
import datetime as dt
import gzip
import io
import json
import os

from envlake.operators import common, lineage, revisions
from envlake.operators.archive import mark_idle
from envlake.operators.sensors import sensor_coverage_first_record
from envlake.sources.tables import SCHEMAS


def landed(spark):
    start, day = dt.datetime(2024, 1, 31, 22, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        (sensor, start + dt.timedelta(hours=hour), float(hour + run * (hour % 2)), 1, 4, 1, hour, f"run{run}", day + dt.timedelta(days=run))
        for run in range(3) for sensor in (1, 2) for hour in range(4)], SCHEMAS["hourly_records"])


def steps(df) -> list[str]:
    """The plan's sorts and shuffles, the first to run first."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    names = [line.lstrip(" :+-*()0123456789").split(" ")[0] for line in text.getvalue().splitlines()]
    return [name for name in reversed(names) if name in ("Sort", "Exchange")]


def test_value_revisions_shuffle_once(spark):
    found = lineage.value_revisions(landed(spark))
    assert steps(found) == ["Exchange", "Sort"]
    assert sorted((r["sensor_id"], r["hour_utc"].hour, *r[2:]) for r in found.collect()) == [
        (sensor, hour, 3, first, first + 2) for sensor in (1, 2) for hour, first in ((1, 3.0), (23, 1.0))]


def test_a_large_table_is_read_in_more_tasks(spark, scratch_dir):
    spark.range(0, 64, 1, 64).write.parquet(f"{scratch_dir}/t")
    parts = lambda: spark.read.parquet(f"{scratch_dir}/t").rdd.getNumPartitions()
    usual = parts()
    with common.read_in_tasks(spark, 1000):
        assert parts() == 64
        with common.read_in_tasks(spark, 1):  # never fewer than were asked for before
            assert parts() == 64
    assert parts() == usual < 64


def test_withdrawn_hours_are_dealt_to_tasks_that_can_sort_them(spark, monkeypatch):
    monkeypatch.setattr(common, "RECORDS_A_TASK", 1)
    hour = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    odd = spark.createDataFrame([(sensor, at, value, None, None, None, 0, run, hour) for sensor, at, value, run in (
        (None, hour, 1.0, "run2"), (None, hour, 2.0, "run1"), (7, None, 3.0, "run2"), (7, None, 3.0, "run2"), (8, hour, 4.0, None))], SCHEMAS["hourly_records"])
    found = revisions.withdrawn_hours(landed(spark).unionByName(odd), "run2")
    assert ", 29)" in found._jdf.queryExecution().toString()  # one for each record
    rows = [tuple(r) for r in found.collect()]
    assert sorted(r[2:] for r in rows if r[0] in (1, 2)) == sorted((float(h + 2 * (h % 2)), float(h + h % 2), "run1") for h in range(4) for _ in (1, 2))
    assert {r[0]: r[2:] for r in rows if r[0] not in (1, 2)} == {None: (1.0, 2.0, "run1"), 7: (3.0, None, None)}


def test_idle_pages_are_marked_in_one_shuffle(spark):
    marked = mark_idle(landed(spark), "hourly_records")
    assert steps(marked).count("Exchange") == 1
    found = marked.collect()
    assert {r["run_id"]: r["archived"] for r in found} == {"run0": True, "run1": True, "run2": False}
    assert sorted(tuple(r)[:-1] for r in found) == sorted(map(tuple, landed(spark).collect()))


def test_first_records_are_found_before_any_sort(spark):
    candidates = spark.createDataFrame([("DE", "a", n) for n in (1, 2, 3)], "iso2 string, city string, sensor_id bigint")
    found = sensor_coverage_first_record(candidates, landed(spark))
    assert steps(found)[0] == "Exchange"
    assert {r["sensor_id"]: r["coverage"] for r in found.collect()} == {1: 1, 2: 1, 3: 0}


def test_records_per_sensor_sort_nothing(spark):
    found = lineage.records_per_sensor(landed(spark))
    assert "Sort" not in steps(found)
    assert sorted(tuple(r) for r in found.collect()) == [(f"run{run}", sensor, 4, 4, 4, 1, False) for run in range(3) for sensor in (1, 2)]


def test_versions_shuffle_once(spark):
    hourly = landed(spark)
    runs = revisions.numbered_runs(hourly, 1).localCheckpoint()
    assert steps(revisions.hour_versions(hourly, runs)).count("Exchange") <= 2  # the records, and the run calendar
