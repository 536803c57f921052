"""Versions of the hourly silver table, and runs taken out of it, on made-up landed records."""

from __future__ import annotations

import datetime as dt

import pytest

from envlake.operators.silver import silver_air_quality
from envlake.plans import revisions, silver
from envlake.sources.tables import SCHEMAS

# run, sensor, hour, value, minute of delivery: run b delivers one record before a's last, d brings the first one again
RECORDS = [
    ("a", 1, 0, 1.0, 0), ("a", 1, 1, None, 0), ("a", 1, 2, 3.0, 30), ("a", 1, 2, 3.0, 30),
    ("b", 1, 0, 1.0, 10), ("b", 1, 1, 2.0, 10), ("b", 1, 2, 9.0, 10), ("b", 2, 0, float("nan"), 10),
    ("c", 2, 0, None, 40), ("c", 1, 1, 5.0, 40),
    ("d", 1, 0, 7.0, 50), ("d", 3, 5, 4.0, 50),
]


def landed(spark, records=RECORDS):
    start = dt.datetime(2024, 1, 31, 22, tzinfo=dt.timezone.utc)
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(sensor, start + dt.timedelta(hours=hour), value, 1, 1, 1, hour, run, day + dt.timedelta(minutes=minute))
            for run, sensor, hour, value, minute in records]
    return spark.createDataFrame(rows, SCHEMAS["hourly_records"])


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_versions_read_back_as_they_stood(spark, scratch_dir):
    hourly = landed(spark)
    report = {r["run_id"]: tuple(r)[1:] for r in revisions.store_versions(hourly, f"{scratch_dir}/v", 3).collect()}
    assert report == {"a": (3, 3, 0, False), "b": (4, 1, 1, True), "c": (4, 0, 1, True), "d": (5, 1, 1, True)}
    for run, runs in (("b", "ab"), ("c", "abc"), ("d", "abcd")):
        assert rows_of(revisions.read_version(spark, f"{scratch_dir}/v", run)) == rows_of(silver_air_quality(hourly.where(hourly.run_id.isin(*runs))))
    for run in ("a", "unknown"):
        with pytest.raises(LookupError):
            revisions.read_version(spark, f"{scratch_dir}/v", run)


def test_a_stopped_store_keeps_its_versions(spark, scratch_dir):
    path = f"{scratch_dir}/v"
    first = landed(spark, [r for r in RECORDS if r[0] in "ab"])
    revisions.store_versions(first, path, 1)
    stood = rows_of(revisions.read_version(spark, path, "b"))
    spark.range(1).write.parquet(f"{path}/state=2/runs")  # a state that was never completed
    assert rows_of(revisions.read_version(spark, path, "b")) == stood and revisions.superseded_states(spark, path) == []
    revisions.store_versions(landed(spark), path, 3)
    assert rows_of(revisions.read_version(spark, path, "b")) == stood
    assert [place.rsplit("/", 1)[1] for place in revisions.superseded_states(spark, path)] == ["state=1", "state=2"]


def test_versions_of_nothing(spark, scratch_dir):
    assert revisions.store_versions(landed(spark, []), f"{scratch_dir}/v", 3).collect() == []
    with pytest.raises(ValueError):
        revisions.store_versions(landed(spark), f"{scratch_dir}/v", 0)


def test_a_withdrawn_run_stays_out(spark, scratch_dir):
    landed(spark).write.parquet(f"{scratch_dir}/hourly_records.parquet")
    table = f"{scratch_dir}/silver"
    found = {(r[0], r[1].day, r[1].hour): tuple(r)[2:] for r in revisions.withdraw_run(spark, scratch_dir, path=table).collect()}
    assert sorted(found.values(), key=repr) == [(4.0, None, None), (7.0, 1.0, "b")]
    for _ in range(2):  # a second withdrawal of the same run reports the same
        gone = revisions.withdraw_run(spark, scratch_dir, "c", table)
        assert sorted((r["sensor_id"], r["withdrawn_value"], r["restored_value"], r["restored_run_id"]) for r in gone.collect()) == [
            (1, 5.0, 2.0, "b"), (2, None, None, "b")]
    kept = rows_of(silver_air_quality(landed(spark, [r for r in RECORDS if r[0] in "ab"])))
    assert rows_of(silver.build_silver_air_quality(spark, scratch_dir, table)) == kept
    assert revisions.withdraw_run(spark, scratch_dir, "C", table).collect() == []
    assert sorted(silver.withdrawn_runs(spark, table)) == ["c", "d"]
    assert rows_of(silver.silver_air_quality(spark, scratch_dir)) == rows_of(silver_air_quality(landed(spark)))
