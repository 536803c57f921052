"""Physical plans: pushdown, pruning, broadcasts, where Python runs, and partition independence."""

from __future__ import annotations

from envlake.plans import air
from envlake.plans.chain import AirChain
from envlake.plans.ingest import with_retries
from tests.conftest import data_dir


def _plan(df, mode: str = "formatted") -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def test_range_filter_and_pruning_reach_the_scan(spark):
    c = AirChain(spark, data_dir("sf0.001"))
    plan = _plan(c.coverage_hours)
    assert "GreaterThanOrEqual(hour_utc,2024-01-01" in plan and "LessThan(hour_utc,2027-01-01" in plan
    assert "ReadSchema: struct<sensor_id:bigint,hour_utc:timestamp>" in plan


def test_winners_are_broadcast_into_the_series(spark):
    plan = _plan(AirChain(spark, data_dir("sf0.001")).chosen)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_python_runs_only_over_distinct_labels(spark):
    from envlake.operators import places
    from envlake.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    matches = places.match_cities(t.stations, places.top_cities(t.city_targets), places.city_keys(t.city_targets))
    lines = _plan(matches, "simple").splitlines()
    python_nodes = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert python_nodes
    for i in python_nodes:
        assert "HashAggregate" in lines[i + 1], lines[i]


def test_result_does_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(air.best_sensor(spark, data_dir("sf0.01")).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(air.best_sensor(spark, data_dir("sf0.01")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_retries_wait_10_20_40_then_give_up():
    waits, calls = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("made-up failure for the test")
        return "done"
    assert with_retries(flaky, sleep=waits.append) == "done" and waits == [10.0, 20.0]
    waits.clear()
    try:
        with_retries(lambda: (_ for _ in ()).throw(RuntimeError("always")), sleep=waits.append)
    except RuntimeError:
        pass
    assert waits == [10.0, 20.0, 40.0]
