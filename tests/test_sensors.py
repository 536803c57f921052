"""Coverage scores and the choice of one sensor per city and pollutant."""

from __future__ import annotations

import datetime as dt

from envlake.operators import sensors
from envlake.sources.tables import SCHEMAS

RUN1, RUN2 = "r1", "r2"
T1, T2 = dt.datetime(2024, 2, 1, 6), dt.datetime(2024, 2, 15, 6)


def _candidates(spark, rows):
    return spark.createDataFrame(
        rows, "iso2 string, city string, city_id bigint, pollutant string, location_id bigint, location_ord bigint, "
              "sensor_id bigint, sensor_ord int")


def _hourly(spark, rows):
    full = [(s, h, v, oc, None, 1, ord_, run, ing) for s, h, v, oc, ord_, run, ing in rows]
    return spark.createDataFrame(full, SCHEMAS["hourly_records"])


def hour(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def test_ties_go_to_listing_order_and_zero_can_win(spark):
    cands = _candidates(spark, [
        ("DE", "Berlin", 1, "pm25", 10, 0, 7, 0), ("DE", "Berlin", 1, "pm25", 11, 1, 3, 0),
        ("PL", "Warsaw", 2, "no2", 20, 0, 99, 0)])
    rows = [(7, hour(i), 1.0, 1, i, RUN1, T1) for i in range(5)] + [(3, hour(i), 1.0, 1, i, RUN1, T1) for i in range(5)]
    cov = sensors.sensor_coverage_hours(cands, _hourly(spark, rows))
    got = {(r.city, r.sensor_id, r.observed_hours) for r in sensors.pick_best_sensor(cov).collect()}
    assert got == {("Berlin", 7, 5), ("Warsaw", 99, 0)}


def test_coverage_modes_disagree_as_designed(spark):
    cands = _candidates(spark, [("DE", "Berlin", 1, "pm25", 10, 0, 1, 0), ("DE", "Berlin", 1, "pm25", 10, 0, 2, 1)])
    rows = [(1, hour(0), 5.0, 4, 0, RUN1, T1)] + [(2, hour(i), 5.0, 1, i, RUN1, T1) for i in range(3)]
    h = _hourly(spark, rows)
    first = sensors.pick_best_sensor(sensors.sensor_coverage_first_record(cands, h)).collect()
    hours = sensors.pick_best_sensor(sensors.sensor_coverage_hours(cands, h)).collect()
    assert (first[0].sensor_id, first[0].observed_hours) == (1, 4)
    assert (hours[0].sensor_id, hours[0].observed_hours) == (2, 3)


def test_first_record_prefers_latest_delivery_and_counts_redeliveries_once(spark):
    cands = _candidates(spark, [("DE", "Berlin", 1, "pm25", 10, 0, 1, 0)])
    rows = [(1, hour(0), 5.0, 2, 0, RUN1, T1), (1, hour(0), 5.0, 9, 0, RUN2, T2), (1, hour(0), 5.0, 9, 0, RUN2, T2),
            (1, hour(1), 5.0, None, 1, RUN2, T2), (1, dt.datetime(2023, 12, 31), 1.0, 50, 5, RUN2, T2)]
    h = _hourly(spark, rows)
    assert sensors.sensor_coverage_first_record(cands, h).collect()[0].coverage == 9
    assert sensors.sensor_coverage_hours(cands, h).collect()[0].coverage == 2


def test_chosen_measurements_latest_run_wins_and_nan_is_null(spark):
    winners = spark.createDataFrame([("DE", "Berlin", "pm25", 1)], "iso2 string, city string, pollutant string, sensor_id bigint")
    rows = [(1, hour(0), 5.0, 1, 0, RUN1, T1), (1, hour(0), 6.0, 1, 0, RUN2, T2), (1, hour(1), float("nan"), 1, 1, RUN2, T2)]
    got = {r.hour_utc: r.value for r in sensors.chosen_measurements(winners, _hourly(spark, rows)).collect()}
    assert got == {hour(0): 6.0, hour(1): None}
