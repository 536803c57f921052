"""Forecasts, regressions and sensor comparisons against plain computations over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from envlake.operators import air_stats, association, forecast
from envlake.plans import air_gold
from tests.conftest import data_dir

DAILY = "iso2 string, city string, pollutant string, day date, mean double"


def days(city: str, means: list[float], gap: int = 0) -> list[tuple]:
    """Daily means from 2025-01-01 on, with missing days after the third."""
    return [("DE", city, "pm25", dt.date(2025, 1, 1) + dt.timedelta(k + gap * (k > 2)), v) for k, v in enumerate(means)]


def test_forecasts_cover_the_held_out_days_and_the_next_one(spark):
    rows = days("A", [5.0] * 10, gap=4) + days("B", [7.0]) + days("C", [1.0, 3.0])
    found = {(r["city"], r["day"]): (r["predicted"], r["actual"]) for r in forecast.next_day_forecasts(spark.createDataFrame(rows, DAILY)).collect()}
    assert found == {("A", dt.date(2025, 1, 13)): (5.0, 5.0), ("A", dt.date(2025, 1, 14)): (5.0, 5.0), ("A", dt.date(2025, 1, 15)): (5.0, None),
                     ("B", dt.date(2025, 1, 2)): (7.0, None), ("C", dt.date(2025, 1, 2)): (1.0, 3.0),
                     ("C", dt.date(2025, 1, 3)): (found["C", dt.date(2025, 1, 3)][0], None)}


def test_later_days_never_change_a_forecast():
    rng = np.random.default_rng(1)
    means = rng.gamma(3, 4, 200)
    whole = forecast.one_step_forecasts(means)
    for known in (1, 2, 50, 199):
        changed = np.concatenate([means[:known], rng.gamma(9, 9, 200 - known)])
        assert (forecast.one_step_forecasts(changed)[:known] == whole[:known]).all()
    assert len(whole) == 200 and (whole >= 0).all() and np.isfinite(whole).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_the_last_day(spark, scale):
    daily = air_gold.air_quality_daily(spark, data_dir(scale)).checkpoint()
    last = {}
    for r in daily.orderBy("day").collect():
        last.setdefault((r["city"], r["pollutant"]), []).append((r["day"], r["mean"]))
    made = forecast.next_day_forecasts(daily).where("actual IS NOT NULL").collect()
    repeated = [abs(r["actual"] - max(x for x in last[r["city"], r["pollutant"]] if x[0] < r["day"])[1]) for r in made]
    assert np.mean([abs(r["predicted"] - r["actual"]) for r in made]) <= 0.88 * np.mean(repeated)


def dummies_fit(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Least squares with one column per country, solved at once."""
    places = sorted({r[0] for r in rows})
    x = np.array([[*r[2:], *(r[0] == place for place in places)] for r in rows], float)
    y = np.array([r[1] for r in rows])
    solved = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ solved) ** 2).sum() / (len(y) - x.shape[1])
    return solved[:len(rows[0]) - 2], np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))[:len(rows[0]) - 2]


def test_regression_equals_a_solution_with_a_column_per_country(spark):
    rng = np.random.default_rng(2)
    rows = []
    for place in range(6):
        for _ in range(3 + place):
            a, b = rng.normal(30000, 5000), rng.normal(30, 3)
            rows.append((str(place), float(100 * place + 0.002 * a - 1.5 * b + rng.normal()), float(a), float(b)))
    frame = spark.createDataFrame([("o", *r) for r in rows], "outcome string, iso2 string, value double, a double, b double")
    found = association.associations(frame.repartition(3), ["o", "none"], ["a", "b"]).collect()
    coefficients, errors = dummies_fit(rows)
    assert [(r["outcome"], r["factor"], r["observations"], r["countries"]) for r in found] == [
        ("o", "a", 33, 6), ("o", "b", 33, 6), ("none", "a", 0, 0), ("none", "b", 0, 0)]
    assert np.allclose([r["coefficient"] for r in found[:2]], coefficients) and np.allclose([r["std_error"] for r in found[:2]], errors)
    assert found[2]["coefficient"] is None and found[3]["std_error"] is None
    for second in ("2 * a + 1", "CAST(iso2 AS double)"):  # collinear; constant within each country
        assert {r["coefficient"] for r in association.associations(frame.withColumn("b", F.expr(second)), ["o"], ["a", "b"]).collect()} == {None}
    few = frame.groupBy("outcome", "iso2").agg(*[F.first(c).alias(c) for c in ("value", "a", "b")])
    assert {(r["observations"], r["std_error"]) for r in association.associations(few, ["o"], ["a", "b"]).collect()} == {(6, None)}


def test_low_cost_sensors_are_compared_over_common_hours(spark):
    kinds = [("DE", "A", "pm25", 1, True), ("DE", "A", "pm25", 2, False), ("DE", "A", "pm25", 3, False), ("DE", "A", "pm25", 4, None),
             ("DE", "B", "pm25", 5, False), ("DE", "C", "no2", 6, None)]
    rng, rows = random.Random(3), []
    for sensor in range(1, 7):
        rows += [(sensor, dt.datetime(2025, 1, 1, hour), rng.choice([None, float("nan"), -1.0, 2.0, 5.5, 9.0])) for hour in range(24)]
    frame = spark.createDataFrame(rows, "sensor_id bigint, hour_utc timestamp, value double")
    found = {r["city"]: tuple(r)[3:] for r in air_stats.provider_bias(spark.createDataFrame(
        kinds + kinds[:2], "iso2 string, city string, pollutant string, sensor_id bigint, is_monitor boolean"), frame).collect()}
    good = {(s, h): v for s, h, v in rows if v is not None and v >= 0}
    both = [np.mean([good[s, h] for s in (2, 3) if (s, h) in good]) - good[1, h] for _, h in good if _ == 1 and ((2, h) in good or (3, h) in good)]
    assert found["A"][:3] == (2, 1, len(both)) and found["A"][3] == pytest.approx(np.mean(both))
    assert found["B"] == (1, 0, 0, None) and "C" not in found
