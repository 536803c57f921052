"""Approximate jobs within their stated error, and the gap-filled series' shape."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from envlake.operators import air_stats
from envlake.plans import air, air_gold, lineage
from tests.conftest import data_dir


def test_percentiles_within_one_percent_of_ranks(spark):
    d = data_dir("sf0.01")
    chosen = air.chosen_measurements(spark, d).toPandas()
    chosen = chosen[chosen.value.notna() & (chosen.value >= 0)]
    got = {(r.iso2, r.city, r.pollutant): r for r in air_gold.approx_hourly_percentiles(spark, d).collect()}
    assert len(got) == chosen.groupby(["iso2", "city", "pollutant"]).ngroups
    for key, grp in chosen.groupby(["iso2", "city", "pollutant"]):
        values = sorted(grp.value)
        n = len(values)
        r = got[key]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.98, r.p98)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (key, q)


def test_coverage_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(duckdb.sql(f"""
        SELECT sensor_id, count(DISTINCT hour_utc) FROM '{d}/hourly_records.parquet'
        WHERE hour_utc >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND hour_utc < TIMESTAMPTZ '2027-01-01 00:00:00+00'
        GROUP BY sensor_id""").fetchall())
    got = {r.sensor_id: r.approx_hours for r in lineage.approx_coverage_hours(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_gap_filled_series_is_complete(spark):
    t0 = dt.datetime(2024, 6, 1)
    valid_hours = [h for h in range(0, 72) if h % 5 != 0 and not 30 <= h < 40]
    rows = [("DE", "Berlin", "pm25", 1, t0 + dt.timedelta(hours=h), float(10 + h % 24), 1) for h in valid_hours]
    rows += [("DE", "Berlin", "pm25", 1, t0 + dt.timedelta(hours=5), float("nan"), 1)]
    schema = "iso2 string, city string, pollutant string, sensor_id bigint, hour_utc timestamp, value double, observed_count bigint"
    chosen = spark.createDataFrame(rows, schema)
    # A second, made-up candidate sensor of the city reports the gap hours 30 to 39.
    nb = spark.createDataFrame([("DE", "Berlin", "pm25", 2, t0 + dt.timedelta(hours=h), 20.0) for h in range(25, 45)],
                               "iso2 string, city string, pollutant string, sensor_id bigint, hour_utc timestamp, value double")
    out = {r.hour_utc: r for r in air_stats.hourly_gap_imputation(chosen, nb).collect()}
    lo, hi = min(valid_hours), max(valid_hours)
    assert sorted(out) == [t0 + dt.timedelta(hours=h) for h in range(lo, hi + 1)]
    assert all(r.value is not None for r in out.values())
    for h in valid_hours:
        r = out[t0 + dt.timedelta(hours=h)]
        assert r.method == "observed" and r.value == float(10 + h % 24)
    assert {out[t0 + dt.timedelta(hours=h)].method for h in range(30, 40)} == {"neighbours"}
