"""Operators checked against brute-force computations on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from envlake.operators import air_stats, geo


def _dist(a, b, r=6371008.8):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def test_colocated_groups_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        iso = rnd.choice(["DE", "PL"])
        base = rnd.choice([(52.52, 13.40), (50.06, 19.94), (60.0, 179.9999)])
        lat = base[0] + rnd.uniform(-0.0015, 0.0015)
        lon = base[1] + rnd.uniform(-0.0025, 0.0025)
        rows.append((i, iso, lat, lon))
    rows += [(1000, "DE", None, 13.4), (1001, "DE", 52.52, None), (1002, "DE", float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "location_id bigint, iso2 string, latitude double, longitude double")
    got = {r.location_id: (r.group_id, r.group_size) for r in geo.colocated_station_groups(df).collect()}
    pts = [r for r in rows if r[2] is not None and r[3] is not None and not math.isnan(r[2])]
    parent = {r[0]: r[0] for r in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if a[1] == b[1] and _dist(a[2:], b[2:]) <= 50:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in pts:
        comps.setdefault(find(p[0]), []).append(p[0])
    want = {m: (min(c), len(c)) for c in comps.values() if len(c) > 1 for m in c}
    assert got == want and len(want) > 0


def test_sigma_clip_equals_iterated_numpy(spark):
    rnd = random.Random(3)
    values = [rnd.gauss(20, 3) for _ in range(500)] + [80.0, 95.0, 31.0, 33.0, -1.0, float("nan")]
    t0 = dt.datetime(2024, 3, 1)
    rows = [("DE", "Berlin", "pm25", 1, t0 + dt.timedelta(hours=i), v, 1) for i, v in enumerate(values)]
    rows += [("FR", "Paris", "no2", 2, t0 + dt.timedelta(hours=i), 5.0, 1) for i in range(10)]
    chosen = spark.createDataFrame(rows, "iso2 string, city string, pollutant string, sensor_id bigint, "
                                         "hour_utc timestamp, value double, observed_count bigint")
    got = {(r.hour_utc, r.iteration) for r in air_stats.sigma_clip_outliers(chosen).collect()}
    v = np.array([x for x in values if not math.isnan(x) and x >= 0])
    hours = [t0 + dt.timedelta(hours=i) for i, x in enumerate(values) if not math.isnan(x) and x >= 0]
    kept, want, it = np.ones(len(v), bool), set(), 0
    while True:
        it += 1
        m, s = v[kept].mean(), v[kept].std()
        if s == 0:
            break
        out = kept & (np.abs(v - m) > 3 * s)
        if not out.any():
            break
        want |= {(hours[i], it) for i in np.flatnonzero(out)}
        kept &= ~out
    assert got == want and len(want) >= 2


def test_outages_between_covered_hours(spark):
    t0 = dt.datetime(2024, 5, 1)
    covered = [0, 1, 8, 9, 10, 16, 30]
    rows = [("DE", "Berlin", "pm25", 1, t0 + dt.timedelta(hours=h), 1.0, 1) for h in covered]
    rows += [("DE", "Berlin", "pm25", 1, t0 + dt.timedelta(hours=12), -999.0, 1)]
    chosen = spark.createDataFrame(rows, "iso2 string, city string, pollutant string, sensor_id bigint, "
                                         "hour_utc timestamp, value double, observed_count bigint")
    got = sorted((r.gap_start, r.gap_end, r.hours) for r in air_stats.sensor_outages(chosen).collect())
    assert got == [(t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=8), 6),
                   (t0 + dt.timedelta(hours=17), t0 + dt.timedelta(hours=30), 13)]
