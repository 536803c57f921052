"""Eurostat analyses against plain-Python computations over the decoded cubes."""

from __future__ import annotations

import math

from envlake.operators.silver import latest_valid_cubes
from envlake.plans import statistics
from envlake.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_functions import _decode


def _cells(spark, d):
    cubes = latest_valid_cubes(Tables(spark, d).eurostat_cubes).collect()
    out = []
    for r in cubes:
        for geo, period, dims, value, _status in _decode(r.payload):
            out.append((r.dataset, geo, period, dims, value))
    return out


def _countries(spark, d):
    return [r.asDict() for r in Tables(spark, d).countries.collect()]


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_regional_indicators_against_plain_python(spark):
    d = data_dir("sf0.1")
    cells, countries = _cells(spark, d), _countries(spark, d)
    geo_iso = {c["eurostat_geo"]: c["iso2"] for c in countries if c["eurostat_geo"]}
    index = {(ds, g, p, dims): v for ds, g, p, dims, v in cells}
    want = {}
    for ds, g, p, dims, v in cells:
        if g and len(g) == 4 and g[:2] in geo_iso and (ds, g[:2], p, dims) in index:
            cv = index[(ds, g[:2], p, dims)]
            want[(ds, g, p, dims)] = (geo_iso[g[:2]], v, cv, None if cv == 0 else v / cv)
    got = {(r.dataset, r.region, r.period, tuple(sorted(r.dims.items()))):
           (r.iso2, r.region_value, r.country_value, r.ratio)
           for r in statistics.regional_indicators(spark, d).collect()}
    assert set(got) == set(want) and len(want) > 0
    assert all(got[k][0] == want[k][0] and all(_close(a, b) for a, b in zip(got[k][1:], want[k][1:])) for k in want)


def test_eu_totals_and_emissions_against_plain_python(spark):
    d = data_dir("sf0.1")
    cells, countries = _cells(spark, d), _countries(spark, d)
    members = {c["eurostat_geo"] for c in countries if c["eu_member"] and c["eurostat_geo"]}
    counted = {"hlth_cd_aro", "env_air_emis", "env_ac_ainah_r2", "env_air_gge"}
    sums = {}
    for ds, g, p, dims, v in cells:
        if ds in counted and g in members:
            s, n = sums.get((ds, p, dims), (0.0, 0))
            sums[(ds, p, dims)] = (s + v, n + 1)
    got = {(r.dataset, r.period, tuple(sorted(r.dims.items()))): r for r in statistics.eu_total_consistency(spark, d).collect()}
    want = {(ds, p, dims): v for ds, g, p, dims, v in cells if ds in counted and g == "EU27_2020"}
    assert set(got) == set(want)
    for k, eu in want.items():
        s, n = sums.get(k, (None, 0))
        assert got[k].countries_present == n and _close(got[k].country_sum, s)
    geo_iso = {c["eurostat_geo"]: c["iso2"] for c in countries if c["eurostat_geo"]}
    series = {}
    for ds, g, p, dims, v in cells:
        if ds == "env_air_emis" and g in geo_iso:
            dd = dict(dims)
            series[(geo_iso[g], dd.get("airpol"), dd.get("unit"), int(p))] = v
    em = {(r.iso2, r.airpol, r.unit, r.year): r for r in statistics.emissions_trends(spark, d).collect()}
    assert set(em) == set(series)
    for (iso, pol, unit, year), v in series.items():
        prior = series.get((iso, pol, unit, year - 1))
        want_pct = None if prior in (None, 0) else 100 * (v - prior) / prior
        assert _close(em[(iso, pol, unit, year)].pct_change, want_pct)
