"""Health burden and direction of the air against results worked out by hand over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from envlake.operators import air_stats, burden


def test_deaths_are_those_of_the_newest_year_not_after_the_exposure(spark):
    exposure = spark.createDataFrame([("DE", "pm25", 2025, 15.0), ("DE", "pm25", 2020, 4.0), ("DE", "no2", 2025, 99.0), ("FR", "pm25", 2025, 15.0)],
                                     "iso2 string, pollutant string, year int, mean double")
    facts = [("MORT_500", "DE", 2019, "ALL", 100.0), ("MORT_500", "DE", 2022, "ALL", 200.0), ("MORT_500", "DE", 2023, "ALL", None),
             ("MORT_500", "DE", 2024, "ALL", float("nan")), ("MORT_500", "DE", 2026, "ALL", 900.0), ("MORT_500", "DE", 2024, "MALE", 7.0),
             ("AIR_42", "FR", 2024, "ALL", 7.0)]
    who = spark.createDataFrame(facts, "indicator_code string, iso2 string, year int, breakdown string, value double")
    found = {(r["iso2"], r["year"]): r for r in burden.attributable_deaths(exposure, who).collect()}
    assert set(found) == {("DE", 2025), ("DE", 2020), ("FR", 2025)}
    row = found["DE", 2025]
    assert (row["deaths_year"], row["deaths"]) == (2022, 200.0) and row["fraction"] == pytest.approx(1 - 1 / 1.08)
    assert row["attributable"] == pytest.approx(200 * (1 - 1 / 1.08)) and row["attributable_high"] == pytest.approx(200 * (1 - 1 / 1.09))
    assert tuple(found["DE", 2020])[3:] == (2019, 100.0, 0.0, 0.0, 0.0, 0.0)
    assert found["FR", 2025]["fraction"] == row["fraction"] and found["FR", 2025]["deaths"] is found["FR", 2025]["attributable_low"] is None


def test_excess_is_against_the_years_before_the_pandemic(spark):
    def cell(geo, period, value, **dims):
        codes = {"freq": "A", "unit": "NR", "icd10": "J00-J99"} | dims
        return "hlth_cd_aro", geo, period, codes, value
    cells = [cell("EL", "2015", 999.0), cell("EL", "2016", 10.0), cell("EL", "2019", 20.0), cell("EL", "2020", 18.0), cell("EL", "2021", 15.0),
             cell("EL", "2021", 1.0, unit="RT"), cell("EL", "2021", 1.0, sex="F"), cell("EL", "2021-Q1", 1.0), cell("DE", "2020", 5.0),
             cell("FR", "2016", 0.0), cell("FR", "2020", 5.0), cell("EU27_2020", "2020", 5.0), cell("NO", "2020", 5.0)]
    frame = spark.createDataFrame(cells, "dataset string, geo string, period string, dims map<string,string>, value double")
    countries = spark.createDataFrame([("GR", "EL", True), ("DE", "DE", True), ("FR", "FR", True), ("NO", "NO", False)], "iso2 string, eurostat_geo string, eu_member boolean")
    weeks = [("GR", dt.date(2019, 12, 30), 50), ("GR", dt.date(2020, 1, 6), 7), ("GR", dt.date(2020, 12, 28), -2), ("GR", dt.date(2021, 1, 4), None)]
    ecdc = spark.createDataFrame(weeks, "iso2 string, week_start date, deaths bigint")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in burden.excess_respiratory_deaths(frame, ecdc, countries).collect()}
    assert found == {("GR", 2020): (18.0, 15.0, 3.0, 20.0, 5), ("GR", 2021): (15.0, 15.0, 0.0, 0.0, None),
                     ("DE", 2020): (5.0, None, None, None, None), ("FR", 2020): (5.0, 0.0, 5.0, None, None)}


def test_direction_compares_equal_months_of_different_years(spark):
    rng = random.Random(4)
    series = {"noise": {(y, m): round(rng.gauss(10, 2), 1) for y in range(2019, 2026) for m in range(1, 13) if rng.random() < 0.8},
              "worse": {(y, m): 10.0 * m + y for y in (2020, 2021, 2023, 2024) for m in range(1, 13)},
              "flat": {(y, 1): 5.0 for y in range(2020, 2025)}, "short": {(2024, m): 1.0 * m for m in range(1, 13)}}
    rows = [("DE", name, "pm25", dt.date(y, m, 1), mean) for name, means in series.items() for (y, m), mean in means.items()]
    frame = spark.createDataFrame(rows, "iso2 string, city string, pollutant string, month date, mean double")
    found = {r["city"]: r for r in air_stats.air_quality_direction(frame.repartition(3)).collect()}
    for name, means in series.items():
        pairs = [(b - a, (b - a) / (y - x)) for (x, m), a in means.items() for (y, k), b in means.items() if m == k and x < y]
        s = sum((d > 0) - (d < 0) for d, _ in pairs)
        v = 0
        for month in range(1, 13):
            values = [mean for (_, m), mean in means.items() if m == month]
            v += sum(n * (n - 1) * (2 * n + 5) * sign for n, sign in [(len(values), 1), *((values.count(x), -1) for x in set(values))]) / 18
        z = (s - (s > 0) + (s < 0)) / v ** 0.5 if v > 0 else None
        row = found[name]
        assert row["pairs"] == len(pairs) and row["z"] == (None if z is None else pytest.approx(z))
        assert row["yearly_change"] == (pytest.approx(statistics.median(x for _, x in pairs)) if pairs else None)
        assert row["direction"] == ("unclear" if z is None or abs(z) <= 1.96 else "worse" if z > 0 else "better")
    assert found["worse"]["direction"] == "worse" and found["flat"]["z"] is found["short"]["z"] is None
