"""Bronze writers replace exactly their own run's output."""

from __future__ import annotations

import datetime as dt
import os

from envlake.plans import ingest
from envlake.sources.tables import SCHEMAS


def _pages(spark, run, n, city="berlin"):
    rows = [(run, "DE", city, "pm25", 1, 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(i), 1) for i in range(n)]
    return spark.createDataFrame(rows, "run_id string, iso2 string, city_slug string, pollutant string, sensor_id bigint, "
                                       "page int, hour_utc timestamp, value double, observed_count bigint")


def test_who_documents_keep_indicators_without_records(spark):
    t = dt.datetime(2024, 1, 1)
    countries = spark.createDataFrame([("AT", "AUT", "Austria", "AT", True)], SCHEMAS["countries"])
    who = spark.createDataFrame([
        (1, "AIR_10", "COUNTRY", "AUT", "YEAR", 2020, None, None, None, None, "1", 1.0, None, None, t, "r", t),
        (2, "AIR_12", "COUNTRY", "AT", "YEAR", 2020, None, None, None, None, "1", 1.0, None, None, t, "r", t)],
        SCHEMAS["who_records"])
    got = {r.dataset: len(r.records) for r in ingest.who_documents(who, countries, "run", ["AIR_10", "AIR_12", "MORT_500"]).collect()}
    assert got == {"AIR_10": 1, "AIR_12": 0, "MORT_500": 0}
