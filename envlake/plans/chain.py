"""The city -> station -> sensor -> winner chain over one folder of raw tables.

Each property is a lazy DataFrame built once per chain object; jobs share the object so a
plan names each step once.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators import places, sensors
from envlake.operators.silver import silver_air_quality
from envlake.session import ensure_checkpoint_dir
from envlake.sources.tables import Tables


class AirChain:
    def __init__(self, spark: SparkSession, data_dir: str, date_from: dt.datetime = seeds.DATE_FROM,
                 date_to: dt.datetime = seeds.DATE_TO, hourly: DataFrame | None = None):
        """``hourly`` replaces the raw records, e.g. by the silver table (one row per sensor-hour,
        which gives the same coverage in hours and the same chosen series)."""
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.date_from = date_from
        self.date_to = date_to
        self._hourly = hourly

    def with_stored_hours(self) -> AirChain:
        """This chain over one stored record per hour of each candidate sensor, for jobs that go over the records
        several times: coverage in hours, winners and series are the same, and the raw records are read once."""
        latest = silver_air_quality(sensors.candidate_records(self.hourly, self.candidates, self.date_from, self.date_to))
        chain = copy(self)
        chain._hourly = latest.withColumn("record_ord", F.lit(0).cast("bigint")).checkpoint()
        return chain

    @property
    def hourly(self) -> DataFrame:
        return self.tables.hourly_records if self._hourly is None else self._hourly

    @cached_property
    def selected(self) -> DataFrame:
        return places.top_cities(self.tables.city_targets)

    @cached_property
    def keys(self) -> DataFrame:
        return places.city_keys(self.tables.city_targets)

    @cached_property
    def matches(self) -> DataFrame:
        """Station matches, materialized once in the shared checkpoint folder: a small
        dimension-side table that several branches of a plan reuse."""
        ensure_checkpoint_dir(self.spark)
        return places.match_cities(self.tables.stations, self.selected, self.keys).checkpoint()

    @cached_property
    def city_sensor_rows(self) -> DataFrame:
        return sensors.city_sensors(self.matches, self.tables.sensors)

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate sensors per selected city and pollutant, materialized like the matches."""
        return sensors.filter_pollutant_sensors(self.city_sensor_rows).checkpoint()

    @cached_property
    def winner_bound(self) -> int:
        """Upper bound on winner rows: one per (city, pollutant) with a candidate."""
        return self.candidates.select("city_id", "pollutant").distinct().count()

    @cached_property
    def coverage_hours(self) -> DataFrame:
        return sensors.sensor_coverage_hours(self.candidates, self.hourly, self.date_from, self.date_to)

    @cached_property
    def coverage_first_record(self) -> DataFrame:
        return sensors.sensor_coverage_first_record(self.candidates, self.hourly, self.date_from, self.date_to)

    @cached_property
    def winners(self) -> DataFrame:
        """Winners by distinct hours observed (the analysis rule); at most one row per city and
        pollutant, materialized so that several actions of one job scan the records once."""
        return sensors.pick_best_sensor(self.coverage_hours).checkpoint()

    @cached_property
    def winners_first_record(self) -> DataFrame:
        """Winners by first-record observed count (the ingestion rule), materialized likewise."""
        return sensors.pick_best_sensor(self.coverage_first_record).checkpoint()

    @cached_property
    def chosen(self) -> DataFrame:
        return sensors.chosen_measurements(self.winners, self.hourly, self.date_from, self.date_to,
                                           bound=self.winner_bound)

    @cached_property
    def chosen_first_record(self) -> DataFrame:
        return sensors.chosen_measurements(self.winners_first_record, self.hourly, self.date_from, self.date_to,
                                           bound=self.winner_bound)
