"""envlake: an air-quality and public-health lakehouse on Apache Spark.

Raw landings from an air-quality API (stations, sensors, hourly records), WHO indicator records,
Eurostat JSON-stat cubes and ECDC weekly COVID counts are refined into typed silver tables and
gold analyses with DataFrame and SQL plans.

Layout:
  sources/    reading raw tables with explicit schemas, API scans, bronze writers
  functions/  column-level helpers (place normalization, ISO weeks, JSON-stat decoding)
  operators/  DataFrame -> DataFrame operators (city matching, sensor choice, silver, gold, checks)
  plans/      whole jobs over a folder of raw tables: one function per named query
  streaming/  incremental maintenance of silver tables with Structured Streaming
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
