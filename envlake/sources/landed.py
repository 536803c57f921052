"""Taking over an existing raw layer: hourly pages stored as one JSON file each, under keys that carry the data.

Country, city, pollutant, sensor, page, run and time stand only in a file's key (see ``functions.keys``), so the
folders are read as they lie, without partition discovery. Spark passes over files whose names begin with `_` or `.`,
such as manifests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.functions.keys import KEY, parse_hourly_object_key
from envlake.session import use_utc
from envlake.sources.openaq import HOURLY


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(key, page, results): every hourly page file below `folder`, with the parts of its key and its decoded
    records; results is null where the file is not a page."""
    use_utc(spark)
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "page=*.json")
             .option("wholetext", "true").text(folder))
    # Spark gives paths as URLs, in which a plus sign is itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    keyed = files.select(F.regexp_extract(path, f"^.*/({KEY})$", 1).alias("key"), "value")
    return keyed.where(F.col("key") != "").select("key", parse_hourly_object_key(F.col("key")).alias("page"),
                                                  F.from_json("value", HOURLY)["results"].alias("results"))


def unreadable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of page files that hold no page, such as files cut short; an import leaves them out."""
    return landed_pages(spark, folder).where(F.col("results").isNull()).select("key")


def import_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city, pollutant, sensor and hour found in any page file below `folder`.

    Of several records of an hour, the one of the latest time in the key stays; then the greatest run id, the greatest
    page and the last position decide. Its value and observed count are kept as they are, null included."""
    records = landed_pages(spark, folder).select("page.*", F.posexplode("results").alias("position", "record")).withColumn(
        "hour_utc", F.try_to_timestamp(F.col("record.period.datetimeFrom.utc"))).where(F.col("hour_utc").isNotNull())
    latest = F.max(F.struct("landed_at", "run_id", "page", "position", F.col("record.value").alias("value"),
                            F.col("record.coverage.observedCount").alias("observed_count"))).alias("latest")
    return records.groupBy("iso2", "city_slug", "pollutant", "sensor_id", "hour_utc").agg(latest).select(
        "iso2", "city_slug", "pollutant", "sensor_id", "hour_utc", "latest.value", "latest.observed_count", "latest.run_id")
