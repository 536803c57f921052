"""Target cities, their match keys, and the matching of stations to cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.functions.places import place_norm, slug
from envlake.operators.common import broadcast_if_small


def top_cities(city_targets: DataFrame, limits: dict[str, int] | None = None,
               default_limit: int = seeds.DEFAULT_CITY_LIMIT) -> DataFrame:
    """The first k cities of each country by rank (ties by city_id), k from the per-country caps.

    city_targets is a seed table of named cities; the window sorts one country's cities only.
    """
    limits = seeds.CITY_LIMITS if limits is None else limits
    spark = city_targets.sparkSession
    caps = spark.createDataFrame(list(limits.items()) or [("", 0)], "iso2 string, max_cities int")
    w = Window.partitionBy("iso2").orderBy("city_rank", "city_id")
    return (
        city_targets.withColumn("city_pos", F.row_number().over(w))
        .join(F.broadcast(caps), "iso2", "left")
        .where(F.col("city_pos") <= F.coalesce("max_cities", F.lit(default_limit)))
        .select("city_id", "iso2", "city", "city_rank", "city_pos")
    )


def normalize_labels(labels: DataFrame, col: str = "label") -> DataFrame:
    """Distinct labels with their match key and slug (Python runs once per distinct label)."""
    distinct = labels.select(F.col(col).alias("label")).distinct()
    return (
        distinct.withColumn("place_norm", place_norm(F.col("label")))
        .withColumn("slug", slug(F.col("place_norm")))
    )


def place_labels(stations: DataFrame, city_targets: DataFrame) -> DataFrame:
    """Every label among station localities and names, city names and aliases; null included."""
    return (
        stations.select(F.col("locality").alias("label"))
        .unionByName(stations.select(F.col("name").alias("label")))
        .unionByName(city_targets.select(F.col("city").alias("label")))
        .unionByName(city_targets.select(F.explode("aliases").alias("label")))
    )


def normalize_places(stations: DataFrame, city_targets: DataFrame) -> DataFrame:
    """One row per distinct place label with its match key and folder slug."""
    return normalize_labels(place_labels(stations, city_targets))


def city_keys(city_targets: DataFrame) -> DataFrame:
    """Distinct match keys of each target city: its own name and every non-null alias.

    Spellings that normalize alike give one key; empty keys are dropped.
    """
    spellings = city_targets.select(
        "city_id", "iso2", "city",
        F.explode(F.concat(F.array("city"), F.coalesce("aliases", F.array().cast("array<string>")))).alias("spelling"),
    ).where(F.col("spelling").isNotNull())
    norms = normalize_labels(spellings.select("spelling"), "spelling").select(
        F.col("label").alias("spelling"), "place_norm")
    return (
        spellings.join(norms, "spelling")
        .where(F.col("place_norm") != "")
        .select("city_id", "iso2", "city", "place_norm")
        .distinct()
    )


def resolve_locality(stations: DataFrame) -> DataFrame:
    """Place label of each station: its locality, else its name; stations with neither drop.

    Only null and the empty string fall back; white space is a label and stays unchanged.
    """
    label = F.coalesce(F.nullif("locality", F.lit("")), F.nullif("name", F.lit("")))
    return (
        stations.select("location_id", "iso2", label.alias("label"), "location_ord")
        .where(F.col("label").isNotNull())
    )


def match_cities(stations: DataFrame, selected_cities: DataFrame, keys: DataFrame) -> DataFrame:
    """Stations whose normalized label equals a key of a selected city of the same country.

    ``keys`` comes from ``city_keys`` (distinct per city), so repeated spellings never double a
    station. The keys of selected cities are a seed-sized side and are broadcast after a check.
    """
    labelled = resolve_locality(stations)
    norms = normalize_labels(labelled.select("label")).select("label", "place_norm")
    selected_keys = keys.join(selected_cities.select("city_id"), "city_id", "left_semi")
    return (
        labelled.join(norms, "label")
        .join(broadcast_if_small(selected_keys), ["iso2", "place_norm"])
        .select("location_id", "iso2", "city_id", "city", "location_ord")
        .dropDuplicates(["location_id", "city_id"])
    )


def cities_without_locations(selected_cities: DataFrame, matches: DataFrame) -> DataFrame:
    """Selected cities that no station matches, with their run-report status."""
    return (
        selected_cities.join(matches.select("city_id"), "city_id", "left_anti")
        .select(
            "iso2", "city",
            F.concat_ws(":", "iso2", "city").alias("status_key"),
            F.lit(seeds.STATUS_NO_LOCATIONS).alias("status"),
        )
    )
