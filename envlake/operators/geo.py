"""Groups of stations listed more than once: stations of one country within a distance of each
other, closed transitively (connected components).

Neighbours are found without comparing all pairs. Stations are placed on a 3-D grid over their
position on the sphere (cells of ``distance`` metres): two stations within ``distance`` along the
surface are within ``distance`` in a straight line, so their cells differ by at most one on each
axis, and each station is joined only with the stations of its 27 neighbouring cells. Stations at
exactly equal coordinates are linked to the first of them, and only that one looks for neighbours.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envlake.functions import seeds
from envlake.operators.components import connected_components


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = seeds.EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def station_links(stations: DataFrame, distance_m: float = 50.0, radius: float = seeds.EARTH_RADIUS_M) -> DataFrame:
    """(a, b) with a < b: stations of one country within ``distance_m`` of each other."""
    cell = distance_m
    known = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                           & ~F.isnan("latitude") & ~F.isnan("longitude"))
    spot = ["iso2", "latitude", "longitude"]
    pts = known.groupBy(*spot).agg(F.min("location_id").alias("location_id"))
    same = (known.join(pts.withColumnRenamed("location_id", "a"), spot).where(F.col("location_id") > F.col("a"))
            .select("a", F.col("location_id").alias("b")))
    phi, lam = F.radians("latitude"), F.radians("longitude")
    xyz = [radius * F.cos(phi) * F.cos(lam), radius * F.cos(phi) * F.sin(lam), radius * F.sin(phi)]
    placed = pts.select("location_id", "iso2", "latitude", "longitude",
                        *[F.floor(c / cell).alias(n) for c, n in zip(xyz, ["cx", "cy", "cz"])])
    reach = int(math.ceil(distance_m / cell))
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=3)]
    near = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                               for dx, dy, dz in offsets]))
    probes = placed.select("location_id", "iso2", "latitude", "longitude", "cx", "cy", "cz", near.alias("o")).select(
        F.col("location_id").alias("a"), "iso2", F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"))
    targets = placed.select(F.col("location_id").alias("b"), "iso2", F.col("latitude").alias("lat_b"),
                            F.col("longitude").alias("lon_b"), "cx", "cy", "cz")
    pairs = probes.join(targets, ["iso2", "cx", "cy", "cz"]).where(F.col("a") < F.col("b"))
    return (pairs.where(haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"), radius) <= distance_m)
            .select("a", "b").unionByName(same).distinct())


def colocated_station_groups(stations: DataFrame, distance_m: float = 50.0) -> DataFrame:
    """Stations in a group of two or more within ``distance_m`` of each other, transitively."""
    comp = connected_components(station_links(stations, distance_m))
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("location_id"), F.col("component").alias("group_id"), "group_size")
