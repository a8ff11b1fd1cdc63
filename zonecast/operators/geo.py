"""Spatial operators over city coordinates: k nearest neighbours and proximity regions.

Both avoid comparing every pair of cities.  Points are placed on the unit
sphere as 3-D vectors and bucketed into cubes of edge ``h``; two cities can
only be close when their cubes are adjacent, so candidate pairs come from an
equi-join of each city with the 27 cubes around it.  Candidates are about a
constant factor more than the true near pairs, whatever the density.

* ``nearest_neighbors`` is exact: a city is settled at a cube size once its
  k-th candidate is nearer than the distance from the city to the boundary
  of its 27-cube block (nothing outside can be nearer).  Unsettled cities
  move on to coarser cubes; the last level is one cube holding the sphere.
* ``proximity_regions`` links every city to the first one in its cube, whose
  diagonal is shorter than the radius, and cubes with cities within the radius
  of each other.  So a dense area gives few links.  Regions are the connected
  components of the links.

Joins are merge joins: broadcasts would pass the cities through the driver
again at every step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.geo import EARTH_RADIUS_KM, haversine_km
from zonecast.operators.components import connected_components

# Cube edges (as chord lengths on the unit sphere) tried from fine to coarse
# for neighbour search; the last holds the whole sphere in one cube.
NEIGHBOR_LEVELS_KM = (25.0, 100.0, 400.0, 1600.0, 6400.0)
OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def with_vectors(cities: DataFrame) -> DataFrame:
    """Cities (city, lat, lon) with their unit vector x, y, z."""
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    return cities.select("city", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def _cells(df: DataFrame, h: float) -> DataFrame:
    return df.select(
        "*",
        F.floor(F.col("x") / h).alias("cx"),
        F.floor(F.col("y") / h).alias("cy"),
        F.floor(F.col("z") / h).alias("cz"),
    )


def _block_neighbors(query: DataFrame, points: DataFrame, h: float) -> DataFrame:
    """Pairs (query city, point city) whose cubes are adjacent (27-cube block)."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in OFFSETS])
    q = _cells(query, h).select("*", F.inline(offsets)).select(
        F.col("city"),
        F.col("lat"),
        F.col("lon"),
        F.col("x"),
        F.col("y"),
        F.col("z"),
        (F.col("cx") + F.col("dx")).alias("bx"),
        (F.col("cy") + F.col("dy")).alias("by"),
        (F.col("cz") + F.col("dz")).alias("bz"),
        F.col("cx"),
        F.col("cy"),
        F.col("cz"),
    )
    p = _cells(points, h).select(
        F.col("city").alias("neighbor"),
        F.col("lat").alias("n_lat"),
        F.col("lon").alias("n_lon"),
        F.col("cx").alias("bx"),
        F.col("cy").alias("by"),
        F.col("cz").alias("bz"),
    )
    return q.join(p.hint("merge"), ["bx", "by", "bz"]).where(F.col("city") != F.col("neighbor"))


def _safe_chord(h: float) -> Column:
    """Distance from a point to the boundary of its 27-cube block (chord units)."""
    gaps = []
    for axis, cell in (("x", "cx"), ("y", "cy"), ("z", "cz")):
        lo = (F.col(cell) - 1) * h
        hi = (F.col(cell) + 2) * h
        gaps += [F.col(axis) - lo, hi - F.col(axis)]
    return F.least(*gaps)


def nearest_neighbors(cities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other cities of each city: (city, rank, neighbor, distance_km).

    Ties in distance (equal to 1e-9 km) go to the smaller neighbour name.  ``cities`` has
    city, lat, lon with valid coordinates.
    """
    points = with_vectors(cities)
    pending = points
    settled = []
    levels = [chord_for_km(km) for km in NEIGHBOR_LEVELS_KM] + [4.0]
    for i, h in enumerate(levels):
        last = i == len(levels) - 1
        pairs = _block_neighbors(pending, points, h).select(
            "city",
            "neighbor",
            haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon")).alias("distance_km"),
            _safe_chord(h).alias("safe"),
        )
        # Distances equal to within a micrometre are ties, broken by name.
        w = Window.partitionBy("city").orderBy(F.round("distance_km", 9), "neighbor")
        ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).checkpoint()
        if last:
            settled.append(ranked.select("city", "rank", "neighbor", "distance_km"))
            break
        # A city is settled when it has k candidates and the k-th is nearer
        # than anything outside the block can be.
        safe_km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.col("safe") / 2))
        kth = ranked.where(F.col("rank") == k).select(
            "city", (F.col("distance_km") < safe_km - 1e-9).alias("ok")
        ).where("ok").select("city").hint("merge")
        settled.append(ranked.join(kth, "city", "left_semi").select("city", "rank", "neighbor", "distance_km"))
        pending = pending.join(kth, "city", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("city", F.col("rank").cast("int").alias("rank"), "neighbor", "distance_km")


def near_pairs(cities: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (a, b) with a < b whose great-circle distance is at most ``radius_km``."""
    points = with_vectors(cities)
    h = chord_for_km(radius_km)
    pairs = _block_neighbors(points, points, h).where(F.col("city") < F.col("neighbor"))
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
    return pairs.where(dist <= radius_km).select(F.col("city").alias("a"), F.col("neighbor").alias("b")).distinct()


def proximity_regions(cities: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """(city, region, region_size): components of cities linked within ``radius_km``."""
    points = _cells(with_vectors(cities), chord_for_km(radius_km) / 2).checkpoint()
    cube = ["cx", "cy", "cz"]
    first = points.groupBy(cube).agg(F.min("city").alias("first"))
    grouped = points.join(first.hint("merge"), cube).checkpoint()
    between = near_pairs(grouped.select(F.col("first").alias("city"), "lat", "lon"), radius_km)
    labels = connected_components(grouped.select(F.col("city").alias("a"), F.col("first").alias("b")).unionByName(between))
    sizes = labels.groupBy("label").agg(F.count("*").alias("region_size"))
    return labels.join(sizes.hint("merge"), "label").select(F.col("node").alias("city"), F.col("label").alias("region"), "region_size")
