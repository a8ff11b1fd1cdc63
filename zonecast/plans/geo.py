"""Spatial queries over the city dimension's coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.geo import parse_coordinate
from zonecast.operators import geo
from zonecast.session import checkpoint_root
from zonecast.sources import tables
from zonecast.sources.locations import location_lines


def located_cities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city slug with its current coordinates, where they are valid decimals.

    The current coordinates are those of the city's line with the greatest
    (list_name, line_no), as in the city dimension.
    """
    lines = location_lines(tables.locations(spark, folder)).where(F.col("city") != "")
    current = lines.groupBy("city").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("list_name", "line_no")).alias("_c")
    )
    located = current.select(
        "city",
        parse_coordinate(F.col("_c.latitude"), 90).alias("lat"),
        parse_coordinate(F.col("_c.longitude"), 180).alias("lon"),
    )
    return located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def nearest_neighbors(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other cities of every city by great-circle distance."""
    checkpoint_root(spark)
    return geo.nearest_neighbors(located_cities(spark, folder), k)


def nearby_city_regions(spark: SparkSession, folder: str, radius_km: float = 25.0) -> DataFrame:
    """Regions: connected sets of cities each within ``radius_km`` of another member."""
    checkpoint_root(spark)
    return geo.proximity_regions(located_cities(spark, folder), radius_km)
