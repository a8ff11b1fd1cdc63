"""Queries over the location lists: slugs, coordinates and the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.geo import parse_decimal
from zonecast.functions.text import slug_stages
from zonecast.plans.observations import history
from zonecast.sources import tables
from zonecast.sources.locations import location_lines


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return location_lines(tables.locations(spark, folder))


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location data lines projected by position, with the name slugged."""
    return lines(spark, folder).select("line_id", "list_name", "line_no", "city", "latitude", "longitude")


def slugify_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct place name with every normalisation stage of its slug."""
    names = tables.locations(spark, folder).where(F.col("line_no") > 0).select("name").distinct()
    return names.select("name", *slug_stages("name"))


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs reached by two or more distinct spellings, with those spellings."""
    grouped = lines(spark, folder).groupBy("city").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("lines")
    )
    return grouped.where(F.size("names") >= 2)


def coordinate_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates parsed as decimals, with the reason a line is unusable."""
    df = lines(spark, folder)
    lat = parse_decimal("latitude")
    lon = parse_decimal("longitude")

    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (
        F.when(blank("latitude") | blank("longitude"), F.lit("missing"))
        .when(lat.isNull() | lon.isNull(), F.lit("not_decimal"))
        .when(~(lat.between(-90, 90) & lon.between(-180, 180)), F.lit("out_of_range"))
    )
    return df.select(
        "line_id", lat.alias("lat_value"), lon.alias("lon_value"), reason.alias("reason")
    ).withColumn("valid", F.col("reason").isNull())


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city slug: current coordinates, line count and observation span."""
    named = lines(spark, folder).where(F.col("city") != "")
    per_city = named.groupBy("city").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("list_name", "line_no")).alias("_c"),
        F.count("*").alias("lines"),
    )
    seen = history(spark, folder).groupBy("city").agg(
        F.min("collect_timestamp").alias("first_collect"),
        F.max("collect_timestamp").alias("last_collect"),
        F.count("*").alias("observations"),
    )
    return per_city.join(seen, "city", "left").select(
        "city",
        F.col("_c.latitude").alias("latitude"),
        F.col("_c.longitude").alias("longitude"),
        "lines",
        "first_collect",
        "last_collect",
        F.coalesce("observations", F.lit(0)).alias("observations"),
    )


# Reference SQL (DuckDB, tables registered as views) for coordinate_validation.
COORDINATE_REASONS_SQL = """
WITH l AS (
  SELECT line_id, latitude, longitude,
         CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS lon
  FROM locations WHERE line_no > 0)
SELECT line_id, lat AS lat_value, lon AS lon_value,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude = '' OR longitude = '' THEN 'missing'
            WHEN lat IS NULL OR lon IS NULL THEN 'not_decimal'
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'out_of_range' END AS reason,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude = '' OR longitude = '' THEN false
            WHEN lat IS NULL OR lon IS NULL THEN false
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN false ELSE true END AS valid
FROM l
"""
