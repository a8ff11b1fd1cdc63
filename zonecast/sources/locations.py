"""Location lists: CSV files of place name, latitude and longitude.

The jobs read fields by position and keep all values as text.  Every file
starts with a header line, which is skipped.  Two representations are
supported:

* the files themselves (``read_location_csv``), read with a fixed schema;
* a table of their lines (``line_id``, ``list_name``, ``line_no``, ``name``,
  ``latitude``, ``longitude``, ``extra``) where ``line_no`` 0 is the header
  (``location_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.text import slugify

LOCATION_SCHEMA = "name string, latitude string, longitude string"


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read location CSV files by position: header skipped, values as text.

    Quoted fields with doubled quotes are understood; fields after the third
    are ignored; a short line gives NULL coordinates.  ``list_name`` is the
    file and ``line_order`` increases with the line position inside a file.
    """
    df = (
        spark.read.schema(LOCATION_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(
        F.col("_metadata.file_name").alias("list_name"),
        F.monotonically_increasing_id().alias("line_order"),
        "name",
        "latitude",
        "longitude",
    )


def location_lines(locations: DataFrame) -> DataFrame:
    """Data lines of the location table (headers dropped) with their city slug."""
    return locations.where(F.col("line_no") > 0).select(
        "line_id",
        "list_name",
        "line_no",
        "name",
        slugify("name").alias("city"),
        "latitude",
        "longitude",
    )
