"""The collection's input tables, stored as Parquet files in one folder.

* ``locations``: lines of the location CSV files (``line_no`` 0 is a header).
* ``run_events``: one row per trigger of the hourly collection run.
* ``raw_objects``: every write of a JSON object into the raw zone.
* ``fetch_attempts``: the HTTP log of runs whose responses are not landed yet.
* ``endpoint_replies``: a recording of the HTTP endpoint, one row per reply.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def run_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_events")


def raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_objects")


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


def endpoint_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "endpoint_replies")
