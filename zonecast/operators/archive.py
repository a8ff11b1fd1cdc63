"""The raw zone's many small objects as one table with few large files.

The archive holds the current version of every raw object, its body unchanged,
in one folder per slot date.  ``archive_objects`` adds any batch of writes: it
finds the dates for which the batch has a version newer than the archived one,
and rewrites only these.  The newest version wins whenever it comes, so one
run, many runs and repeated runs end with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.versions import WRITE_ORDER, current_objects, latest_write
from zonecast.sinks.zones import saved, write_partitions
from zonecast.sources.objects import path_exists

SCHEMA = "object_key string, version_id bigint, landed_at timestamp, body string, slot_date string"
VERSION = ["version_id", "landed_at"]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived objects; empty before the first run."""
    rows = spark.read.schema(SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMA)
    return rows.select("slot_date", "object_key", *VERSION, "body")


def _dated(raw_objects: DataFrame, columns: dict | None = None) -> DataFrame:
    return current_objects(raw_objects, columns).withColumn("slot_date", F.date_format("slot_ts", "yyyy-MM-dd")).drop("slot_ts")


def archive_objects(spark: SparkSession, raw_objects: DataFrame, path: str) -> list[str]:
    """Add writes (object_key, version_id, landed_at, body) to the archive at ``path``; the slot dates rewritten."""
    order = F.struct(*WRITE_ORDER)
    known = read_archive(spark, path).select("object_key", order.alias("known"))
    newer = _dated(raw_objects, {}).join(known, "object_key", "left").where(F.col("known").isNull() | (order > F.col("known")))
    dates = sorted(r[0] for r in newer.select("slot_date").distinct().collect())
    if dates:
        batch = _dated(raw_objects).where(F.col("slot_date").isin(dates))
        both = batch.unionByName(read_archive(spark, path).where(F.col("slot_date").isin(dates)))
        merged = latest_write(both, ["slot_date", "object_key"], [*VERSION, "body"])
        # The write replaces folders that the merge reads, so the merge has to end first.
        write_partitions(saved(merged, "archive"), path, ["slot_date"])
    return dates
