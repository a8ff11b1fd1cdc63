"""Histories kept as tables: the keyed business history and coordinate periods.

``merge_into_history`` upserts a batch of business rows into a history
table stored as Parquet partitioned by ``date_partition``.  The key
(city, collect_timestamp) determines the date, so a batch only touches the
partitions of its own dates: those partitions are read back, merged with the
batch (the row with the greatest (slot_ts, landed_at, version_id) wins, so
merging a batch twice or out of order gives the same table) and rewritten
with dynamic partition overwrite.  Every other partition stays as it is.
The merged partitions are checkpointed before the overwrite, so the write
never reads the files it replaces.

``coordinate_periods`` builds a type-2 history of a city's coordinates: one
row per maximal run of objects (in slot order) with unchanged text.
``update_coordinate_periods`` applies one more slot to such a table, closing
the open period when the values change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.sources.objects import path_exists
from zonecast.functions.documents import BUSINESS_COLUMNS, BUSINESS_NAMES

log = logging.getLogger(__name__)

HISTORY_KEY = ["city", "collect_timestamp"]
VERSION_COLUMNS = ["slot_ts", "landed_at", "version_id"]
_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType()}
HISTORY_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in BUSINESS_COLUMNS if name != "date_partition"]
    + [
        T.StructField("slot_ts", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("version_id", T.LongType()),
        T.StructField("date_partition", T.StringType()),
    ]
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with its bookkeeping columns; ``date_partition`` as text."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def _reduce(rows: DataFrame) -> DataFrame:
    carried = [c for c in HISTORY_SCHEMA.fieldNames() if c not in HISTORY_KEY]
    winner = F.max_by(F.struct(*carried), F.struct(*VERSION_COLUMNS)).alias("_w")
    merged = rows.groupBy(*HISTORY_KEY).agg(winner)
    return merged.select(*[F.col(c) if c in HISTORY_KEY else F.col(f"_w.{c}").alias(c) for c in HISTORY_SCHEMA.fieldNames()])


def merge_into_history(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Upsert business rows (with slot_ts, landed_at, version_id) into the history at ``path``.

    Returns the rejected rows (NULL city or observation time), which never
    enter the history.
    """
    rejected = batch.where(F.col("city").isNull() | F.col("collect_timestamp").isNull())
    keyed = batch.where(F.col("city").isNotNull() & F.col("collect_timestamp").isNotNull()).select(
        *HISTORY_SCHEMA.fieldNames()
    )
    if path_exists(spark, path):
        dates = keyed.select("date_partition").distinct()
        existing = read_history(spark, path).join(dates, "date_partition", "left_semi").select(*HISTORY_SCHEMA.fieldNames())
        merged = _reduce(existing.unionByName(keyed)).checkpoint()
    else:
        merged = _reduce(keyed)
    (
        merged.hint("rebalance", "date_partition")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_partition")
        .parquet(path)
    )
    return rejected


def history_rows(spark: SparkSession, path: str) -> DataFrame:
    """The history as 16 business columns."""
    return read_history(spark, path).select(*BUSINESS_NAMES)


def coordinate_periods(objects: DataFrame) -> DataFrame:
    """Periods of unchanged (latitude, longitude) per city, in (slot_ts, object_key) order.

    ``objects`` has city, slot_ts, object_key, latitude, longitude.  NULL
    equals NULL when comparing values.
    """
    w = Window.partitionBy("city").orderBy("slot_ts", "object_key")
    prev_lat = F.lag("latitude").over(w)
    prev_lon = F.lag("longitude").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(F.col("latitude").eqNullSafe(prev_lat) & F.col("longitude").eqNullSafe(prev_lon))
    flagged = objects.select("city", "slot_ts", "object_key", "latitude", "longitude", changed.alias("_new"))
    numbered = flagged.withColumn("period_no", F.sum(F.col("_new").cast("int")).over(w))
    starts = numbered.where("_new").select("city", "period_no", F.col("slot_ts").alias("valid_from"), "latitude", "longitude")
    wp = Window.partitionBy("city").orderBy("period_no")
    return starts.select(
        "city",
        F.col("period_no").cast("int").alias("period_no"),
        "valid_from",
        "latitude",
        "longitude",
        F.lead("valid_from").over(wp).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def update_coordinate_periods(periods: DataFrame, slot_rows: DataFrame) -> DataFrame:
    """Apply one newer slot (one row per city) to a period table.

    A city whose coordinates changed gets its open period closed at the
    slot time and a new open period; a new city starts at period 1.
    """
    open_periods = periods.where("is_current").select(
        "city",
        F.col("period_no").alias("_pno"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
    )
    joined = slot_rows.join(open_periods, "city", "left")
    same = F.col("latitude").eqNullSafe(F.col("_lat")) & F.col("longitude").eqNullSafe(F.col("_lon"))
    changes = joined.where(F.col("_pno").isNull() | ~same)
    closing = changes.where(F.col("_pno").isNotNull()).select(
        "city", F.col("_pno").alias("period_no"), F.col("slot_ts").alias("_close")
    )
    kept = periods.join(closing, ["city", "period_no"], "left").select(
        "city",
        "period_no",
        "valid_from",
        "latitude",
        "longitude",
        F.coalesce("valid_to", "_close").alias("valid_to"),
    )
    opened = changes.select(
        "city",
        F.coalesce(F.col("_pno") + 1, F.lit(1)).cast("int").alias("period_no"),
        F.col("slot_ts").alias("valid_from"),
        "latitude",
        "longitude",
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return kept.unionByName(opened).withColumn("is_current", F.col("valid_to").isNull())
