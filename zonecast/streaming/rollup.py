"""Daily extremes per city, kept current while raw objects stream in.

The rollup covers the business rows of all published slots.  A slot is
published while its current objects pass the trusted gate, so an object that
lands late can change a slot's rows, publish the slot or withdraw it.

Three tables below ``root`` hold what that takes:

* ``objects``: the few fields of every write that count here, one folder per
  micro-batch, never changed afterwards;
* ``parts``: the extremes of each (slot date, date, city) over published slots;
* ``rollup``: the result, by date.

A micro-batch works out the parts of the slot dates it has objects for anew,
then the rollup of the dates that these parts have or had.  All other folders
stay as they are.  A date or part that has lost all its rows is overwritten
with one row of 0 observations, which readers leave out.  Everything follows
from ``objects``, so neither the order of arrival nor running a batch again
changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.documents import business_columns, parse_document
from zonecast.functions.slots import raw_object_slot
from zonecast.operators import quality as Q
from zonecast.operators.versions import latest_write
from zonecast.sinks.zones import saved, write_partitions
from zonecast.sources.objects import path_exists

MEASURES = "observations bigint, min_temp double, max_temp double, max_speed double"
OBJECTS = (
    "object_key string, version_id bigint, landed_at timestamp, slot_ts timestamp, city string, day string, "
    "temp_min double, temp_max double, speed double, batch_id bigint, slot_date string"
)
PARTS = f"city string, {MEASURES}, slot_date string, day string"
ROLLUP = f"city string, {MEASURES}, day string"
#: Folder of rows without a date; a NULL partition value would not compare with anything.
NO_DATE = "none"


def _slim(batch: DataFrame) -> DataFrame:
    parsed = batch.select(
        "object_key", "version_id", "landed_at", raw_object_slot("object_key").alias("slot_ts"), parse_document("body").alias("doc")
    ).where("slot_ts IS NOT NULL")
    flat = parsed.select("object_key", "version_id", "landed_at", "slot_ts", *business_columns(F.col("doc")))
    return flat.select(
        "object_key", "version_id", "landed_at", "slot_ts", "city", F.col("date_partition").alias("day"), "temp_min", "temp_max", "speed",
        F.date_format("slot_ts", "yyyy-MM-dd").alias("slot_date"),
    )


def _extremes(count: Column, least: str, greatest: str, speed: str) -> list[Column]:
    return [count.alias("observations"), F.min(least).alias("min_temp"), F.max(greatest).alias("max_temp"), F.max(speed).alias("max_speed")]


def published_parts(objects: DataFrame, lo: int, hi: int, n: int | None) -> DataFrame:
    """The parts (slot_date, day, city, measures) of the slots in ``objects`` that pass the gate."""
    values = ["version_id", "landed_at", "city", "day", "temp_min", "temp_max", "speed"]
    current = latest_write(objects, ["object_key", "slot_ts", "slot_date"], values)
    valid = Q.strftime_validity(F.col("day"), "%Y-%m-%d")
    faults = F.count_if(F.col("city").isNull() | (F.col("day").isNotNull() & ~valid))
    passing = current.groupBy("slot_ts").agg(faults.alias("faults"), F.count("*").alias("rows")).where(
        (F.col("faults") == 0) & F.col("rows").between(lo, hi) & (F.lit(True) if n is None else F.col("rows") == n)
    )
    rows = current.join(passing.select("slot_ts"), "slot_ts", "left_semi").withColumn("day", F.coalesce("day", F.lit(NO_DATE)))
    return rows.groupBy("slot_date", "day", "city").agg(*_extremes(F.count("*"), "temp_min", "temp_max", "speed"))


def _with_emptied(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` and, for each of the ``known`` keys that has none, a row of 0 observations."""
    emptied = known.join(rows.select(*keys).distinct(), keys, "left_anti").withColumn("observations", F.lit(0).cast("bigint"))
    return rows.unionByName(emptied, allowMissingColumns=True)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def update_rollup(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, lo: int = 1, hi: int = 7000, n: int | None = None
) -> None:
    """Take in one micro-batch of raw writes (object_key, version_id, landed_at, body)."""
    folder = f"{root}/objects/batch_id={batch_id}"
    _slim(batch).write.mode("overwrite").partitionBy("slot_date").parquet(folder)
    objects = _stored(spark, f"{root}/objects", OBJECTS)
    # Folder names only: the dates of one batch, never its rows.
    touched = [r[0] for r in objects.where(F.col("batch_id") == batch_id).select("slot_date").distinct().collect()]
    if not touched:
        return
    in_touched = F.col("slot_date").isin(touched)
    keys = ["slot_date", "day"]
    before = _stored(spark, f"{root}/parts", PARTS).where(in_touched).select(*keys).distinct()
    fresh = published_parts(objects.where(in_touched & (F.col("batch_id") <= batch_id)), lo, hi, n)
    parts = saved(_with_emptied(fresh, before, keys), "rollup-parts")
    # The days are noted before any part changes, so that a batch cut off here still finds them when it runs again.
    noted = f"{root}/days/batch_id={batch_id}"
    parts.select("day").distinct().coalesce(1).write.mode("append").parquet(noted)
    write_partitions(parts, f"{root}/parts", keys)
    days = [r[0] for r in spark.read.schema("day string").parquet(noted).distinct().collect()]
    of_days = _stored(spark, f"{root}/parts", PARTS).where(F.col("day").isin(days))
    rows = of_days.where("observations > 0").groupBy("day", "city").agg(*_extremes(F.sum("observations"), "min_temp", "max_temp", "max_speed"))
    write_partitions(_with_emptied(rows, of_days.select("day").distinct(), ["day"]), f"{root}/rollup", ["day"])


def rollup_stream(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, lo: int = 1, hi: int = 7000, n: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the rollup at ``root`` current over a stream of raw-zone writes."""

    def each(batch: DataFrame, batch_id: int) -> None:
        update_rollup(spark, batch, batch_id, root, lo, hi, n)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """(date_partition, city, observations, min_temp, max_temp, max_speed) as last kept."""
    rows = _stored(spark, f"{root}/rollup", ROLLUP).where("observations > 0")
    return rows.select(F.when(F.col("day") != NO_DATE, F.col("day")).alias("date_partition"), "city", "observations", "min_temp", "max_temp", "max_speed")
