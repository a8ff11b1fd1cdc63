"""Queries over the run events: which slot each hourly trigger collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions import slots as S
from zonecast.operators.replay import replay_publications
from zonecast.sources import tables

HOUR = 3600


def with_slot(runs: DataFrame) -> DataFrame:
    """Run events with ``slot_epoch`` read from the payload (string or number)."""
    return runs.withColumn("slot_epoch", S.payload_epoch("payload"))


def run_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's slot parts, checked against the previous full hour of its trigger."""
    runs = with_slot(tables.run_events(spark, folder))
    expected = S.previous_hour_epoch("triggered_at")
    return runs.select(
        "run_id",
        "slot_epoch",
        S.slot_date("slot_epoch").alias("slot_date"),
        S.slot_hour("slot_epoch").alias("slot_hour"),
        S.slot_minute("slot_epoch").alias("slot_minute"),
        expected.alias("expected_epoch"),
        (F.col("slot_epoch") == expected).alias("matches"),
    )


def slot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's slot as raw-zone folder parts and the glob selecting its objects."""
    runs = with_slot(tables.run_events(spark, folder))
    return runs.select(
        "run_id",
        S.slot_date("slot_epoch").alias("slot_date"),
        S.slot_hour("slot_epoch").alias("slot_hour"),
        S.slot_minute("slot_epoch").alias("slot_minute"),
        S.slot_glob("slot_epoch").alias("slot_glob"),
    )


def run_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hours between the first and last collected slot that no run collected.

    The hour grid is generated with ``spark.range``, which is distributed, and
    compared with the collected slots by an anti-join.
    """
    slots = with_slot(tables.run_events(spark, folder)).select("slot_epoch").where(F.col("slot_epoch").isNotNull())
    bounds = slots.agg(F.min("slot_epoch"), F.max("slot_epoch")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "slot_epoch bigint, slot_ts timestamp")
    first = -(-bounds[0] // HOUR) * HOUR
    last = bounds[1] // HOUR * HOUR
    hours = spark.range(first, last + 1, HOUR).select(F.col("id").alias("slot_epoch"))
    missing = hours.join(slots.distinct(), "slot_epoch", "left_anti")
    return missing.select("slot_epoch", F.timestamp_seconds("slot_epoch").alias("slot_ts"))


def run_slot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Slots collected by two or more runs, which overwrite each other's objects."""
    runs = with_slot(tables.run_events(spark, folder)).where(F.col("slot_epoch").isNotNull())
    grouped = runs.groupBy("slot_epoch").agg(
        F.count("*").alias("runs"),
        F.array_sort(F.collect_list("run_id")).alias("run_ids"),
        F.array_sort(F.collect_set("run_kind")).alias("kinds"),
    )
    return grouped.where(F.col("runs") >= 2)


def publication_replay(spark: SparkSession, folder: str, delay_seconds: int = 600, lo: int = 1, hi: int = 7000) -> DataFrame:
    """Which slot each run would have promoted with what had landed by then, and which one stayed published."""
    return replay_publications(tables.run_events(spark, folder), tables.raw_objects(spark, folder), delay_seconds, lo, hi)


# Reference SQL (DuckDB, tables registered as views) for the queries above.
RUN_SLOT_CHECK_SQL = """
WITH r AS (SELECT run_id, triggered_at, TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS e FROM run_events)
SELECT run_id, e AS slot_epoch,
       strftime(timezone('UTC', to_timestamp(e)), '%Y-%m-%d') AS slot_date,
       strftime(timezone('UTC', to_timestamp(e)), '%H') AS slot_hour,
       strftime(timezone('UTC', to_timestamp(e)), '%M') AS slot_minute,
       epoch(date_trunc('hour', timezone('UTC', triggered_at) - INTERVAL 60 MINUTE))::BIGINT AS expected_epoch,
       e = epoch(date_trunc('hour', timezone('UTC', triggered_at) - INTERVAL 60 MINUTE))::BIGINT AS matches
FROM r
"""

SLOT_GLOBS_SQL = """
WITH r AS (SELECT run_id, TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS e FROM run_events),
p AS (SELECT run_id, strftime(timezone('UTC', to_timestamp(e)), '%Y-%m-%d') AS d,
             strftime(timezone('UTC', to_timestamp(e)), '%H') AS h, strftime(timezone('UTC', to_timestamp(e)), '%M') AS m FROM r)
SELECT run_id, d AS slot_date, h AS slot_hour, m AS slot_minute, 'raw/' || d || '/' || h || '/' || m || '/*.json' AS slot_glob
FROM p
"""

UNCOLLECTED_HOURS_SQL = """
WITH s AS (SELECT DISTINCT TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS e FROM run_events),
b AS (SELECT (ceil(min(e) / 3600) * 3600)::BIGINT AS lo, (floor(max(e) / 3600) * 3600)::BIGINT AS hi FROM s WHERE e IS NOT NULL),
h AS (SELECT unnest(range(lo, hi + 1, 3600)) AS slot_epoch FROM b)
SELECT slot_epoch, timezone('UTC', to_timestamp(slot_epoch)) AS slot_ts FROM h
WHERE slot_epoch NOT IN (SELECT e FROM s WHERE e IS NOT NULL)
"""

SHARED_SLOTS_SQL = """
WITH r AS (SELECT run_id, run_kind, TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS e FROM run_events)
SELECT e AS slot_epoch, count(*) AS runs, list_sort(list(run_id)) AS run_ids, list_sort(list(DISTINCT run_kind)) AS kinds
FROM r WHERE e IS NOT NULL GROUP BY e HAVING count(*) >= 2
"""
