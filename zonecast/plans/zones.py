"""Queries that publish zone tables and read them back.

Each query writes below a fresh folder under the session's checkpoint
folder, then returns what a reader of the published table sees.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.documents import (
    BUSINESS_DDL,
    BUSINESS_NAMES,
    business_columns,
    first_observation,
    is_json_object,
    parse_document,
)
from zonecast.functions.slots import RAW_KEY_PATTERN
from zonecast.operators import archive, business, history
from zonecast.plans import pipeline
from zonecast.plans.raw_zone import current, quarantine_reasons
from zonecast.session import work_dir
from zonecast.sources import tables
from zonecast.sinks.zones import write_partitions, write_snapshot

log = logging.getLogger(__name__)

SLOT_FOLDERS = ["date", "hour", "minute"]
RAW_JSON_SCHEMA = "document string, date string, hour string, minute string"


def _newest_slots(objects: DataFrame, count: int) -> DataFrame:
    """Objects of the ``count`` greatest slot times (the slot list is one row per slot)."""
    slots = objects.select("slot_ts").distinct().orderBy(F.desc("slot_ts")).limit(count)
    return objects.join(F.broadcast(slots), "slot_ts", "left_semi")


def _oldest_slot(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("slot_ts") == objects.agg(F.min("slot_ts")).scalar())


def land_raw_json(spark: SparkSession, folder: str, slots: int = 3) -> DataFrame:
    """Write the newest slots' documents as single-line JSON in date/hour/minute folders.

    Each slot's folder is replaced as a whole (dynamic partition overwrite),
    so rewriting one slot leaves every other slot as it was.  The key is
    rebuilt from the folder texts and the document's city.
    """
    root = work_dir(spark, "raw-json")
    objects = _newest_slots(current(spark, folder).where(is_json_object("body")), slots)
    file_name = F.regexp_extract("object_key", RAW_KEY_PATTERN, 4)
    docs = objects.select(
        F.to_json(F.try_parse_json("body")).alias("document"),
        F.coalesce(parse_document("body").getField("city"), file_name).alias("file_city"),
        *[F.regexp_extract("object_key", RAW_KEY_PATTERN, i + 1).alias(c) for i, c in enumerate(SLOT_FOLDERS)],
    )
    # Each line of the text files is one document; folders name the slot.
    write_partitions(docs.select("document", *SLOT_FOLDERS), f"{root}/raw", SLOT_FOLDERS, fmt="text")
    back = spark.read.schema(RAW_JSON_SCHEMA.replace("document", "value")).text(f"{root}/raw")
    doc = parse_document("value")
    return back.select(
        F.concat(
            F.lit("raw/"), "date", F.lit("/"), "hour", F.lit("/"), "minute", F.lit("/"), doc.getField("city"), F.lit(".json")
        ).alias("object_key"),
        doc.getField("city").alias("city"),
        first_observation(doc).getField("dt").alias("first_dt"),
    )


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows of every current object, flattened before the last-write shuffle."""
    return business.current_business_rows(tables.raw_objects(spark, folder))


def snapshot_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the oldest slot, then overwrite the table with the newest slot."""
    path = f"{work_dir(spark, 'snapshot')}/business"
    rows = backfill_rows(spark, folder)
    write_snapshot(_oldest_slot(rows).select(*BUSINESS_NAMES), path, ["date_partition"])
    write_snapshot(pipeline.newest_slot(rows).select(*BUSINESS_NAMES), path, ["date_partition"])
    return pipeline.read_business(spark, path)


def partition_discovery(spark: SparkSession, folder: str, slots: int = 3) -> DataFrame:
    """Write the newest slots' business rows by date, read the folder back with dates as text."""
    path = f"{work_dir(spark, 'partitions')}/business"
    rows = _newest_slots(backfill_rows(spark, folder), slots)
    write_snapshot(rows.select(*BUSINESS_NAMES), path, ["date_partition"])
    back = spark.read.parquet(path)
    return back.withColumn("date_partition", F.col("date_partition").cast("string")).select(*BUSINESS_NAMES)


def backfill_business(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every current object of every slot; bodies that are not objects go to quarantine.

    Bodies are flattened where they are read, so the last-write shuffle
    carries the business columns and an is-object flag, not the JSON text.
    """
    root = work_dir(spark, "backfill")
    objects = current(
        spark,
        folder,
        {"is_object": is_json_object("body"), "row": F.struct(*business_columns(parse_document("body")))},
    )
    write_snapshot(objects.where(~F.col("is_object")).select("object_key", "landed_at"), f"{root}/quarantine")
    rows = objects.where("is_object").select("object_key", "slot_ts", "row.*").select("object_key", "slot_ts", *BUSINESS_NAMES)
    write_snapshot(rows, f"{root}/business_history", ["date_partition"])
    schema = "object_key string, slot_ts timestamp, " + BUSINESS_DDL
    return spark.read.schema(schema).parquet(f"{root}/business_history").select("object_key", "slot_ts", *BUSINESS_NAMES)


def merge_business_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert all slot batches into the keyed business history and read it back."""
    root = root or work_dir(spark, "history")
    rows = backfill_rows(spark, folder)
    rejected = history.merge_into_history(spark, rows, f"{root}/history")
    write_snapshot(rejected.select("object_key", "slot_ts", *BUSINESS_NAMES), f"{root}/rejected")
    return history.history_rows(spark, f"{root}/history")


def compact_raw_zone(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive the raw objects by slot date and read the archive back; a later run adds what has landed since."""
    path = path or f"{work_dir(spark, 'archive')}/objects"
    archive.archive_objects(spark, tables.raw_objects(spark, folder), path)
    return archive.read_archive(spark, path)


def quarantine_corrupt_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that cannot be processed, written apart from the trusted input, with a reason."""
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    write_snapshot(quarantine_reasons(spark, folder), path)
    return spark.read.schema("object_key string, version_id bigint, landed_at timestamp, reason string").parquet(path)


ZONE_TABLES = {"raw": "weather_raw", "trusted": "weather_trusted", "business": "weather_business"}


def register_zone_tables(spark: SparkSession, root: str, database: str | None = None) -> dict[str, str]:
    """Register the three zone folders under ``root`` as external SQL tables.

    Partitions are discovered from the folders before the tables are used.
    """
    names = {}
    paths = {"raw": f"{root}/raw", "trusted": f"{root}/{pipeline.TRUSTED_TABLE}", "business": f"{root}/{pipeline.BUSINESS_TABLE}"}
    for zone, table in ZONE_TABLES.items():
        name = f"{database}.{table}" if database else table
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{paths[zone]}'")
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as err:
            log.info("partitions of %s are discovered at read time: %s", name, err)
        spark.catalog.refreshTable(name)
        names[zone] = name
    return names


def publish_zones(spark: SparkSession, folder: str, root: str) -> None:
    """Write raw (current objects, by slot date), trusted and business (newest slot, no gates)."""
    objects = current(spark, folder)
    raw = objects.select(
        "object_key", "slot_ts", "version_id", "landed_at", "body", F.to_date("slot_ts").alias("slot_date")
    )
    write_snapshot(raw, f"{root}/raw", ["slot_date"])
    trusted = pipeline.trusted_rows(pipeline.newest_slot(objects))
    write_snapshot(trusted, f"{root}/{pipeline.TRUSTED_TABLE}", ["date_partition"])
    business_rows = pipeline.business_from_trusted(pipeline.read_trusted(spark, f"{root}/{pipeline.TRUSTED_TABLE}"))
    write_snapshot(business_rows, f"{root}/{pipeline.BUSINESS_TABLE}", ["date_partition"])


def register_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and register the zones, then report each table's rows and partitions."""
    root = work_dir(spark, "zones")
    publish_zones(spark, folder, root)
    names = register_zone_tables(spark, root)
    raw = spark.table(names["raw"]).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("slot_ts").alias("partition_count"),
    )

    def dated(zone: str) -> DataFrame:
        t = spark.table(names[zone])
        return t.agg(
            F.count("*").alias("row_count"),
            (F.count_distinct("date_partition") + F.max(F.col("date_partition").isNull().cast("int"))).alias(
                "partition_count"
            ),
        )

    parts = [
        raw.select(F.lit("raw").alias("zone"), F.lit(names["raw"]).alias("table_name"), "row_count", "partition_count"),
        dated("trusted").select(F.lit("trusted").alias("zone"), F.lit(names["trusted"]).alias("table_name"), "*"),
        dated("business").select(F.lit("business").alias("zone"), F.lit(names["business"]).alias("table_name"), "*"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("zone", "table_name", F.col("row_count").cast("bigint"), F.coalesce(F.col("partition_count"), F.lit(0)).cast("bigint").alias("partition_count"))


# Observations and mean temperature per date and condition of the business zone.
CONDITIONS_PER_DATE_SQL = """
SELECT date_partition, main_weather, COUNT(*) AS observations, AVG(temp) AS avg_temp
FROM {business}
GROUP BY date_partition, main_weather
"""


def zone_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    """A SQL question over the registered business zone: observations per date and condition."""
    root = work_dir(spark, "catalog")
    publish_zones(spark, folder, root)
    names = register_zone_tables(spark, root)
    out = spark.sql(CONDITIONS_PER_DATE_SQL.format(business=names["business"]))
    return out.withColumn("date_partition", F.col("date_partition").cast("string"))
