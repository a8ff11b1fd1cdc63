"""Keeping the trusted and business tables current as raw objects stream in.

Each micro-batch of raw writes is appended to a raw log (one folder per
batch).  Only the slots the batch touched are re-evaluated: their current
objects are resolved from the log and both gates (trusted: no NULL city,
valid dates, ``lo``..``hi`` rows; business: the same and exactly ``n`` rows)
are evaluated per slot in one aggregate.  The outcome per slot is recorded
per batch.  The published slot is the greatest slot whose latest outcome
passes; when it changes, or its objects changed, the two gated stages of
``zonecast.plans.pipeline`` publish it, replacing both tables.  A late object
of an older slot therefore never replaces a newer published slot; when no
slot passes any more, both tables are published empty.  A
restart resumes from the checkpoint with the same log, outcomes and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.documents import first_observation, parse_document
from zonecast.functions.slots import raw_object_slot
from zonecast.operators import quality as Q
from zonecast.operators import versions
from zonecast.plans import pipeline
from zonecast.sinks.zones import write_snapshot
from zonecast.sources.objects import path_exists


def _log_path(root: str) -> str:
    return f"{root}/_raw_log"


def _status_path(root: str) -> str:
    return f"{root}/_slot_status"


def _published_path(root: str) -> str:
    return f"{root}/_published"


def slot_outcomes(objects: DataFrame, lo: int, hi: int, n: int) -> DataFrame:
    """Per slot: whether its current objects pass both gates."""
    doc = parse_document("body")
    rows = objects.select(
        "slot_ts",
        doc.getField("city").alias("city"),
        F.from_unixtime(first_observation(doc).getField("dt"), "yyyy-MM-dd").alias("date_partition"),
    )
    valid_date = Q.strftime_validity(F.col("date_partition"), "%Y-%m-%d")
    per_slot = rows.groupBy("slot_ts").agg(
        F.count_if(F.col("city").isNull()).alias("nulls"),
        F.count_if(F.col("date_partition").isNotNull() & ~valid_date).alias("bad_dates"),
        F.count("*").alias("rows"),
    )
    passes = (F.col("nulls") == 0) & (F.col("bad_dates") == 0) & F.col("rows").between(lo, hi) & (F.col("rows") == n)
    return per_slot.select("slot_ts", passes.alias("passes"))


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, lo: int, hi: int, n: int) -> None:
    keyed = batch.select("object_key", "version_id", "landed_at", "body", raw_object_slot("object_key").alias("slot_ts"))
    keyed = keyed.where(F.col("slot_ts").isNotNull())
    keyed = keyed.withColumn("slot_date", F.date_format("slot_ts", "yyyyMMdd").cast("int"))
    keyed.write.mode("overwrite").partitionBy("slot_date").parquet(f"{_log_path(root)}/batch_id={batch_id}")
    # The batch is read back from its log folder so the source is scanned once.
    written = spark.read.schema(keyed.schema).parquet(f"{_log_path(root)}/batch_id={batch_id}")
    touched = written.select("slot_ts").distinct()
    dates = [r.slot_date for r in written.select("slot_date").distinct().collect()]
    if not dates:
        return
    schema = T.StructType([*keyed.schema.fields, T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(schema).parquet(_log_path(root)).where(F.col("batch_id") <= batch_id)
    # Only the folders of the touched dates are read.
    in_touched = log.where(F.col("slot_date").isin(dates)).join(touched, "slot_ts", "left_semi")
    current = versions.current_objects(in_touched.drop("slot_ts", "slot_date", "batch_id"))
    outcomes = slot_outcomes(current, lo, hi, n)
    outcomes.write.mode("overwrite").parquet(f"{_status_path(root)}/batch_id={batch_id}")
    status = spark.read.parquet(_status_path(root)).where(F.col("batch_id") <= batch_id)
    latest = status.groupBy("slot_ts").agg(F.max_by("passes", "batch_id").alias("passes"))
    target = latest.where("passes").agg(F.max("slot_ts")).first()[0]
    published = _published_slot(spark, root, batch_id)
    target_touched = target is not None and touched.where(F.col("slot_ts") == F.lit(target)).limit(1).count() > 0
    if target is None:
        if published is not None:
            withdraw(spark, root)
        _record_published(spark, root, batch_id, None)
        return
    if target == published and not target_touched:
        _record_published(spark, root, batch_id, published)
        return
    of_target = log.where((F.col("slot_date") == int(f"{target:%Y%m%d}")) & (F.col("slot_ts") == F.lit(target)))
    objects = versions.current_objects(of_target.drop("slot_ts", "slot_date", "batch_id"))
    pipeline.raw_to_trusted(objects, root, lo, hi)
    pipeline.trusted_to_business(spark, root, n)
    _record_published(spark, root, batch_id, target)


def withdraw(spark: SparkSession, root: str) -> None:
    """Publish empty tables: no slot passes the gates any more."""
    for table, read in ((pipeline.TRUSTED_TABLE, pipeline.read_trusted), (pipeline.BUSINESS_TABLE, pipeline.read_business)):
        path = f"{root}/{table}"
        write_snapshot(spark.createDataFrame([], read(spark, path).schema), path, ["date_partition"])


def _published_slot(spark: SparkSession, root: str, batch_id: int):
    if not path_exists(spark, _published_path(root)):
        return None
    marks = spark.read.parquet(_published_path(root)).where(F.col("batch_id") < batch_id)
    row = marks.agg(F.max_by("slot_ts", "batch_id")).first()
    return row[0] if row else None


def _record_published(spark: SparkSession, root: str, batch_id: int, slot) -> None:
    spark.createDataFrame([(slot,)], "slot_ts timestamp").write.mode("overwrite").parquet(
        f"{_published_path(root)}/batch_id={batch_id}"
    )


def refresh_stream(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, lo: int = 1, hi: int = 7000, n: int = 27,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental refresh over a stream of raw-zone writes."""

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, root, lo, hi, n)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def published_business(spark: SparkSession, root: str) -> DataFrame:
    """The business table as currently published (empty before the first publish)."""
    path = f"{root}/{pipeline.BUSINESS_TABLE}"
    return pipeline.read_business(spark, path) if path_exists(spark, path) else pipeline.empty_business(spark)
