"""Structured Streaming jobs over the raw-zone log and the HTTP exchange log.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  State lives in the
checkpoint, so a job stopped after any micro-batch resumes where it ended;
outputs are written per micro-batch with overwrite (``zonecast.streaming.sinks``)
so a re-executed batch never publishes rows twice.

* ``dedup_objects``: each write (``version_id``) once.
* ``slot_counts``: writes and distinct objects per slot; two deduplicating
  aggregations in complete mode.
* ``latest_per_city``: an arg-max aggregate per city (state: one row per city).
* ``fetch_failures``: attempts and failures in tumbling UTC hours, update
  mode, after dropping logged copies.

Rows may arrive any time after the event they describe, so no job has a
lateness limit.  Exact deduplication keeps every id seen: the state grows by
one short row per write or attempt and never holds a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.documents import first_observation, first_weather, is_json_object, parse_document
from zonecast.functions.slots import raw_object_slot
from zonecast.operators.responses import succeeded
from zonecast.streaming.sinks import batch_folder_writer


def _start(df: DataFrame, mode: str, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(batch_folder_writer(output)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dedup_objects(stream: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every raw write once: one row per ``version_id``."""
    out = stream.select("version_id", "object_key", "landed_at").dropDuplicates(["version_id"])
    query = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if kw.get("available_now", True) else query.trigger(processingTime="1 minute")
    return query.format("parquet").option("path", output).start()


def slot_counts(stream: DataFrame, output: str, checkpoint: str, **kw) -> tuple[StreamingQuery, StreamingQuery]:
    """Per slot: distinct writes and distinct objects, as two deduplicating aggregations."""
    keyed = stream.select(
        "object_key", "version_id", "landed_at", raw_object_slot("object_key").alias("slot_ts")
    ).where(F.col("slot_ts").isNotNull())
    writes = keyed.dropDuplicates(["version_id"]).groupBy("slot_ts").agg(F.count("*").alias("writes"))
    objects = keyed.dropDuplicates(["slot_ts", "object_key"]).groupBy("slot_ts").agg(F.count("*").alias("objects"))
    return (
        _start(writes, "complete", f"{output}/writes", f"{checkpoint}/writes", kw.get("available_now", True)),
        _start(objects, "complete", f"{output}/objects", f"{checkpoint}/objects", kw.get("available_now", True)),
    )


def latest_per_city(stream: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per city, the observation with the greatest time (then latest landing, greater version)."""
    doc = parse_document("body")
    obs = first_observation(doc)
    candidates = stream.select(
        doc.getField("city").alias("city"),
        obs.getField("dt").alias("collect_timestamp"),
        obs.getField("main").getField("temp").alias("temp"),
        first_weather(obs).getField("main").alias("main_weather"),
        "object_key",
        "landed_at",
        "version_id",
    ).where(is_json_object("body") & F.col("city").isNotNull() & F.col("collect_timestamp").isNotNull())
    best = candidates.groupBy("city").agg(
        F.max_by(
            F.struct("collect_timestamp", "temp", "main_weather", "object_key"),
            F.struct("collect_timestamp", "landed_at", "version_id"),
        ).alias("b")
    )
    out = best.select("city", "b.collect_timestamp", "b.temp", "b.main_weather", "b.object_key")
    return _start(out, "update", output, checkpoint, kw.get("available_now", True))


def fetch_failures(stream: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Attempts and failures per tumbling UTC hour of ``started_at``."""
    flagged = stream.select("attempt_id", "started_at", (~succeeded()).alias("failed"))
    deduped = flagged.dropDuplicates(["attempt_id"])
    counted = deduped.groupBy(F.window("started_at", "1 hour")).agg(
        F.count("*").alias("attempts"), F.count_if("failed").alias("failures")
    )
    out = counted.select(F.col("window.start").alias("window_start"), "attempts", "failures")
    return _start(out, "update", output, checkpoint, kw.get("available_now", True))
