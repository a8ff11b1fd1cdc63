"""Live collection of one slot: location files -> HTTP endpoint -> raw zone.

This is the ingest stage against a live endpoint, where
``zonecast.plans.pipeline.ingest_slot`` lands the responses of an exchange log.
``collect_runs`` does the same for the slots of many runs, and for requests
that may fail: they are reported and land nothing.
Every data line of the location CSV files is requested for the slot (a
repeated place is requested again), successful answers are tagged with the
line's city slug and coordinates, and one object per city lands at
``raw/<date>/<hour>/<minute>/<city>.json`` below ``root``.  Lines whose names
share a slug share a key; the later line in list order wins, as the last
write would.  Other slots are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.documents import first_dt
from zonecast.functions.slots import object_key, request_url
from zonecast.functions.text import slugify
from zonecast.operators.ingest import run_slots
from zonecast.operators.pairs import every_pair
from zonecast.operators.tagging import tag_document
from zonecast.plans.fetch_log import DEFAULT_HISTORY_ENDPOINT
from zonecast.plans.pipeline import land_newest, report_requests
from zonecast.session import checkpoint_root, work_dir
from zonecast.sinks.objects import write_objects
from zonecast.sinks.zones import saved
from zonecast.sources.http import Transport, fetch_json
from zonecast.sources import tables
from zonecast.sources.locations import location_lines, read_location_csv
from zonecast.sources.recording import with_replies


def slot_requests(lines: DataFrame, slot_epoch: int, base: str = DEFAULT_HISTORY_ENDPOINT) -> DataFrame:
    """One request per location line for the slot, with its city slug and URL."""
    epoch = F.lit(int(slot_epoch)).cast("bigint")
    return lines.select(
        "list_name",
        "line_order",
        slugify("name").alias("city"),
        "latitude",
        "longitude",
        epoch.alias("slot_epoch"),
        request_url(base, "latitude", "longitude", epoch).alias("url"),
    )


def tagged_objects(answers: DataFrame) -> DataFrame:
    """Successful answers -> one tagged object per (slot, city); the later line wins."""
    ok = answers.where(F.col("error").isNull() & (F.col("city") != ""))
    winners = ok.groupBy("slot_epoch", "city").agg(
        F.max_by(F.struct("latitude", "longitude", "body"), F.struct("list_name", "line_order")).alias("_w")
    )
    tags = {"city": F.col("city"), "latitude": F.col("_w.latitude"), "longitude": F.col("_w.longitude")}
    return winners.select(
        object_key("slot_epoch", "city").alias("object_key"),
        "city",
        tag_document(F.col("_w.body"), tags).alias("body"),
    )


def collect_slot(
    spark: SparkSession,
    locations_path: str,
    slot_epoch: int,
    root: str,
    transport: Transport | None = None,
    base: str = DEFAULT_HISTORY_ENDPOINT,
    on_error: str = "fail",
    parallelism: int | None = None,
) -> DataFrame:
    """Request, tag and land one slot; returns the written keys and their sizes.

    The answers are checkpointed once fetched, so landing them never sends a
    request again.
    """
    checkpoint_root(spark)
    requests = slot_requests(read_location_csv(spark, locations_path), slot_epoch, base)
    answers = fetch_json(requests, "url", transport, on_error=on_error, parallelism=parallelism).checkpoint()
    written = write_objects(tagged_objects(answers), root).checkpoint()
    return written


# The endpoint whose replies are recorded.
RECORDED_ENDPOINT = "https://weather.example/history/city"
# The start parameter of a request URL, the epoch of its slot.
START = r"[?&]start=([0-9]+)"


def collect_runs(spark: SparkSession, requests: DataFrame, root: str, **options) -> DataFrame:
    """Send the requests of any number of runs and land the answers below ``root``.

    ``requests`` has run_id, slot_epoch, line_id, list_name, line_no, city,
    latitude, longitude and url; ``options`` go to ``fetch_json``.  Of the
    answers for one object key, that of the greatest (run_id, list_name,
    line_no, line_id) is the object.

    Returns one row per request: attempts, the last status, the answer's first
    observation time, the object key and whether its answer was landed.  The
    answers are saved once fetched, so nothing later sends a request again.
    """
    fetched = saved(fetch_json(requests, "url", on_error="keep", **options), "answers")
    named = F.col("error").isNull() & (F.col("city") != "")
    answers = fetched.select(
        "*", first_dt("body").alias("first_dt"), F.when(named, object_key("slot_epoch", "city")).alias("object_key")
    )
    order = F.struct("run_id", "list_name", "line_no", "line_id")
    keyed = answers.where("object_key IS NOT NULL")
    last = keyed.groupBy("object_key").agg(F.max(order).alias("last")).select("last.run_id", "last.line_id", F.lit(True).alias("landed"))
    reason = F.coalesce("error", F.when(F.col("object_key").isNull(), "no key"))
    report_requests(answers.select("run_id", "line_id", "attempts", F.col("status").alias("final_status"), reason.alias("reason")), root)
    tags = {c: F.col(c) for c in ("city", "latitude", "longitude")}
    winners = keyed.join(last, ["run_id", "line_id"]).withColumn("body", tag_document("body", tags))
    land_newest(spark, winners, root)
    return answers.join(last, ["run_id", "line_id"], "left").select(
        "run_id",
        "line_id",
        "attempts",
        F.col("status").alias("final_status"),
        "first_dt",
        "object_key",
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


def live_collect(spark: SparkSession, folder: str, base: str = RECORDED_ENDPOINT, root: str | None = None) -> DataFrame:
    """Look up every location line for the slot of each recorded run; a recording plays the endpoint."""
    replies = tables.endpoint_replies(spark, folder)
    recorded = replies.select(F.regexp_extract("url", START, 1).try_cast("bigint").alias("slot_epoch")).distinct()
    runs = run_slots(tables.run_events(spark, folder)).join(recorded, "slot_epoch", "left_semi")
    lines = location_lines(tables.locations(spark, folder)).drop("name")
    requests = every_pair(lines, runs).withColumn("url", request_url(base, "latitude", "longitude", "slot_epoch"))
    return collect_runs(spark, with_replies(requests, replies), root or work_dir(spark, "collect"), recorded="replies")
