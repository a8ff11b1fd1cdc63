"""Ingest: turn a run's fetched responses into tagged raw objects.

For each location line a run requests the provider's observation for the
run's slot.  A request that finally succeeded lands one object at
``raw/<slot date>/<hour>/<minute>/<city slug>.json``: the response with its
top-level ``city``, ``latitude`` and ``longitude`` set from the line.  Lines
whose names share a slug share an object key; the line with the greatest
(list_name, line_no) wins, as the last line written in list order would.
Requests that failed, or whose name has an empty slug, land nothing and are
reported instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.documents import first_dt
from zonecast.functions.slots import object_key, payload_epoch
from zonecast.operators import responses as R
from zonecast.operators.tagging import tag_document
from zonecast.sources.locations import location_lines

LANDED_COLUMNS = [
    "object_key",
    "run_id",
    "line_id",
    "list_name",
    "line_no",
    "slot_epoch",
    "city",
    "latitude",
    "longitude",
    "first_dt",
    "body",
]
# Which landing of a key survives: later runs first, then the later line in list order.
LANDING_ORDER = ("run_id", "list_name", "line_no")


def run_slots(run_events: DataFrame) -> DataFrame:
    return run_events.select("run_id", payload_epoch("payload").alias("slot_epoch"))


def landings(log: DataFrame, locations: DataFrame, run_events: DataFrame) -> DataFrame:
    """Objects each run lands: one per (run, city), the winning line's tagged response."""
    ok = R.successful_responses(log)
    lines = location_lines(locations).select("line_id", "list_name", "line_no", "city", "latitude", "longitude")
    joined = ok.join(lines, "line_id").join(run_slots(run_events), "run_id")
    named = joined.where((F.col("city") != "") & F.col("slot_epoch").isNotNull())
    winners = named.groupBy("run_id", "slot_epoch", "city").agg(
        F.max_by(
            F.struct("line_id", "list_name", "line_no", "latitude", "longitude", "body"), F.struct("list_name", "line_no")
        ).alias("_w")
    )
    tags = {"city": F.col("city"), "latitude": F.col("_w.latitude"), "longitude": F.col("_w.longitude")}
    return winners.select(
        object_key("slot_epoch", "city").alias("object_key"),
        "run_id",
        F.col("_w.line_id").alias("line_id"),
        F.col("_w.list_name").alias("list_name"),
        F.col("_w.line_no").alias("line_no"),
        "slot_epoch",
        "city",
        F.col("_w.latitude").alias("latitude"),
        F.col("_w.longitude").alias("longitude"),
        first_dt(F.col("_w.body")).alias("first_dt"),
        tag_document(F.col("_w.body"), tags).alias("body"),
    )


def request_reasons(log: DataFrame, locations: DataFrame, run_events: DataFrame) -> DataFrame:
    """Every request's attempts, last status and the reason why it lands nothing (NULL if it does).

    An answered request without an object key (no city, no line or no slot)
    has the reason ``no key``.
    """
    outcomes = R.request_outcomes(log)
    lines = location_lines(locations).select("line_id", "city")
    joined = outcomes.join(lines, "line_id", "left").join(run_slots(run_events), "run_id", "left")
    keyed = F.coalesce((F.col("city") != "") & F.col("slot_epoch").isNotNull(), F.lit(False))
    silent = F.col("final_status").isNull() & (F.col("last_error") == "not json")
    error = F.when(silent, "no response").otherwise(F.col("last_error"))
    reason = F.when(~F.col("succeeded"), error).when(~keyed, "no key")
    return joined.select("run_id", "line_id", F.col("attempt_numbers").alias("attempts"), "final_status", reason.alias("reason"))


def failed_requests(log: DataFrame, locations: DataFrame, run_events: DataFrame) -> DataFrame:
    """The requests that land nothing."""
    return request_reasons(log, locations, run_events).where("reason IS NOT NULL")


def latest_landing(landed: DataFrame) -> DataFrame:
    """Per object key, the landing of the greatest run (later runs replace objects)."""
    carried = [c for c in LANDED_COLUMNS if c != "object_key" and c in landed.columns]
    picked = landed.groupBy("object_key").agg(F.max_by(F.struct(*carried), F.struct(*LANDING_ORDER)).alias("_l"))
    return picked.select("object_key", *[F.col(f"_l.{c}").alias(c) for c in carried])
