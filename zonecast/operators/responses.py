"""The HTTP exchange log: attempts, request outcomes and successful responses.

A request is one (run_id, line_id): the lookup of one location line for one
run's slot.  It is tried until a 200 with a JSON body arrives, at most three
times.  The log may hold a row twice; rows with the same ``attempt_id`` are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.documents import is_json_object

REQUEST_KEY = ["run_id", "line_id"]


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt_id (copies of a logged row dropped)."""
    return log.dropDuplicates(["attempt_id"])


def succeeded(status: Column | str = "status", body: Column | str = "body") -> Column:
    """An attempt succeeded when it got a 200 whose body is a JSON object."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == 200, F.lit(False)) & is_json_object(body)


def outcome(status: str = "status", error: str = "transport_error", body: str = "body") -> Column:
    """``ok``, ``not_json``, ``http_<status>`` or the transport error."""
    return (
        F.when(F.col(status).isNull(), F.col(error))
        .when(succeeded(status, body), F.lit("ok"))
        .when(F.col(status) == 200, F.lit("not_json"))
        .otherwise(F.concat(F.lit("http_"), F.col(status).cast("string")))
    )


def successful_responses(log: DataFrame) -> DataFrame:
    """Per request with a successful attempt: the lowest such attempt and its body."""
    # Copies of an attempt have the same least row, so they need no shuffle of their own.
    picked = log.where(succeeded()).groupBy(*REQUEST_KEY).agg(
        F.min_by(F.struct("attempt_id", "attempt", "body"), F.struct("attempt", "attempt_id")).alias("_a")
    )
    return picked.select(*REQUEST_KEY, "_a.attempt_id", "_a.attempt", F.col("_a.body").alias("body"))


def request_outcomes(log: DataFrame) -> DataFrame:
    """Per request: attempts used, final success, last status and error, time waited."""
    needed = ["attempt_id", *REQUEST_KEY, "attempt", "status", "transport_error", "started_at", "elapsed_ms"]
    attempts = distinct_attempts(log.select(*needed, succeeded().alias("_ok")))
    started_ms = F.unix_millis("started_at")
    grouped = attempts.groupBy(*REQUEST_KEY).agg(
        F.count("*").cast("int").alias("attempts"),
        F.count_distinct("attempt").cast("int").alias("attempt_numbers"),
        F.max("_ok").alias("succeeded"),
        F.max_by(
            F.struct("status", "transport_error", "_ok", started_ms.alias("start_ms"), "elapsed_ms"),
            F.struct("attempt", "attempt_id"),
        ).alias("_last"),
        F.min_by(started_ms, F.struct("attempt", "attempt_id")).alias("_first_ms"),
        F.sum("elapsed_ms").alias("_elapsed_sum"),
    )
    last = F.col("_last")
    last_error = (
        F.when(F.col("succeeded"), F.lit(None))
        .when(last.transport_error.isNotNull(), last.transport_error)
        .when(F.coalesce(last.status != 200, F.lit(False)), F.concat(F.lit("http "), last.status.cast("string")))
        .otherwise(F.lit("not json"))
    )
    # Waits telescope: sum of next start - (start + elapsed) over consecutive
    # attempts equals last start - first start - elapsed of all but the last.
    waited = (last.start_ms - F.col("_first_ms")) - (F.col("_elapsed_sum") - last.elapsed_ms)
    return grouped.select(
        *REQUEST_KEY,
        "attempts",
        "attempt_numbers",
        "succeeded",
        last.status.alias("final_status"),
        last_error.alias("last_error"),
        waited.cast("bigint").alias("waited_ms"),
    )
