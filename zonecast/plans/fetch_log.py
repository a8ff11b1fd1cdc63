"""Queries over the HTTP exchange log of runs whose responses are not landed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.documents import first_dt, observation_columns, first_observation, parse_document
from zonecast.functions.slots import payload_epoch, request_url
from zonecast.operators import responses as R
from zonecast.operators.pairs import every_pair
from zonecast.operators.tagging import top_level_fields
from zonecast.sources import tables
from zonecast.sources.locations import location_lines

# Endpoint of the hourly history lookup; a parameter of every query using it.
DEFAULT_HISTORY_ENDPOINT = "https://history.example.com/data/2.5/history/city"
PERCENTILE_ACCURACY = 10_000
TIMEOUT_MS = 5000


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fetch_attempts(spark, folder)


def _run_slots(spark: SparkSession, folder: str) -> DataFrame:
    runs = tables.run_events(spark, folder)
    return runs.select("run_id", payload_epoch("payload").alias("slot_epoch"))


def http_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct attempt's outcome, whether its body is JSON and the time it carries."""
    outcomes = _log(spark, folder).select(
        "attempt_id",
        "run_id",
        "line_id",
        "attempt",
        "status",
        "transport_error",
        R.is_json_object("body").alias("is_json"),
        first_dt("body").alias("first_dt"),
        ((F.col("elapsed_ms") >= TIMEOUT_MS) & F.col("status").isNull()).alias("timed_out"),
    )
    return R.distinct_attempts(outcomes)


def fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: attempts used, success, final status, last error and time waited."""
    outcomes = R.request_outcomes(_log(spark, folder))
    return outcomes.select("run_id", "line_id", "attempts", "succeeded", "final_status", "last_error", "waited_ms")


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per UTC day and outcome."""
    outcomes = _log(spark, folder).select("attempt_id", F.to_date("started_at").alias("day"), R.outcome().alias("outcome"))
    return R.distinct_attempts(outcomes).groupBy("day", "outcome").agg(F.count("*").alias("attempts"))


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-day median, 95th and 99th percentile response time."""
    answered = R.distinct_attempts(_log(spark, folder)).where(F.col("status").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    per_day = answered.groupBy(F.to_date("started_at").alias("day")).agg(q.alias("q"), F.count("*").alias("attempts"))
    return per_day.select(
        "day",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
        "attempts",
    )


def retry_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests needed one, two or three attempts, and how many still failed."""
    outcomes = R.request_outcomes(_log(spark, folder))
    grouped = outcomes.groupBy(F.col("attempt_numbers").alias("attempts"), "succeeded").agg(
        F.count("*").alias("requests")
    )
    # The grouped table has at most (attempt limit x 2) rows, so one window over it is cheap.
    total = F.sum("requests").over(Window.partitionBy())
    return grouped.select("attempts", "succeeded", "requests", (F.col("requests") / total).alias("share"))


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed measurements of the first observation of every successful pending response."""
    ok = R.successful_responses(_log(spark, folder))
    obs = first_observation(parse_document("body"))
    return ok.select("run_id", "line_id", *observation_columns(obs))


def tag_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses tagged with their line's city slug and coordinates."""
    ok = R.successful_responses(_log(spark, folder))
    lines = location_lines(tables.locations(spark, folder)).select("line_id", "city", "latitude", "longitude")
    tagged = ok.join(lines, "line_id")
    keys = top_level_fields("body")
    return tagged.select(
        "run_id",
        "line_id",
        "city",
        "latitude",
        "longitude",
        F.array_contains(keys, "city").alias("had_city"),
        F.size(F.array_union(keys, F.array(F.lit("city"), F.lit("latitude"), F.lit("longitude")))).alias("field_count"),
        first_dt("body").alias("first_dt"),
    )


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every location line paired with every pending run, with the response found, if any.

    The result is the product of lines and pending runs by definition; it is
    spread over the shuffle partitions by ``every_pair``, and the responses
    are joined on the request key.
    """
    log = _log(spark, folder)
    runs = log.select("run_id").distinct().join(_run_slots(spark, folder), "run_id", "left")
    lines = location_lines(tables.locations(spark, folder)).select("line_id")
    pairs = every_pair(lines, runs)
    ok = R.successful_responses(log).select("run_id", "line_id", first_dt("body").alias("first_dt"), F.lit(True).alias("_f"))
    joined = pairs.join(ok, ["run_id", "line_id"], "left")
    return joined.select(
        "run_id", "line_id", "slot_epoch", F.coalesce("_f", F.lit(False)).alias("found"), "first_dt"
    )


def request_urls(spark: SparkSession, folder: str, base: str = DEFAULT_HISTORY_ENDPOINT) -> DataFrame:
    """The history request URL of every logged request; no credential is ever added."""
    requests = _log(spark, folder).select("run_id", "line_id").distinct()
    lines = tables.locations(spark, folder).select("line_id", "latitude", "longitude")
    joined = requests.join(lines, "line_id", "left").join(_run_slots(spark, folder), "run_id", "left")
    url = request_url(base, "latitude", "longitude", "slot_epoch")
    return joined.select("run_id", "line_id", url.alias("url"))


def retry_after_check(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that asked for a pause, and whether the next request of their URL waited that long.

    The pause is the first ``Retry-After`` header, if it is a whole number of
    seconds.  The wait runs from the end of the exchange to the next start.
    """
    replies = tables.endpoint_replies(spark, folder)
    header = F.get(F.filter("headers", lambda h: F.lower(h["name"]) == "retry-after"), F.lit(0))["value"]
    asked = F.regexp_extract(header, r"\A[ \t]*([0-9]{1,9})[ \t]*\z", 1).try_cast("bigint")
    following = F.lead(F.unix_micros("started_at")).over(Window.partitionBy("url").orderBy("started_at", "reply_id"))
    ended = F.unix_micros("started_at") + F.col("elapsed_ms") * F.lit(1000).cast("bigint")
    waits = replies.select("reply_id", "url", "status", asked.alias("asked_s"), F.floor((following - ended) / 1000).alias("waited_ms"))
    return waits.where("asked_s IS NOT NULL").withColumn("honoured", F.col("waited_ms") >= 1000 * F.col("asked_s"))


def run_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per pending run: requests, successes and the distinct cities that would land."""
    log = _log(spark, folder)
    requests = log.select("run_id", "line_id").distinct()
    ok = R.successful_responses(log).select("run_id", "line_id", F.lit(True).alias("_ok"))
    lines = location_lines(tables.locations(spark, folder)).select("line_id", "city")
    per_request = requests.join(ok, ["run_id", "line_id"], "left").join(lines, "line_id", "left")
    landed_city = F.when(F.col("_ok") & (F.col("city") != ""), F.col("city"))
    per_run = per_request.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.coalesce("_ok", F.lit(False))).alias("succeeded"),
        F.count_distinct(landed_city).alias("cities"),
    )
    return per_run.join(_run_slots(spark, folder), "run_id", "left").select(
        "run_id", "slot_epoch", "requests", "succeeded", "cities", (F.col("succeeded") / F.col("requests")).alias("success_rate")
    )


# Reference SQL (DuckDB, tables registered as views) for the queries above.
_ATTEMPTS_CTE = """
a AS (SELECT DISTINCT ON (attempt_id) *,
        status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
      FROM fetch_attempts)
"""

OUTCOMES_PER_DAY_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day,
       CASE WHEN status IS NULL THEN transport_error WHEN ok THEN 'ok' WHEN status = 200 THEN 'not_json'
            ELSE 'http_' || status::VARCHAR END AS outcome,
       count(*) AS attempts
FROM a GROUP BY ALL
"""
)

ATTEMPTS_NEEDED_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
, r AS (SELECT run_id, line_id, count(DISTINCT attempt)::INT AS attempts, bool_or(coalesce(ok, false)) AS succeeded
        FROM a GROUP BY run_id, line_id)
SELECT attempts, succeeded, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY ALL
"""
)

REQUEST_URLS_SQL = """
WITH q AS (SELECT DISTINCT run_id, line_id FROM fetch_attempts)
SELECT q.run_id, q.line_id,
       'https://history.example.com/data/2.5/history/city?lat=' || l.latitude || '&lon=' || l.longitude
         || '&type=hour&start=' || TRY_CAST(json_extract_string(r.payload, '$.date') AS BIGINT)::VARCHAR || '&cnt=1' AS url
FROM q LEFT JOIN locations l USING (line_id) LEFT JOIN run_events r USING (run_id)
"""

ATTEMPT_OUTCOMES_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
SELECT attempt_id, run_id, line_id, attempt, status, transport_error,
       coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_json,
       CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
            THEN TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT) END AS first_dt,
       elapsed_ms >= 5000 AND status IS NULL AS timed_out
FROM a
"""
)

RETRY_SEQUENCES_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
, o AS (SELECT run_id, line_id, status, transport_error, coalesce(ok, false) AS ok,
               lead(epoch_ms(started_at)) OVER w - (epoch_ms(started_at) + elapsed_ms) AS gap,
               row_number() OVER (PARTITION BY run_id, line_id ORDER BY attempt DESC, attempt_id DESC) AS rn
        FROM a WINDOW w AS (PARTITION BY run_id, line_id ORDER BY attempt, attempt_id)),
g AS (SELECT run_id, line_id, count(*)::INT AS attempts, bool_or(ok) AS succeeded,
             max(status) FILTER (WHERE rn = 1)::INT AS final_status,
             max(CASE WHEN transport_error IS NOT NULL THEN transport_error
                      WHEN status <> 200 THEN 'http ' || status::VARCHAR ELSE 'not json' END) FILTER (WHERE rn = 1) AS last,
             coalesce(sum(gap), 0)::BIGINT AS waited_ms
      FROM o GROUP BY run_id, line_id)
SELECT run_id, line_id, attempts, succeeded, final_status, CASE WHEN succeeded THEN NULL ELSE last END AS last_error, waited_ms
FROM g
"""
)

LOOKUP_PAIRS_SQL = (
    "WITH "
    + _ATTEMPTS_CTE
    + """
, found AS (SELECT run_id, line_id,
                   arg_min(TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT), (attempt, attempt_id)) AS first_dt
            FROM a WHERE ok GROUP BY run_id, line_id),
runs AS (SELECT DISTINCT run_id FROM fetch_attempts),
lines AS (SELECT line_id FROM locations WHERE line_no > 0),
slots AS (SELECT run_id, TRY_CAST(json_extract_string(payload, '$.date') AS BIGINT) AS slot_epoch FROM run_events)
SELECT r.run_id, l.line_id, s.slot_epoch, f.run_id IS NOT NULL AS found, f.first_dt
FROM runs r CROSS JOIN lines l
LEFT JOIN slots s ON s.run_id = r.run_id
LEFT JOIN found f ON f.run_id = r.run_id AND f.line_id = l.line_id
"""
)
