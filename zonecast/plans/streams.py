"""Streaming queries run as backfills over the stored logs.

Each query replays its log as a file stream in time order (half of it,
then the rest), runs the streaming job until the available input is
processed, stops, restarts it from its checkpoint for the second half, and
returns the job's final output.  The result therefore also shows that a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import versions
from zonecast.session import work_dir
from zonecast.sources import tables
from zonecast.sources.objects import list_folder
from zonecast.streaming import ingest as stream_ingest
from zonecast.streaming import jobs, refresh, rollup
from zonecast.streaming.replay import order_boundaries, read_file_stream, replay_in_order, run_to_end
from zonecast.streaming.sinks import latest_per_key

REPLAY_PARTS = 8


def replay_and_run(
    spark: SparkSession, log: DataFrame, order_col: str, root: str, start: Callable[[DataFrame], object], parts: int = REPLAY_PARTS
) -> None:
    """Feed ``log`` in two halves, running the job to the end after each (a stop and a restart)."""
    source = f"{root}/source"
    bounds = order_boundaries(log, order_col, parts)
    half = parts // 2
    for first, last in ((0, half), (half, parts)):
        replay_in_order(log, order_col, source, bounds, first, last)
        # About one micro-batch per range, however many tasks have written it.
        files = -(-len(list_folder(spark, f"{source}/*.parquet")) // last) or 1
        started = start(read_file_stream(spark, source, log.schema, files))
        for query in started if isinstance(started, tuple) else (started,):
            run_to_end(query)


def stream_dedup_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw writes copied downstream exactly once, one row per version."""
    root = work_dir(spark, "stream-dedup")
    # The job reads only these columns, so the replayed log leaves out the bodies.
    raw = tables.raw_objects(spark, folder).select("version_id", "object_key", "landed_at")
    replay_and_run(spark, raw, "landed_at", root, lambda s: jobs.dedup_objects(s, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema("version_id bigint, object_key string, landed_at timestamp").parquet(f"{root}/out")


def stream_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: distinct writes and objects, maintained while the raw log streams in."""
    root = work_dir(spark, "stream-slots")
    raw = tables.raw_objects(spark, folder).select("version_id", "object_key", "landed_at")
    replay_and_run(spark, raw, "landed_at", root, lambda s: jobs.slot_counts(s, f"{root}/out", f"{root}/checkpoint"))
    writes = latest_per_key(spark, f"{root}/out/writes", ["slot_ts"])
    objects = latest_per_key(spark, f"{root}/out/objects", ["slot_ts"])
    return writes.join(objects, "slot_ts", "full").select(
        "slot_ts", F.coalesce("writes", F.lit(0)).alias("writes"), F.coalesce("objects", F.lit(0)).alias("objects")
    )


def stream_latest_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent observation of every city, kept while raw writes stream in."""
    root = work_dir(spark, "stream-latest")
    raw = tables.raw_objects(spark, folder)
    replay_and_run(spark, raw, "landed_at", root, lambda s: jobs.latest_per_city(s, f"{root}/out", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/out", ["city"]).select(
        "city", "collect_timestamp", "temp", "main_weather", "object_key"
    )


def stream_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and failures per UTC hour, counted while the exchange log streams in."""
    root = work_dir(spark, "stream-failures")
    log = tables.fetch_attempts(spark, folder)
    replay_and_run(spark, log, "started_at", root, lambda s: jobs.fetch_failures(s, f"{root}/out", f"{root}/checkpoint"))
    return latest_per_key(spark, f"{root}/out", ["window_start"])


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses landed as objects while the exchange log streams in; equals a catch-up."""
    root = work_dir(spark, "stream-ingest")
    log = tables.fetch_attempts(spark, folder)
    locations = tables.locations(spark, folder)
    runs = tables.run_events(spark, folder)
    replay_and_run(
        spark,
        log,
        "started_at",
        root,
        lambda s: stream_ingest.stream_landings(spark, s, locations, runs, f"{root}/zone", f"{root}/checkpoint"),
    )
    landed = stream_ingest.landed_objects(spark, f"{root}/zone")
    return landed.select("object_key", "run_id", "line_id", "city", "latitude", "longitude", "first_dt")


def incremental_refresh(spark: SparkSession, folder: str, lo: int = 1, hi: int = 7000, n: int = 27) -> DataFrame:
    """Trusted and business kept current from the streamed raw log; the final business table."""
    root = work_dir(spark, "refresh")
    raw = tables.raw_objects(spark, folder)
    replay_and_run(
        spark, raw, "landed_at", root, lambda s: refresh.refresh_stream(spark, s, f"{root}/zone", f"{root}/checkpoint", lo, hi, n)
    )
    return refresh.published_business(spark, f"{root}/zone")


def business_daily_rollup(spark: SparkSession, folder: str, lo: int = 1, hi: int = 7000, n: int | None = None) -> DataFrame:
    """Each city's daily extremes over the published slots, kept current while the raw log streams in."""
    root = work_dir(spark, "rollup")
    raw = tables.raw_objects(spark, folder)
    replay_and_run(
        spark, raw, "landed_at", root, lambda s: rollup.rollup_stream(spark, s, f"{root}/tables", f"{root}/checkpoint", lo, hi, n)
    )
    return rollup.read_rollup(spark, f"{root}/tables")


# Reference SQL (DuckDB, tables registered as views): the final output of
# each streaming query once every row has been processed.
DISTINCT_VERSIONS_SQL = """
SELECT DISTINCT ON (version_id) version_id, object_key, timezone('UTC', landed_at) AS landed_at FROM raw_objects
"""

SLOT_COUNTS_SQL = (
    "WITH "
    + versions.CURRENT_OBJECTS_CTE
    + """
SELECT slot_ts, count(DISTINCT version_id) AS writes, count(DISTINCT object_key) AS objects
FROM timed WHERE slot_ts IS NOT NULL GROUP BY slot_ts
"""
)

NEWEST_PER_CITY_SQL = """
WITH v AS (SELECT object_key, landed_at, version_id, CASE WHEN json_valid(body) THEN body END AS b FROM raw_objects),
d AS (
  SELECT object_key, landed_at, version_id,
         json_extract_string(b, '$.city') AS city,
         TRY_CAST(json_extract_string(b, '$.list[0].dt') AS BIGINT) AS collect_timestamp,
         TRY_CAST(json_extract_string(b, '$.list[0].main.temp') AS DOUBLE) AS temp,
         json_extract_string(b, '$.list[0].weather[0].main') AS main_weather
  FROM v WHERE json_type(b) = 'OBJECT')
SELECT city, collect_timestamp, temp, main_weather, object_key FROM d
WHERE city IS NOT NULL AND collect_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY collect_timestamp DESC, landed_at DESC, version_id DESC) = 1
"""

HOURLY_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) started_at,
             coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
           FROM fetch_attempts)
SELECT date_trunc('hour', timezone('UTC', started_at)) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE NOT ok) AS failures
FROM a GROUP BY 1
"""
