"""From raw objects to flat business rows and the observation history.

* ``business_rows``: one flat row per current object whose body is a JSON
  object (first observation only), keeping the object's identity
  (``object_key``, ``slot_ts``, ``landed_at``, ``version_id``).
* ``quarantined``: objects whose body is not a JSON object.
* ``observations``: the business history keyed by (city, collect_timestamp):
  among all objects carrying that key, the row of the greatest slot wins,
  ties to the later landing, then the greater version.  NULL keys are
  rejected.  This equals merging slot batches one after another in slot
  order, which is how ``zonecast.operators.history`` maintains it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.documents import BUSINESS_NAMES, business_columns, is_json_object, parse_document

OBJECT_IDENTITY = ["object_key", "slot_ts", "landed_at", "version_id"]
HISTORY_KEY = ["city", "collect_timestamp"]
HISTORY_ORDER = ("slot_ts", "landed_at", "version_id")


def business_rows(current: DataFrame) -> DataFrame:
    """Flatten current objects with a JSON-object body into business columns."""
    identity = [c for c in OBJECT_IDENTITY if c in current.columns]
    parsed = current.select(*identity, parse_document("body").alias("_doc"))
    return parsed.where(F.col("_doc").isNotNull()).select(*identity, *business_columns(F.col("_doc")))


def current_business_rows(raw_objects: DataFrame) -> DataFrame:
    """``business_rows`` of the current objects, parsed before the shuffle.

    Every write is flattened where it is read and only the narrow business
    columns travel through the last-write-per-key shuffle, not the JSON
    text: the bodies are most of the raw zone's bytes, so this shuffle moves
    a small fraction of them.  The result equals
    ``business_rows(versions.current_objects(raw_objects))``.
    """
    from zonecast.functions.slots import raw_object_slot
    from zonecast.operators.versions import latest_write

    keyed = raw_objects.select(
        "object_key",
        "version_id",
        "landed_at",
        raw_object_slot("object_key").alias("slot_ts"),
        # A column of its own, so that each body is parsed once for all its fields.
        parse_document("body").alias("_doc"),
    ).where(F.col("slot_ts").isNotNull())
    row = F.when(F.col("_doc").isNotNull(), F.struct(*business_columns(F.col("_doc"))))
    flat = keyed.select(*OBJECT_IDENTITY, row.alias("_row"))
    current = latest_write(flat, ["object_key", "slot_ts"], ["version_id", "landed_at", "_row"])
    return current.where("_row IS NOT NULL").select(*OBJECT_IDENTITY, "_row.*")


def quarantined(current: DataFrame) -> DataFrame:
    """Current objects whose body is not a JSON object."""
    return current.where(~is_json_object("body")).select("object_key", "landed_at")


def observations(rows: DataFrame) -> DataFrame:
    """Collapse business rows to one per (city, collect_timestamp); latest slot wins."""
    keyed = rows.where(F.col("city").isNotNull() & F.col("collect_timestamp").isNotNull())
    carried = [c for c in BUSINESS_NAMES if c not in HISTORY_KEY]
    winner = F.max_by(F.struct(*carried), F.struct(*HISTORY_ORDER)).alias("_w")
    merged = keyed.groupBy(*HISTORY_KEY).agg(winner)
    return merged.select(*[F.col(c) if c in HISTORY_KEY else F.col(f"_w.{c}").alias(c) for c in BUSINESS_NAMES])


def rejected_keys(rows: DataFrame) -> DataFrame:
    """Business rows that cannot enter the history because a key is NULL."""
    return rows.where(F.col("city").isNull() | F.col("collect_timestamp").isNull())


# DuckDB statement of the business rows (``rows``) and the observation
# history (``obs``) over the current objects CTE, used by reference SQL in tests.
HISTORY_CTE = r"""
docs AS (
  SELECT * FROM cur WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
rows AS (
  SELECT object_key, slot_ts, landed_at, version_id,
    json_extract_string(body, '$.city') AS city,
    json_extract_string(body, '$.latitude') AS latitude,
    json_extract_string(body, '$.longitude') AS longitude,
    json_extract_string(body, '$.list[0].weather[0].main') AS main_weather,
    json_extract_string(body, '$.list[0].weather[0].description') AS main_weather_description,
    TRY_CAST(json_extract_string(body, '$.list[0].main.temp') AS DOUBLE) AS temp,
    TRY_CAST(json_extract_string(body, '$.list[0].main.feels_like') AS DOUBLE) AS feels_like,
    TRY_CAST(json_extract_string(body, '$.list[0].main.pressure') AS BIGINT) AS pressure,
    TRY_CAST(json_extract_string(body, '$.list[0].main.humidity') AS BIGINT) AS humidity,
    TRY_CAST(json_extract_string(body, '$.list[0].main.temp_min') AS DOUBLE) AS temp_min,
    TRY_CAST(json_extract_string(body, '$.list[0].main.temp_max') AS DOUBLE) AS temp_max,
    TRY_CAST(json_extract_string(body, '$.list[0].wind.speed') AS DOUBLE) AS speed,
    TRY_CAST(json_extract_string(body, '$.list[0].wind.deg') AS BIGINT) AS deg,
    TRY_CAST(json_extract_string(body, '$.list[0].clouds.all') AS BIGINT) AS clouds,
    TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT) AS collect_timestamp,
    strftime(timezone('UTC', to_timestamp(TRY_CAST(json_extract_string(body, '$.list[0].dt') AS BIGINT))), '%Y-%m-%d')
      AS date_partition
  FROM docs),
obs AS (
  SELECT * EXCLUDE (object_key, slot_ts, landed_at, version_id) FROM rows
  WHERE city IS NOT NULL AND collect_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, collect_timestamp ORDER BY slot_ts DESC, landed_at DESC, version_id DESC) = 1)
"""
