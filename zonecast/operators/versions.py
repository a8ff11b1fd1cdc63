"""Resolving repeated writes in the raw zone.

A key of the raw zone may be written many times: the same place listed on
several location lines, a re-run of a slot, or a copy of a log row.  The
object at a key is its last write: the row with the latest ``landed_at``,
ties going to the greater ``version_id``.  Rows with the same
``version_id`` are copies of one write.

"Last write" is an arg-max per key, computed with ``groupBy().agg(max_by)``.
That aggregate is partial: each map task keeps one candidate per key before
the shuffle, so a key written millions of times (a hot city) still moves
one row per task, where a window or ``row_number`` would pull every write
of the key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.slots import raw_object_slot

WRITE_ORDER = ("landed_at", "version_id")


def latest_write(df: DataFrame, keys: list[str], carry: list[str], order: tuple[str, ...] = WRITE_ORDER) -> DataFrame:
    """Keep, per key, the columns ``carry`` of the greatest row by ``order``."""
    picked = F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carry])


def keep_last(raw_objects: DataFrame) -> DataFrame:
    """One row per key (any prefix): the surviving write and the number of writes."""
    return raw_objects.groupBy("object_key").agg(
        F.max_by(F.struct("version_id", "landed_at"), F.struct(*WRITE_ORDER)).alias("_last"),
        F.count_distinct("version_id").alias("writes"),
    ).select(
        "object_key",
        F.col("_last.version_id").alias("version_id"),
        F.col("_last.landed_at").alias("landed_at"),
        "writes",
    )


def current_versions(raw_objects: DataFrame) -> DataFrame:
    """The current write of every key, whatever its prefix."""
    return latest_write(raw_objects, ["object_key"], ["version_id", "landed_at", "body"])


def current_objects(raw_objects: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Current raw objects with their slot time.

    Only keys of the layout ``raw/<date>/<hour>/<minute>/<city>.json`` with a
    non-empty city and a real slot time are objects; other keys (other
    zones, staging files, notes, malformed folders) are skipped before the
    shuffle.

    By default each object carries its ``body``.  A query that needs only
    some values of the body passes them as ``columns`` (name -> expression
    over the raw row); they are computed where the rows are read and carried
    through the shuffle instead of the body, which is most of the bytes.
    """
    carried = {"body": F.col("body")} if columns is None else columns
    keyed = raw_objects.select(
        "object_key",
        "version_id",
        "landed_at",
        raw_object_slot("object_key").alias("slot_ts"),
        *[value.alias(name) for name, value in carried.items()],
    ).where(F.col("slot_ts").isNotNull())
    return latest_write(keyed, ["object_key", "slot_ts"], ["version_id", "landed_at", *carried])


# DuckDB statement of the current raw objects, as a common table expression
# named ``cur`` (object_key, version_id, landed_at, body, slot_ts), used by
# reference SQL in tests.
CURRENT_OBJECTS_CTE = r"""
slotted AS (
  SELECT object_key, version_id, timezone('UTC', landed_at) AS landed_at, body,
         regexp_extract(object_key, '^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$', 1) AS d,
         regexp_extract(object_key, '^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$', 2) AS h,
         regexp_extract(object_key, '^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$', 3) AS m,
         regexp_matches(object_key, '^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$') AS shaped
  FROM raw_objects),
timed AS (
  SELECT object_key, version_id, landed_at, body,
         CASE WHEN shaped AND regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(d, '0000')
                   AND regexp_full_match(h, '[0-9]{1,2}') AND regexp_full_match(m, '[0-9]{1,2}')
              THEN try_strptime(d || ' ' || h || ':' || m, '%Y-%m-%d %H:%M') END AS slot_ts
  FROM slotted),
cur AS (
  SELECT object_key, version_id, landed_at, body, slot_ts FROM timed WHERE slot_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, version_id DESC) = 1)
"""
