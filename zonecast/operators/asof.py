"""As-of join: attach to each row the latest row of another table at or before its time.

Spark has no as-of join, so it is composed from an equi-join:

1. The right side is reduced to one row per distinct time (ties resolved by
   ``tie_order``), and each row gets the interval ``[time, next time)`` during
   which it is the latest one.  ``lead`` runs as one ordered window over that
   reduced table, so callers use this for right sides bounded by the time
   span (one row per run or per slot), never by the data volume.
2. Each interval is exploded into the time buckets it overlaps, so a left
   row meets only the intervals of its own bucket: the join key is the
   bucket and the interval test is part of the join condition.  The exploded
   side has one row per interval plus one per bucket.  Left rows after the
   last right time are clamped into the last interval's bucket, which is
   open-ended.

The exploded side is broadcast when its row count is under a checked limit
and shuffled otherwise; AQE's skew-join handling splits a bucket holding a
large share of the left rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest exploded interval table that is broadcast (rows).
BROADCAST_ROW_LIMIT = 1_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    right_cols: list[str],
    tie_order: list[str] | None = None,
    strict: bool = False,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Left rows plus ``right_cols`` of the latest right row at or before the left time.

    With ``strict`` the right time must be earlier than the left time.  Left
    rows with no such right row get NULLs.  Both times are timestamps.
    """
    bucket = bucket_seconds * 1_000_000
    order = F.struct(*tie_order) if tie_order else F.lit(0)
    reduced = (
        right.where(F.col(right_time).isNotNull())
        .groupBy(right_time)
        .agg(F.max_by(F.struct(*right_cols), order).alias("_r"))
    )
    intervals = reduced.select(
        F.unix_micros(F.col(right_time)).alias("_lo"),
        F.unix_micros(F.lead(right_time).over(Window.orderBy(right_time))).alias("_hi"),
        *[F.col(f"_r.{c}").alias(c) for c in right_cols],
    )
    last_lo = intervals.agg(F.max("_lo")).first()[0]
    if last_lo is None:
        types = dict(right.dtypes)
        return left.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in right_cols])
    tail_bucket = last_lo // bucket
    last_bucket = F.coalesce(F.floor((F.col("_hi") - 1) / bucket), F.lit(tail_bucket))
    exploded = intervals.select(
        "*", F.explode(F.sequence(F.floor(F.col("_lo") / bucket), last_bucket)).alias("_rb")
    )
    n_rows = exploded.count()
    side = F.broadcast(exploded) if n_rows <= BROADCAST_ROW_LIMIT else exploded
    lt = F.unix_micros(F.col(left_time)) - (1 if strict else 0)
    keyed = left.withColumn("_lt", lt).withColumn("_lb", F.least(F.floor(F.col("_lt") / bucket), F.lit(tail_bucket)))
    cond = (
        (keyed["_lb"] == side["_rb"])
        & (keyed["_lt"] >= side["_lo"])
        & (side["_hi"].isNull() | (keyed["_lt"] < side["_hi"]))
    )
    return keyed.join(side, cond, "left").select(*[keyed[c] for c in left.columns], *[side[c] for c in right_cols])
