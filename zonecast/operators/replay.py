"""What each past run of the hourly schedule would have promoted.

A run promotes the newest slot that had landed by then, if the slot's objects
at that moment pass the gate.  Objects are rewritten and land late, so a slot
has a different answer at different times.

Every write changes its slot by a small amount: it adds an object or replaces
one, and with it may add or remove a fault.  The state of a slot at any time
is the sum of the changes so far, so runs are put among the changes of their
slot, in time order, and read the running sums.  No run is ever paired with
objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.documents import first_observation, parse_document
from zonecast.functions.slots import epoch_to_date, raw_object_slot
from zonecast.operators.quality import strftime_validity


def slot_changes(raw_objects: DataFrame) -> DataFrame:
    """(slot_ts, at, objects, faults): how each write changed its slot's number of objects and of faulty ones."""
    parsed = raw_objects.select(
        "object_key", "version_id", "landed_at", raw_object_slot("object_key").alias("slot_ts"), parse_document("body").alias("doc")
    ).where("slot_ts IS NOT NULL")
    day = epoch_to_date(first_observation(F.col("doc")).getField("dt"))
    faulty = F.col("doc.city").isNull() | (day.isNotNull() & ~strftime_validity(day, "%Y-%m-%d"))
    writes = parsed.select("object_key", "slot_ts", "landed_at", "version_id", faulty.cast("int").alias("faulty")).distinct()
    order = Window.partitionBy("object_key", "slot_ts").orderBy("landed_at", "version_id")
    before = F.lag("faulty").over(order)
    return writes.select(
        "slot_ts",
        F.col("landed_at").alias("at"),
        before.isNull().cast("int").alias("objects"),
        (F.col("faulty") - F.coalesce(before, F.lit(0))).alias("faults"),
    )


def replay_publications(runs: DataFrame, raw_objects: DataFrame, delay_seconds: int = 600, lo: int = 1, hi: int = 7000) -> DataFrame:
    """(run_id, slot_ts, objects, passed, published_slot_ts) of every run (run_id, triggered_at).

    A run sees what had landed ``delay_seconds`` after its trigger.  The two
    windows without a partition order one row per run and per slot, a few
    thousand a year; the object log goes through windows by object and slot.
    """
    changes = slot_changes(raw_objects)
    seen = runs.select("run_id", "triggered_at", (F.col("triggered_at") + F.make_dt_interval(secs=F.lit(delay_seconds))).alias("at"))
    first = changes.groupBy("slot_ts").agg(F.min("at").alias("at"))
    newest = F.max("slot_ts").over(Window.orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    placed = seen.unionByName(first, allowMissingColumns=True).withColumn("slot_ts", newest).where("run_id IS NOT NULL")
    moments = changes.withColumn("run_id", F.lit(None).cast("bigint")).unionByName(placed, allowMissingColumns=True)
    so_far = Window.partitionBy("slot_ts").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("objects", "faults")]
    states = moments.select("run_id", "triggered_at", "slot_ts", *sums).where("run_id IS NOT NULL")
    passed = F.col("slot_ts").isNotNull() & (F.col("faults") == 0) & F.col("objects").between(lo, hi)
    judged = states.select("run_id", "triggered_at", "slot_ts", "objects", passed.alias("passed"))
    order = Window.orderBy("triggered_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    published = F.last(F.when(F.col("passed"), F.col("slot_ts")), ignorenulls=True).over(order)
    return judged.select("run_id", "slot_ts", "objects", "passed", published.alias("published_slot_ts"))
