"""Publishing stages: gates, snapshot overwrite and the streamed refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from zonecast.functions.documents import BUSINESS_NAMES
from zonecast.plans import raw_zone, zones
from zonecast.plans.observations import backfill_rows


def _slots_by_size(spark, folder):
    counts = raw_zone.current(spark, folder).groupBy("slot_ts").count()
    return [(r.slot_ts, r["count"]) for r in counts.orderBy(F.desc("slot_ts")).collect()]


def test_snapshot_overwrite_drops_dates_the_batch_lacks(spark, odd):
    got = zones.snapshot_overwrite(spark, odd)
    rows = backfill_rows(spark, odd)
    newest = rows.agg(F.max("slot_ts")).scalar()
    expected = rows.where(F.col("slot_ts") == F.lit(newest)).select(*BUSINESS_NAMES)
    assert rows_of(got.collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_backfill_flattened_before_shuffle_equals_flattening_current_objects(spark, data_root, folder_name):
    from zonecast.operators import business

    folder = f"{data_root}/{folder_name}"
    whole = business.business_rows(raw_zone.current(spark, folder)).select("object_key", "slot_ts", *BUSINESS_NAMES)
    published = zones.backfill_business(spark, folder)
    assert rows_of(published.collect()) == rows_of(whole.collect())
    assert rows_of(zones.backfill_rows(spark, folder).select("object_key", "slot_ts", *BUSINESS_NAMES).collect()) == rows_of(
        whole.collect()
    )


def test_failed_requests_have_their_reason(spark):
    from zonecast.operators import ingest

    # Made-up log: (run, line, attempt, status, transport error, body).
    log = [
        (1, 1, 1, 500, None, "x"), (1, 1, 2, 200, None, "{}"), (1, 2, 1, None, "read timeout", None), (1, 3, 1, 200, None, "<p>"),
        (1, 4, 1, 429, None, ""), (1, 5, 1, 200, None, "{}"), (1, 9, 1, 200, None, "{}"), (2, 1, 1, 200, None, "{}"), (1, 6, 1, None, None, None),
    ]
    attempts = spark.createDataFrame(
        [(i, *r, 5) for i, r in enumerate([*log, log[3]])],
        "attempt_id long, run_id long, line_id long, attempt int, status int, transport_error string, body string, elapsed_ms int",
    ).withColumn("started_at", F.timestamp_seconds(F.col("attempt_id")))
    lines = spark.createDataFrame(
        [(i, "l", i, name, "1", "2", None) for i, name in ((1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "?"), (6, "e"))],
        "line_id long, list_name string, line_no int, name string, latitude string, longitude string, extra string",
    )
    runs = spark.createDataFrame([(1, '{"date": "1704067200"}'), (2, "{}")], "run_id long, payload string")
    got = {(r.run_id, r.line_id): r.reason for r in ingest.failed_requests(attempts, lines, runs).collect()}
    assert got == {
        (1, 2): "read timeout", (1, 3): "not json", (1, 4): "http 429", (1, 5): "no key", (1, 9): "no key", (2, 1): "no key", (1, 6): "no response",
    }


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_newest_slot_scan_has_the_current_objects_of_that_slot(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    objects = raw_zone.current(spark, folder).select("object_key", "slot_ts").collect()
    newest = max(r.slot_ts for r in objects)
    got = raw_zone.latest_slot_scan(spark, folder).collect()
    assert sorted(r.object_key for r in got) == sorted(r.object_key for r in objects if r.slot_ts == newest)
    assert any(r.city is not None and r.first_dt is not None for r in got)
