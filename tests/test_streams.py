"""Streaming queries: final outputs after a stop and restart equal their batch statements."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import rows_of
from tests.test_reference_sql import duckdb_rows
from zonecast.plans import streams
from zonecast.streaming import jobs, refresh
from zonecast.streaming.replay import read_file_stream, run_to_end
from zonecast.streaming.sinks import latest_per_key

CASES = {
    "stream_dedup_objects": (streams.stream_dedup_objects, streams.DISTINCT_VERSIONS_SQL),
    "stream_slot_counts": (streams.stream_slot_counts, streams.SLOT_COUNTS_SQL),
    "stream_latest_per_city": (streams.stream_latest_per_city, streams.NEWEST_PER_CITY_SQL),
    "stream_fetch_failures": (streams.stream_fetch_failures, streams.HOURLY_FAILURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_statement(spark, odd, name):
    query, sql = CASES[name]
    got = query(spark, odd).collect()
    assert rows_of(got) == rows_of(duckdb_rows(odd, sql))


def _raw_write(version: int, key: str, landed: str, city: str = "x") -> tuple:
    # Made-up object bodies for the test.
    return key, version, dt.datetime.fromisoformat(landed), json.dumps({"city": city, "list": [{"dt": 1_704_067_200}]})


def test_rows_that_arrive_late_are_counted_once(spark, tmp_path):
    schema = "object_key string, version_id long, landed_at timestamp, body string"
    source, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    key = "raw/2024-01-01/00/00/a.json"
    batches = [
        [_raw_write(1, key, "2024-01-09T00:00"), _raw_write(2, key, "2024-01-09T01:00")],
        [_raw_write(3, key, "2024-01-20T00:00")],
        [_raw_write(4, key, "2024-01-01T00:00"), _raw_write(1, key, "2024-01-09T00:00")],
    ]
    for rows in batches:  # each job starts anew from its checkpoint
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        for query in jobs.slot_counts(read_file_stream(spark, source, schema), f"{out}/counts", f"{state}/counts"):
            run_to_end(query)
        run_to_end(jobs.dedup_objects(read_file_stream(spark, source, schema), f"{out}/once", f"{state}/once"))
    counts = latest_per_key(spark, f"{out}/counts/writes", ["slot_ts"]).collect()
    assert [r.writes for r in counts] == [4]
    assert sorted(r.version_id for r in spark.read.parquet(f"{out}/once").collect()) == [1, 2, 3, 4]


def test_tables_become_empty_when_the_published_slot_outgrows_its_gate(spark, tmp_path):
    schema = "object_key string, version_id long, landed_at timestamp, body string"
    root = str(tmp_path / "zone")
    write = lambda v, name: _raw_write(v, f"raw/2024-01-01/00/00/{name}.json", "2024-01-01T01:00", name)
    refresh.refresh_batch(spark, spark.createDataFrame([write(1, "a"), write(2, "b")], schema), 0, root, 1, 100, 2)
    assert refresh.published_business(spark, root).count() == 2
    refresh.refresh_batch(spark, spark.createDataFrame([write(3, "c")], schema), 1, root, 1, 100, 2)
    assert refresh.published_business(spark, root).count() == 0
