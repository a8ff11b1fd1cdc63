"""Tables kept up as objects land, and the replay of past runs, against plain Python over the whole log."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from zonecast.operators import archive
from zonecast.plans.runs import publication_replay
from zonecast.plans.streams import replay_and_run
from zonecast.streaming import rollup

KEY = re.compile(r"raw/(\d{4}-\d{1,2}-\d{1,2})/(\d{1,2})/(\d{1,2})/[^/]+\.json")


def slot_of(key):
    m = KEY.fullmatch(key)
    try:
        return m and datetime.strptime(" ".join(m.groups()), "%Y-%m-%d %H %M")
    except ValueError:
        return None


def current(rows):
    """The newest version of every raw object among ``rows``, by slot."""
    newest = {}
    for r in rows:
        if slot_of(r.object_key):
            newest[r.object_key] = max(newest.get(r.object_key, (r.landed_at, -1, "")), (r.landed_at, r.version_id, r.body))
    slots = defaultdict(dict)
    for key, version in newest.items():
        slots[slot_of(key)][key] = version
    return slots


def flat(body):
    """(city, day, lowest, highest, speed) of a document, Nones if it is none."""
    try:
        doc = json.loads(body)
    except ValueError:
        doc = {}
    first = (doc.get("list") or [{}])[0]
    day = datetime.fromtimestamp(first["dt"], timezone.utc).strftime("%Y-%m-%d") if "dt" in first else None
    main = first.get("main") or {}
    return doc.get("city"), day, main.get("temp_min"), main.get("temp_max"), (first.get("wind") or {}).get("speed")


def passes(objects, lo=1, hi=7000, n=None):
    return lo <= len(objects) <= hi and n in (None, len(objects)) and all(flat(o[2])[0] is not None for o in objects.values())


def plain_rollup(rows, **gate):
    groups = defaultdict(list)
    for objects in current(rows).values():
        for _, _, body in objects.values() if passes(objects, **gate) else ():
            city, day, *measures = flat(body)
            groups[day, city].append(measures)
    pick = lambda f, values: f((v for v in values if v is not None), default=None)
    return {
        key: (len(v), pick(min, (m[0] for m in v)), pick(max, (m[1] for m in v)), pick(max, (m[2] for m in v))) for key, v in groups.items()
    }


def kept(rows):
    out = {(r.date_partition, r.city): (r.observations, r.min_temp, r.max_temp, r.max_speed) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def log(spark, odd):
    return spark.read.parquet(f"{odd}/raw_objects.parquet").where("landed_at < '2024-01-06'").cache()


def test_rollup_from_a_stream_that_stops_and_goes_on(spark, log, tmp_path):
    root = str(tmp_path)
    start = lambda stream: rollup.rollup_stream(spark, stream, f"{root}/tables", f"{root}/checkpoint", lo=2)
    replay_and_run(spark, log, "landed_at", root, start, parts=4)
    assert kept(rollup.read_rollup(spark, f"{root}/tables").collect()) == plain_rollup(log.collect(), lo=2)


def test_rollup_in_any_order_and_with_repeated_batches(spark, log, tmp_path):
    # Batches cut across slots, so that slots reach and leave the exact size that publishes them.
    batches = [log.where(F.pmod(F.xxhash64("version_id"), F.lit(3)) == k) for k in range(3)]
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1])):
        root, seen = str(tmp_path / name), None
        for batch_id, k in enumerate(order):
            seen = batches[k] if seen is None else seen.unionByName(batches[k])
            rollup.update_rollup(spark, batches[k], batch_id, root, n=2)
            assert kept(rollup.read_rollup(spark, root).collect()) == plain_rollup(seen.collect(), n=2)
        rollup.update_rollup(spark, batches[order[-1]], 2, root, n=2)
        assert kept(rollup.read_rollup(spark, root).collect()) == plain_rollup(log.collect(), n=2)


def test_only_touched_dates_are_rewritten(spark, log, tmp_path):
    root = str(tmp_path)
    rollup.update_rollup(spark, log, 0, root)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "rollup").rglob("*.parquet")}
    before = files()
    one = log.where(F.col("object_key").startswith("raw/2024-01-03/")).limit(1)
    assert one.count() == 1
    rollup.update_rollup(spark, one, 1, root)
    changed = {p.parent.name for p in before.keys() ^ files().keys()}
    assert changed <= {"day=2024-01-03", "day=2024-01-04", "day=none"} and changed


def test_archive_in_one_run_or_many(spark, log, tmp_path):
    expected = {
        (f"{slot:%Y-%m-%d}", key, version, landed, body)
        for slot, objects in current(log.collect()).items() for key, (landed, version, body) in objects.items()
    }
    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    assert archive.read_archive(spark, once).count() == 0
    archive.archive_objects(spark, log, once)
    for k in (2, 0, 1):
        archive.archive_objects(spark, log.where(F.pmod(F.xxhash64("version_id"), F.lit(3)) == k), often)
    for path in (once, often):
        rows = archive.read_archive(spark, path).collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
        assert archive.archive_objects(spark, log, path) == []


@pytest.mark.parametrize("hi", [7000, 2])
def test_publication_replay(spark, odd, hi):
    writes = sorted(
        (r.landed_at, r.version_id, r.object_key, r.body) for r in spark.read.parquet(f"{odd}/raw_objects.parquet").collect() if slot_of(r.object_key)
    )
    runs = sorted((r.triggered_at, r.run_id) for r in spark.read.parquet(f"{odd}/run_events.parquet").collect())
    slots, published, at, expected = defaultdict(dict), None, 0, {}
    for triggered, run_id in runs:
        while at < len(writes) and writes[at][0] <= triggered + timedelta(seconds=600):
            landed, version, key, body = writes[at]
            slots[slot_of(key)][key] = landed, version, body
            at += 1
        newest = max(slots, default=None)
        passed = newest is not None and passes(slots[newest], hi=hi)
        published = newest if passed else published
        expected[run_id] = newest, len(slots[newest]) if slots else 0, passed, published
    result = publication_replay(spark, odd, hi=hi).collect()
    naive = lambda t: t and t.replace(tzinfo=None)
    assert {r.run_id: (naive(r.slot_ts), r.objects, r.passed, naive(r.published_slot_ts)) for r in result} == expected
    assert len(result) == len(runs)
