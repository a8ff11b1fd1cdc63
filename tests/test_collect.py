"""Live collection against a made-up endpoint: retries, tagging and landing."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from zonecast.plans.collect import collect_slot, live_collect
from zonecast.plans.fetch_log import retry_after_check
from zonecast.sources.http import fetch_together, fetch_with_retry

SLOT = 1_700_000_000 - 1_700_000_000 % 3600


def _write_locations(folder) -> str:
    # Made-up place list: a repeated slug, an accented name, a name with no slug characters.
    path = os.path.join(folder, "places.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,latitude,longitude\n")
        f.write("São Paulo,-23.55,-46.63\n")
        f.write('"Rio, de Janeiro",-22.90,-43.17\n')
        f.write("Sao Paulo,-23.56,-46.64\n")
        f.write("???,1.0,2.0\n")
        f.write("Flaky Town,10.0,20.0\n")
    return path


def _made_up_transport():
    """Answers like a weather history endpoint; the Flaky Town place fails once, then answers."""
    calls: dict[str, int] = {}

    def send(url: str, timeout: float):
        calls[url] = calls.get(url, 0) + 1
        if "lat=10.0" in url and calls[url] == 1:
            return 503, "unavailable"
        doc = {"city": "provider name", "message": "kept", "list": [{"dt": 1_700_000_000, "main": {"temp": 280.0}}]}
        return 200, json.dumps(doc)

    return send


def test_fetch_with_retry_outcomes():
    seq = iter([(500, "x"), (200, "not json"), (200, '{"a": 1}')])
    assert fetch_with_retry("u", lambda u, t: next(seq), sleep=lambda s: None) == (200, '{"a": 1}', 3, None)

    def broken(u, t):
        raise TimeoutError("slow")

    status, body, used, error = fetch_with_retry("u", broken, sleep=lambda s: None)
    assert (status, body, used) == (None, None, 3)
    assert error.startswith("TimeoutError")
    waits = []
    fetch_with_retry("u", lambda u, t: (404, "{}"), sleep=waits.append)
    assert waits == [1.0, 2.0]


def test_collect_slot_lands_tagged_objects(spark, tmp_path):
    places = _write_locations(tmp_path)
    root = str(tmp_path / "zone")
    written = collect_slot(spark, places, SLOT, root, _made_up_transport()).collect()
    keys = sorted(r.object_key for r in written)
    assert keys == [
        "raw/2023-11-14/22/00/flaky-town.json",
        "raw/2023-11-14/22/00/rio-de-janeiro.json",
        "raw/2023-11-14/22/00/sao-paulo.json",
    ]
    with open(os.path.join(root, "raw/2023-11-14/22/00/sao-paulo.json"), encoding="utf-8") as f:
        doc = json.loads(f.read())
    # The later of the two lines sharing the slug wins; other fields are kept.
    assert doc["city"] == "sao-paulo"
    assert (doc["latitude"], doc["longitude"]) == ("-23.56", "-46.64")
    assert doc["message"] == "kept" and doc["list"][0]["dt"] == 1_700_000_000


def test_collect_slot_fails_when_a_request_exhausts_its_attempts(spark, tmp_path):
    places = _write_locations(tmp_path)

    def always_down(url, timeout):
        return 502, "bad gateway"

    with pytest.raises(Exception, match="request failed after 3 attempts"):
        collect_slot(spark, places, SLOT, str(tmp_path / "zone"), always_down).collect()


def test_only_a_json_object_ends_a_request():
    replies = iter([(200, "[1]"), (200, '{"a": NaN}'), (200, '{"a": null}')])
    assert fetch_with_retry("u", lambda u, t: next(replies), sleep=lambda s: None) == (200, '{"a": null}', 3, None)


def test_requests_share_their_waits_and_null_urls_are_not_sent():
    waits, sent = [], []

    def down(url, timeout):
        sent.append(url)
        return 500, ""

    outcomes = fetch_together([("a", down), (None, down), ("b", down)], sleep=waits.append)
    assert sent == ["a", "b"] * 3 and waits == [1.0, 2.0]
    assert outcomes == [(500, None, 3, "http 500"), (None, None, 0, "no url"), (500, None, 3, "http 500")]


def slug(name):
    text = unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()
    return re.sub("[^A-Za-z0-9-]", "", re.sub(r"[\x09-\x0D\x1C-\x20]", "-", text)).lower()


def data_lines(lines):
    return [line for line in lines if line.line_no > 0]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_retry_after_matches_a_plain_walk(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    by_url = {}
    for r in sorted(spark.read.parquet(f"{folder}/endpoint_replies.parquet").collect(), key=lambda r: (r.started_at, r.reply_id)):
        by_url.setdefault(r.url, []).append(r)
    expected = set()
    for rows in by_url.values():
        for r, following in zip(rows, [*rows[1:], None]):
            values = [h.value for h in r.headers or [] if h.name.lower() == "retry-after"]
            if values and re.fullmatch("[0-9]{1,9}", (values[0] or "").strip(" \t")):
                asked = int(values[0])
                waited = following and (following.started_at - r.started_at) // timedelta(milliseconds=1) - r.elapsed_ms
                expected.add((r.reply_id, r.url, r.status, asked, waited, None if waited is None else waited >= 1000 * asked))
    result = retry_after_check(spark, folder).collect()
    assert len(result) == len(expected) > 0 and set(map(tuple, result)) == expected
