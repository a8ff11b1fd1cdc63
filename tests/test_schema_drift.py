"""The schema drift report against a plain-Python count over the same objects."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd

from zonecast.plans import raw_zone

KEY = re.compile(r"^raw/([^/]*)/([^/]*)/([^/]*)/([^/]+)\.json$")


def _slot_day(key: str):
    m = KEY.match(key)
    if not m:
        return None
    d, h, mi = m.group(1), m.group(2), m.group(3)
    if not (re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", d) and re.fullmatch(r"\d{1,2}", h) and re.fullmatch(r"\d{1,2}", mi)):
        return None
    y, mo, da = (int(x) for x in d.split("-"))
    try:
        return dt.datetime(y, mo, da, int(h), int(mi)).date()
    except ValueError:
        return None


def _type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "decimal"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _paths(doc: dict) -> set[tuple[str, str]]:
    out = {(k, _type(v)) for k, v in doc.items()}
    first = doc.get("list")
    if isinstance(first, list) and first and isinstance(first[0], dict):
        for field, value in first[0].items():
            if field != "weather" and isinstance(value, dict):
                out |= {(f"list.{field}.{sub}", _type(v)) for sub, v in value.items()}
            else:
                out.add((f"list.{field}", _type(value)))
    return out


def _expected(folder: str) -> Counter:
    raw = pd.read_parquet(f"{folder}/raw_objects.parquet", columns=["object_key", "version_id", "landed_at", "body"])
    raw["day"] = raw["object_key"].map(_slot_day)
    raw = raw[raw["day"].notna()].sort_values(["landed_at", "version_id"])
    current = raw.groupby("object_key").tail(1)
    counts: Counter = Counter()
    for day, body in zip(current["day"], current["body"]):
        try:
            doc = json.loads(body, object_pairs_hook=_no_repeated_keys) if body is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict):
            for path, kind in _paths(doc):
                counts[(day, path, kind)] += 1
    return counts


def _no_repeated_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_schema_drift_report_counts_documents_per_path_and_type(spark, odd):
    got = Counter({(r.day, r.path, r.json_type): r.documents for r in raw_zone.schema_drift_report(spark, odd).collect()})
    assert got == _expected(odd)
