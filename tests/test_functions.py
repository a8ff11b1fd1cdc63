"""Column functions: slugs, slot parts and keys, against plain Python."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from zonecast.functions import slots
from zonecast.functions.documents import is_json, is_json_object
from zonecast.functions.text import slug_stages, slugify


def test_slug_examples(spark):
    # Made-up place names covering folding, removal, whitespace and filtering.
    cases = {
        "São Paulo": "sao-paulo",
        "Straße": "strae",
        "Ærø": "r",
        "a_b": "ab",
        "  x": "--x",
        "tab\there": "tab-here",
        "nbsp here": "nbsphere",
        "Ñuñoa (RM)": "nunoa-rm",
        "ªº": "",
        "東京": "",
        "Ångström 2": "angstrom-2",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    got = {r.name: r.slug for r in df.select("name", slugify("name").alias("slug")).collect()}
    assert got == cases


def test_slug_laws_over_many_code_points(spark):
    text = "".join(chr(c) for c in range(0x09, 0x2FF)) + "ḀẠỹ Ａ"
    names = [text[i : i + 17] for i in range(0, len(text), 17)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select("name", *slug_stages("name")).collect()
    for row in got:
        assert row.folded.isascii() and len(row.hyphenated) == len(row.folded)
        assert not re.search(r"\s", row.hyphenated)
        assert re.fullmatch("[A-Za-z0-9-]*", row.kept) and row.slug == row.kept.lower()
        plain = "".join(c for c in row.name if c.isascii() and c.isalnum())
        assert set(plain.lower()) <= set(row.slug)


def test_slot_parts_keys_and_previous_hour(spark):
    epoch = int(dt.datetime(2024, 3, 5, 7, 0, tzinfo=dt.timezone.utc).timestamp())
    trig = dt.datetime(2024, 3, 5, 8, 42, 13)
    df = spark.createDataFrame([(epoch, trig, "lisboa")], "e bigint, t timestamp, city string")
    row = df.select(
        slots.object_key("e", "city").alias("key"),
        slots.slot_glob("e").alias("glob"),
        slots.previous_hour_epoch("t").alias("prev"),
        slots.raw_object_slot(F.lit("raw/2024-3-5/7/0/lisboa.json")).alias("slot"),
        slots.raw_object_slot(F.lit("raw/2024-02-30/07/00/x.json")).alias("bad_slot"),
        slots.raw_object_slot(F.lit("raw/2024-03-05/07/00/.json")).alias("no_name"),
    ).first()
    assert row.key == "raw/2024-03-05/07/00/lisboa.json"
    assert row.glob == "raw/2024-03-05/07/00/*.json"
    assert row.prev == epoch
    assert row.slot == dt.datetime(2024, 3, 5, 7, 0)
    assert row.bad_slot is None and row.no_name is None


def test_only_one_complete_json_object_counts(spark):
    # Made-up bodies, most of them broken on purpose.
    good = ['{"a":1}', '{}', ' {"a":[1,{"b":null}]}\n']
    bad = ["{'a':1}", '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1,"a":2}', '{"a":1},{"b":2}', '{"a":1},"y":{}', "[1]", '{"a":1', "", "null", None, '{"a":1}}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


def test_json_is_read_to_the_end_of_the_text(spark):
    objects = ['{"a":1}', ' {"a":[1,{"b":null}]} \n']
    others = ["[1]", "3", '"x"', "null"]
    broken = [
        '{"a":1}] junk', '{"a":1}} junk', '{"a":1} x', '{"d":1}{"b":2}', '{"a":1},[', '{"a":1}],[', '{"a":1},5]', "", " ", None,
        "{'a':1}", '{"a":', '{"e":1,"e":1}',
    ]
    rows = spark.createDataFrame([(t,) for t in objects + others + broken], "t string").select("t", is_json("t"), is_json_object("t")).collect()
    assert [r[0] for r in rows if r[1]] == objects + others
    assert [r[0] for r in rows if r[2]] == objects
