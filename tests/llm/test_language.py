"""Language identification: phrase counts against a plain parse, held-out accuracy, odd rows."""

from __future__ import annotations

import pickle
import random

import numpy as np

from zonecast.llm import language

# Made-up vocabularies for the test.
WORDS = {"aa": ["lorem", "ipsum", "dolor", "sit", "amet"], "bb": ["xylo", "quark", "zephyr", "wyvern", "fjord"]}


def _text(name: str, rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS[name]) for _ in range(n))


def _parse(text: str, known: str) -> int:
    """Greedy phrases: end one where the text isn't found in ``known``, or where it is as long as allowed."""
    ended, phrase = 0, ""
    for c in text:
        if phrase + c in known and len(phrase) < language.LONGEST_PHRASE:
            phrase += c
        else:
            ended, phrase = ended + 1, c if c in known else ""
    return ended


def test_phrase_counts_match_a_plain_parse():
    rng = random.Random(1)
    known = {name: [_text(name, rng, 60)] for name in WORDS}
    model = language.Languages(known)
    texts = [_text("aa", rng, 20), _text("bb", rng, 20), "lorem quark x"]
    codes, offsets = model.encode(texts)
    got = model.phrases(codes, offsets) * np.diff(offsets)[:, None] - 1
    assert got.round().astype(int).tolist() == [[_parse(t, known[n][0]) for n in sorted(known)] for t in texts]


def test_workers_hold_few_bytes_per_letter_and_state():
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(200)]
    text = "".join(rng.choice(letters) for _ in range(5000))
    model = language.Languages({"aa": [text]})
    codes, offsets = model.encode([text[100:300]])
    assert model.phrases(codes, offsets)[0, 0] == (200 // language.LONGEST_PHRASE + 1) / 200
    assert len(pickle.dumps(model)) - model.symbols.nbytes < len(text) * len(letters)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, _text(name, rng, 40), name) for i, name in enumerate(["aa", "bb"] * 40)]
    labelled = spark.createDataFrame([*rows, (None, None, "aa"), (900, "x", None)], "doc_id long, text string, lang string")
    held = [(1000 + i, _text(name, rng, 30), name) for i, name in enumerate(["aa", "bb"] * 10)]
    odd = [(1, None, "aa"), (2, "", "aa"), (3, "12 !?", "bb"), (4, "北京", "bb"), (5, _text("bb", rng, 60_000), "bb"), (5, "fjord", "bb")]
    docs = spark.createDataFrame([*held, *odd], "doc_id long, text string, score string")
    got = language.identify(docs, labelled).collect()
    assert len(got) == len(held) + len(odd)
    found = {r.doc_id: r for r in got}
    assert all(found[i].lang_pred == name and found[i].score > 0 for i, _, name in held)
    assert [found[i].lang_pred for i in (1, 2, 3, 5)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.identify(docs, labelled).collect()] == [(1, "und", 0.0)]
    assert language.identify(docs.limit(0), labelled).count() == 0


def test_rejected_documents_go(spark):
    rng = random.Random(3)
    rows = [(i, _text(name, rng, 40), name if i else None, i) for i, name in enumerate(["aa", "bb"] * 20)] + [(90, None, "aa", 1), (91, "12 34", "bb", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language.with_language(docs, docs)
    assert got.schema == docs.schema
    assert {r.doc_id: r.lang for r in got.collect()} == {i: "ab"[i % 2] * 2 for i in range(40)}
