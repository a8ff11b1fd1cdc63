"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import random
import re

from zonecast.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item_id, item in items:
            parts = words_of(item)
            for i in range(max(1, len(parts) - size + 1) if parts else 0):
                window = parts[i : i + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(words), len(hit), sorted(names)))
    return sorted(out)


def found(spark, docs, items):
    docs = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, words string")
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, start string")
    return sorted(tuple(r) for r in decontamination.contamination(docs, items).collect())


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["ab", "cd", "ef", "Élan", "élan", "x1", "gh", "the", "The", "zz"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 14, 30]))) for i in range(12)]
    docs = []
    for d in range(60):
        inside = " ".join(rng.choice(items)[1] for _ in range(rng.choice([0, 1, 2])))
        docs.append((d, f"{text(rng.randrange(12))} {inside.upper() if d % 3 else inside} {text(rng.randrange(12))}"))
    assert found(spark, docs, items) == plain(docs, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = [
        (1, None), (2, ""), (3, " .,- "), (4, passage), (5, f"...{passage.upper()}!"), (6, passage[4:]),
        (7, "one two three four five six seven eight nine"), (8, f"{passage} {passage}"), (9, "solo " * 3000),
    ]
    items = [(10, passage), (10, passage), (2, passage), (3, None), (4, ""), (5, "!?"), (6, "solo"), (None, "eleven twelve")]
    assert found(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c")]) == []
    assert found(spark, [(1, "a b c")], []) == [(1, 3, 0, [])]


def test_many_blocks_find_the_same(spark, monkeypatch):
    docs = [(d, " ".join(f"w{(d + k) % 40}" for k in range(30))) for d in range(20)]
    items = [(i, " ".join(f"w{(i * 3 + k) % 40}" for k in range(14))) for i in range(10)]
    monkeypatch.setattr(decontamination, "BLOCK", 7)
    assert found(spark, docs, items) == plain(docs, items)
