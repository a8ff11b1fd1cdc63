"""Neighbours, edits and near fingerprints against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from zonecast.llm import fingerprints


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def test_edits_and_likeness(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randrange(30, 90))) for _ in range(60)]
    texts[3:9] = [None, "", "x", "é😀 b", " \n ", "long " * 20_000]
    texts[20] = texts[21] = texts[40]
    ids = rng.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, edited string")
    plain = fingerprints.with_next
    monkeypatch.setattr(fingerprints, "with_next", lambda d: plain(d, rows_per_range=7))
    got = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    rows = sorted(zip(ids, (t or "" for t in texts)))
    assert len(got) == len(rows)
    prints = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        r = got[i]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(_edited(text, following).encode()).hexdigest()
        same = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 128
        assert r.near_edited == same(r.fingerprint, r.edited_fingerprint)
        prints.setdefault(text, set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    likes = [got[i] for i, text in rows if len(text) > 100]
    assert sum(r.near_edited > r.near_next for r in likes) > 0.9 * len(likes)
    for i, text in rows:
        own = int(got[i].fingerprint, 16)
        near = sum((own ^ int(r.fingerprint, 16)).bit_count() <= fingerprints.RADIUS for r in got.values())
        assert got[i].n_near == (near if i % 20 == 0 else None)


def test_one_vote_per_term(spark):
    (row,) = fingerprints.vote(spark.createDataFrame([(1, "only")], "id long, t string"), ["id"], "t").collect()
    (high,) = spark.range(1).select(F.xxhash64(F.lit("only"), F.lit(None).cast("string"))).first()
    assert row.high == high


def test_near_search_finds_every_pair(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(20)]
    flipped = [b ^ sum(1 << k for k in rng.sample(range(128), rng.randrange(25))) for b in base for _ in range(8)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(b >> 64), signed(b & (2**64 - 1))) for b in base + flipped]
    frame = spark.createDataFrame(rows, "high long, low long")
    for radius in (0, 3, 4, 7, 14, 20):
        got = {(r.high, r.low): r.n_near for r in fingerprints.count_near(frame, frame, radius).collect()}
        for b, key in zip(base + flipped, rows):
            assert got[key] == sum((b ^ o).bit_count() <= radius for o in base + flipped)


def test_near_copies_are_found(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(20):
        words = [f"w{rng.randrange(4000)}" for _ in range(200)]
        copy = list(words)
        for at in (20, 90, 160):
            copy[at] = f"new{rng.randrange(4000)}"
        texts += [" ".join(words), " ".join(copy)]
    docs = spark.createDataFrame([(20 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_near for r in fingerprints.edit_fingerprints(docs).collect()] == [2] * len(texts)


def test_a_frequent_word_does_not_decide(spark):
    texts = [" | ".join(f"{name}{i}" for i in range(60)) + " |" * 20 for name in ("red", "blue")]
    docs = spark.createDataFrame([(20 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_near for r in fingerprints.edit_fingerprints(docs).collect()] == [1, 1]


def test_few_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.edit_fingerprints(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (7, "e f"), (7, "e f")], "doc_id long, text string")
    assert sorted(r.n_chars for r in fingerprints.edit_fingerprints(odd).collect()) == [3, 3, 7]
