"""Signatures estimate the weighted Jaccard similarity; classes match a brute-force comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from zonecast.llm import near_dedup


def _bag(text, size=5):
    words = (text or "").split()
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if len(words) >= size else Counter([tuple(words)] if words else [])


def _similarity(a, b):
    common = sum((a & b).values())
    return common / (sum((a | b).values()) or 1)


def test_signatures_are_unbiased():
    rng = random.Random(11)
    bags = [Counter({k: rng.randrange(1, 9) for k in rng.sample(range(60), 40)}) for _ in range(8)]
    owner = np.concatenate([[i] * len(b) for i, b in enumerate(bags)])
    keys = np.array([near_dedup.mix(np.array([k], np.uint64))[0] for b in bags for k in b], np.uint64)
    got = near_dedup.signatures(owner, keys, np.array([c for b in bags for c in b.values()]), len(bags), 4096)
    assert np.isfinite(got).all()
    for i in range(8):
        for j in range(i):
            assert (got[i] == got[j]).mean() == pytest.approx(_similarity(bags[i], bags[j]), abs=0.04)


def test_signatures_do_not_depend_on_other_texts():
    texts = ["one two", "a b c d e f a b c d e", *(" ".join(f"w{i * j}" for i in range(400)) for j in range(1, 40))]
    together = near_dedup.signatures(*near_dedup.shingles(pa.array(texts)), len(texts), 64)
    for i in (0, 1, 20):
        assert (near_dedup.signatures(*near_dedup.shingles(pa.array(texts[i : i + 1])), 1, 64)[0] == together[i]).all()


def test_shingles_are_counted():
    texts = ["a b c d e a b c d e a b c d e", "x y", "", None, "a b c d e"]
    owner, keys, counts = near_dedup.shingles(pa.array(texts))
    for i, t in enumerate(texts):
        assert sorted(counts[owner == i]) == sorted(_bag(t).values())


def test_parities_never_exceed_the_difference():
    rng = random.Random(13)
    texts = ["", None, "one", "again " * 500]
    for size in (8, 60, 400, 3000):
        base = [f"w{rng.randrange(size)}" for _ in range(size)]
        for changes in (0, 1, 5, size // 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
    bits = near_dedup.parities(*near_dedup.shingles(pa.array(texts)), len(texts)).view(np.uint64)
    bags = [_bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            difference = sum(((bags[i] - bags[j]) + (bags[j] - bags[i])).values())
            found = int(np.bitwise_count(bits[i] ^ bits[j]).sum())
            assert found <= difference
            assert found >= 0.8 * difference or difference > 200


def test_classes_match_brute_force(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(60, 150))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # Made-up odd texts: copies, blanks, short and long ones.
    texts += [None, None, "", " \n", "one two", "one two", "one  two\n", "one", texts[0], texts[0], "again " * 30_000, "again " * 29_000]
    bags = [_bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and label[i] != label[j] and _similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = [*((i, t, "clash") for i, t in enumerate(texts)), (3, texts[3], "clash"), (None, texts[3], "clash")]
    got = near_dedup.near_classes(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert len(got) == len(texts)
    size = Counter(label)
    assert all(r.class_size == size[r.class_id] for r in got)


def test_no_documents(spark):
    assert near_dedup.near_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text, "x"), (3, text, "y"), (8, text + " more", "z"), (1, "other", None), (None, text, "n"), (2, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    got = near_dedup.one_per_class(docs)
    assert got.columns == docs.columns
    assert sorted(r.class_id or "-" for r in got.collect()) == ["-", "e", "n", "y"]
