"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from itertools import combinations

from zonecast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, ratio=5):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out, key=lambda r: r[0])


def found(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted((tuple(r) for r in spelling.spelling_forms(table).collect()), key=lambda r: r[0])


def some_counts(seed, size=400):
    # Made-up words with few letters, so that many are near each other.
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.choice([5, 6, 6, 7, 8]))) for _ in range(size)}
    return {w: 5 ** rng.randrange(1, 7) + rng.randrange(3) for w in sorted(words)}


def test_matches_all_pairs(spark):
    counts = some_counts(3)
    assert found(spark, counts) == plain(counts)


def test_several_passes_find_the_same(spark, monkeypatch):
    counts = some_counts(4, 120)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 150)
    assert found(spark, counts) == plain(counts)


def test_words_without_neighbours_and_an_empty_table(spark):
    counts = {"lonely": 9, "x" * 3000: 7, "x" * 3001: 70, "漢字": 8, "漢": 50}
    assert found(spark, counts) == plain(counts)
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Straße-STRASSE straßE", "ÉCOLES écoles École's", "łabels labels Labels_labels 7labels", "aaaaaa " * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    # "École" is too short, and the letter before "abels" is beyond the letters that words may have.
    expected = {"straße": 2, "strasse": 1, "Écoles": 1, "écoles": 1, "labels": 4, "aaaaaa": 5000}
    assert dict(map(tuple, spelling.word_counts(docs, min_count=1).collect())) == expected
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"aaaaaa": 5000}
