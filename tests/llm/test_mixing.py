"""Raking reaches the target shares; samples follow them; odd rows keep a defined place."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from zonecast.llm import mixing


def _docs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        source, lang = rng.choice(["a"] * 6 + ["b", "c"]), rng.choice(["en"] * 5 + ["fr", None])
        mark = rng.choice(["", "", " x@y", " a | b"])
        rows.append((i, "word " * rng.randrange(1, 30) + mark, lang, source, "clash"))
    rows += [(5000, None, None, None, ""), (5001, "", "en", "a", ""), (5001, "", "en", "a", ""), (None, "x", "en", "a", "")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight string")


def test_expected_shares_are_the_targets(spark):
    rows, docs = _docs(spark)
    cells = mixing.cell_probabilities(docs.where("doc_id < 3000"), 0.5).collect()
    for column in mixing.MARGINS:
        tokens, expected = defaultdict(float), defaultdict(float)
        for c in cells:
            tokens[c[column]] += c.tokens
            expected[c[column]] += c.tokens * c.probability
        raised = {k: v**0.5 for k, v in tokens.items()}
        for k in tokens:
            assert expected[k] / sum(expected.values()) == pytest.approx(raised[k] / sum(raised.values()), rel=0.01)
    assert max(c.probability for c in cells) == pytest.approx(1)


def expected_shares(cells, column):
    expected = defaultdict(float)
    for c in cells:
        expected[c[column]] += c.tokens * c.probability
    return {k: v / sum(expected.values()) for k, v in expected.items()}


def test_one_large_and_many_small_sources_meet_their_targets(spark):
    rng = random.Random(8)
    rows = [("large" if i % 5 else f"small-{i % 7500}", "word " * rng.randrange(20, 60) + rng.choice(["", "x@y"]), rng.choice(["en", "en", "fr"])) for i in range(30_000)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string, lang string")
    cells = mixing.cell_probabilities(docs, 0.5).collect()
    assert len({c.source for c in cells}) == 1501 and max(c.probability for c in cells) <= 1
    for column in mixing.MARGINS:
        tokens = defaultdict(float)
        for c in cells:
            tokens[c[column]] += c.tokens
        raised = {k: v**0.5 for k, v in tokens.items()}
        shares = expected_shares(cells, column)
        assert sum(abs(shares[k] - v / sum(raised.values())) for k, v in raised.items()) < 0.011
    assert expected_shares(cells, "source")["large"] < 0.05


def test_a_tiny_source_is_taken_whole_and_does_not_shrink_the_sample(spark):
    rows = [(i, "word " * 50, "en", "ab"[i % 2]) for i in range(2000)] + [(9000, "word", "en", "tiny")]
    cells = mixing.cell_probabilities(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 0.5).collect()
    assert {c.source: c.probability for c in cells} == {"a": pytest.approx(1, abs=0.2), "b": pytest.approx(1, abs=0.2), "tiny": 1}


def test_given_targets(spark):
    _, docs = _docs(spark)
    wanted = {"en": 0.5, "fr": 0.5, "": 0.0}
    targets = {"lang": spark.createDataFrame(list(wanted.items()), "lang string, target double")}
    cells = mixing.cell_probabilities(docs.where("doc_id < 3000"), 1.0, targets).collect()
    assert expected_shares(cells, "lang") == pytest.approx(wanted, abs=0.005)


def test_sample_keeps_rows_whole(spark):
    rows, docs = _docs(spark)
    got = mixing.sample(docs, 0.5)
    assert got.columns == docs.columns
    weighed = mixing.weigh(docs, 0.5).collect()
    assert len(weighed) == len(rows)
    chosen = sorted((r.doc_id for r in weighed if r.sampled))
    assert sorted(r.doc_id for r in got.collect()) == chosen
    assert len(chosen) == pytest.approx(sum(r.probability for r in weighed), rel=0.15)
    assert mixing.sample(docs, 1.0).count() >= len(rows) - 1  # unchanged targets keep all that have an id


def test_no_documents(spark):
    assert mixing.weigh(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
