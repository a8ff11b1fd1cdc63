"""The additive model learns single and paired effects and scores every row."""

from __future__ import annotations

import random

import numpy as np

from zonecast.llm import quality_model


def test_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality_model.AdditiveModel(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.95


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: " ".join([word() + "$$#"] * 60)
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    rows += [(900, None, None), (901, "", None), (902, "x " * 40_000, None), (902, "again", None)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4 < 2], "doc_id long, quality int")
    got = quality_model.score_quality(docs, labels).collect()
    assert len(got) == len(rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in got if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_model.score_quality(docs, labels).collect()] == [0.5]
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0
