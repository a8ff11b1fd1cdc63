"""Unigram scores against a plain count; the tree's probabilities sum to one and fit held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from zonecast.llm import lm_scoring

TEXTS = ["The cat sat.", "the CAT  ran\n", None, "", " \t ", "ÉTÉ été Été", "new words here", "the\x1cthe the", "cat " * 3000]


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_unigram_scores_match_plain_counts(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id long, text string")
    training = docs.where("doc_id not in (6, 7)").dropDuplicates(["doc_id"])
    counts = Counter(t for i, text in enumerate(TEXTS) if i not in (6, 7) for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for common in (lm_scoring.COMMON_WORD, 0.01):  # with and without words that need the join
        monkeypatch.setattr(lm_scoring, "COMMON_WORD", common)
        got = lm_scoring.score_documents(docs, training).collect()
        assert len(got) == len(TEXTS) + 1
        for r in got:
            tokens = _tokens(TEXTS[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
            assert r.score < 0


def test_tree_is_a_distribution_and_learns(spark):
    # Made-up text whose next letter depends on the two letters before it.
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["abc", "acb", "cab"]) for _ in range(80)) for _ in range(60)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    tree = lm_scoring.suffix_tree(lm_scoring.corpus_counts(frame))
    shares = 10.0 ** tree.scores.astype(float)
    unseen = 256 - (tree.width - 1)
    assert np.allclose((shares[:, :-1].sum(axis=1) + unseen * shares[:, -1]), 1, atol=0.02)
    docs = spark.createDataFrame([(1, "abc cab acb abc"), (2, "bbb ccc aaa bca")], "doc_id long, text string")
    likely, odd = sorted(lm_scoring.score_documents(docs, frame).collect())
    assert likely.score > odd.score + 5
    assert likely.score > 15 * math.log10(1 / 3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = lm_scoring.score_documents(docs, docs.limit(0)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert lm_scoring.score_documents(docs.limit(0), docs).count() == 0
