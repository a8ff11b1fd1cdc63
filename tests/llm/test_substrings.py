"""Repeated windows against a brute-force search over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from zonecast.llm import substrings


def _expected(texts):
    """Kept words by id, and the number of words."""
    seen, out = set(), {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone.update(range(k, k + 20)) if window in seen else seen.add(window)
        out[i] = ([w for k, w in enumerate(words) if k not in gone], len(words))
    return out


def _texts():
    rng = random.Random(13)
    words = [f"w{i}" for i in range(500)]
    own = lambda n: rng.choices(words, k=n)
    passages = [own(n) for n in (19, 20, 21, 33, 60)]
    texts = []
    for _ in range(60):
        parts = [own(rng.randrange(40)) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages) + parts[2]))
    texts += [None, "", " \n", "x " * 200, "x " * 50, "a b " * 40, texts[5], texts[5], "short copy", "short copy", "long " * 40_000, "é\x1cb " * 30]
    ids = rng.sample(range(-1000, 1000), len(texts))
    return dict(zip(ids, texts))


def test_removed_words_match_brute_force(spark):
    texts = _texts()
    rows = [(i, t, "clash") for i, t in texts.items()]
    got = substrings.removal_digests(spark.createDataFrame(rows, "doc_id long, text string, content string")).collect()
    assert len(got) == len(texts)
    expected = _expected(texts)
    for r in got:
        kept, count = expected[r.doc_id]
        assert (r.n_words, r.n_removed) == (count, count - len(kept)), texts[r.doc_id]
        assert r.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_documents_without_repeats(spark):
    texts = _texts()
    repeated = [(i, t, 7, "x") for i, t in texts.items()] + [(None, "no id", 5, "x")]
    docs = spark.createDataFrame([*repeated, repeated[0]], "doc_id long, text string, n_chars long, e_text string")
    got = substrings.without_repeats(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert sum(r.doc_id is None for r in rows) == 1 and sum(r.doc_id == repeated[0][0] for r in rows) in (0, 2)
    found = {r.doc_id: r for r in rows}
    for i, (kept, count) in _expected(texts).items():
        if count > len(kept):
            assert (i in found) == bool(kept)
            assert not kept or (found[i].text.split() == " ".join(kept).split() and found[i].n_chars == len(found[i].text))
        else:
            assert found[i].text == texts[i]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.removal_digests(empty).count() == substrings.without_repeats(empty).count() == 0
