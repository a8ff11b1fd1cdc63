"""The base rule against plain Python, and boilerplate lines on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from zonecast.llm import quality_rules


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(80)]
    texts += [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "x " * 30_000, "é😀 #*$ |<>&%\n\nb\nb\n b\x0bb\n", "same\nsame\nsame", "a b c d e f g h i j k"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, kept int")
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = _plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)
        assert r.kept != r.base_failed  # no line is common to many texts


def test_boilerplate_of_a_host(spark):
    rng = random.Random(9)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    banner = "Subscribe to our made up newsletter No. %d, and read more of it every day!"
    rows = [(i, f"{banner % i}\n{own(40)}", "a") for i in range(40)]
    rows += [(100 + i, f"{banner % i}\n{own(3)}", "a") for i in range(5)]
    rows += [(200, f"{banner % 1}\n{own(3)}", "b"), *[(300 + i, "one text that was copied many times over as a whole", "a") for i in range(50)]]
    got = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert sorted(i for i, kept in got.items() if not kept) == [100, 101, 102, 103, 104]


def test_no_documents(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
