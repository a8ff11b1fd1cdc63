"""Encoding equals the tokenizer run on each whole text, and decoding returns the text."""

from __future__ import annotations

import hashlib

from tokenizers import Tokenizer

from zonecast.llm import bpe

# Made up for the test: odd spacing, other scripts, added tokens, control characters.
TEXTS = [
    "Hello world, it's fine.", "", None, " ", "  two  blanks   three ", "tab\t x\n y\n\n  z", "a   b 　 c",
    "end<|endoftext|> of <|endoftext|>", "naïve café 北京 😀 x", "'s 'll don't 12 345 !!! ?x", "x\x1c y\x0b z\x85 q", "a a a a " * 500,
    "\n", " lead", "trail ", "a \n b", "Hello world, it's fine.",
]


def test_ids_and_texts_match_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    path = bpe.default_tokenizer()
    plain = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    digests = {r.doc_id: r for r in bpe.token_digests(docs, path).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].text == plain.decode(ids, skip_special_tokens=False) == (text or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_bytes_that_are_no_text(spark):
    path = bpe.default_tokenizer()
    plain = Tokenizer.from_file(path)
    ids = plain.encode("😀", add_special_tokens=False).ids[:1]
    got = bpe.decode(spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>"), path).collect()
    assert [r.text for r in sorted(got)] == [plain.decode(ids), ""]


def test_no_documents(spark):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), bpe.default_tokenizer()).count() == 0
