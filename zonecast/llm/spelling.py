"""Spelling variants of frequent words, found by probing edits against Bloom filters.

Two words are near if one inserted, deleted or replaced letter separates them.
All edits of a word are far too many to join with the vocabulary, and nearly
none of them is a word.  So the vocabulary is first put into blocked Bloom
filters, one for each word length, which are broadcast: every task makes the
edits of its words as hashes only, and spells out the few that a filter lets
through.  These are shuffled to an exact join with the vocabulary, which
removes the false ones.

Each pair is tried once: a deletion from the longer word, a replacement by a
letter with a higher code.  The filters of a pass take up to FILTER_BYTES; a
larger vocabulary is searched in several passes, each with the words of one
part of the hash range.

A variant's form is its most frequent near word, if that is frequent enough;
following the forms to the last gives the root.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tables import saved
from zonecast.llm.text import mix, slices, text_of

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times more frequent than a variant its form must be.
RATIO = 5
#: Filter bits per word: about one edit in a thousand passes without being a word.
BITS = 32
FILTER_BYTES = 64 << 20
#: 64-bit blocks in a page, the unit in which tasks fill the filters.
PAGE = 4096
#: Hashes that a task makes at once.
PROBES = 2 << 20
#: A task hands on its word counts when it has met this many distinct words.
COUNTED = 500_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_ONE = np.uint64(1)


def letters_only() -> bytes:
    """Latin-1 characters: A to Z lower-cased, other letters (a to z, U+00C0 to U+00FF) kept, the rest blank."""
    kept = {*range(0x61, 0x7B), *range(0xC0, 0x100)}
    return bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in kept else 0x20 for c in range(256))


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in all texts of ``docs`` (text) with enough letters and occurrences.

    A word is a run of letters A to Z, a to z and U+00C0 to U+00FF, with only
    A to Z lower-cased.  Null and empty texts have none; other columns are
    ignored.
    """
    table = letters_only()

    def count(batches):
        counts: Counter = Counter()

        def told():
            words = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"]
            )

        for part in slices(batches):
            counts.update(" ".join(text_of(part.column("text"))).encode("latin-1", "replace").translate(table).split())
            if len(counts) > COUNTED:
                yield told()
                counts.clear()
        yield told()

    some = docs.select("text").mapInArrow(count, "word string, n long")
    return some.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Shards:
    """Blocked Bloom filters by word length: a word sets four bits of one 64-bit block."""

    def __init__(self, blocks: dict[int, int], part: int, parts: int):
        self.blocks, self.part, self.parts = blocks, part, parts
        self.pages: dict[int, np.ndarray] = {}

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of words of one length, given by their ``spelled`` hashes."""
        keys = mix(hashes)
        block = (keys >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32)
        bits = _ONE << (keys & np.uint64(63))
        for shift in (6, 12, 18):
            bits |= _ONE << (keys >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64), bits

    def mine(self, hashes: np.ndarray) -> np.ndarray | bool:
        return True if self.parts == 1 else mix(hashes ^ np.uint64(_STEP)) % np.uint64(self.parts) == self.part

    def contains(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """False for everything that is surely no word of this length and part."""
        if length not in self.pages:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(hashes, length)
        return (self.pages[length][block] & bits == bits) & self.mine(hashes)


def by_length(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The words in groups of one length: their positions and their code points, a row per word."""
    lengths = np.array([len(w) for w in words], np.int64)
    out = []
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32)
        out.append((at, codes.reshape(len(at), length)))
    return out


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[_ONE], np.full(length, _STEP, np.uint64)]), dtype=np.uint64)[:length]


def spelled(codes: np.ndarray) -> np.ndarray:
    """Each letter's share of its word's hash; the shares add up to the hash, so an edit changes few of them."""
    return mix(codes.astype(np.uint64) + _ONE) * powers(codes.shape[1])


def build_shards(words: DataFrame, lengths: dict[int, int], part: int, parts: int) -> Broadcast:
    """The broadcast filters of one part of the vocabulary ``words`` (word); ``lengths`` counts words by length."""
    shards = Shards({length: n * BITS // 64 // parts + 1 for length, n in lengths.items()}, part, parts)

    def deal(batches):
        for batch in batches:
            for at, codes in by_length(batch.column("word").to_pylist()):
                hashes = spelled(codes).sum(axis=1, dtype=np.uint64)
                hashes = hashes[np.broadcast_to(shards.mine(hashes), hashes.shape)]
                block, bits = shards.place(hashes, codes.shape[1])
                size = np.full(len(block), codes.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(block), pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    def fill(page):
        length, first = page.column("length")[0].as_py(), page.column("page")[0].as_py()
        bits = np.zeros(PAGE, np.uint64)
        np.bitwise_or.at(bits, page.column("block").to_numpy() - first * PAGE, page.column("bits").to_numpy().view(np.uint64))
        return pa.table({"length": pa.array([length], pa.int32()), "page": pa.array([first], pa.int64()), "bits": [bits.tobytes()]})

    dealt = words.select("word").mapInArrow(deal, "length int, block long, bits long")
    paged = dealt.withColumn("page", F.floor(F.col("block") / PAGE)).groupBy("length", "page")
    for row in paged.applyInArrow(fill, "length int, page long, bits binary").toLocalIterator():
        room = -(-shards.blocks[row["length"]] // PAGE) * PAGE
        pages = shards.pages.setdefault(row["length"], np.zeros(room, np.uint64))
        pages[row["page"] * PAGE : (row["page"] + 1) * PAGE] = np.frombuffer(row["bits"], np.uint64)
    return words.sparkSession.sparkContext.broadcast(shards)


def probe(words: DataFrame, filters: Broadcast, letters: np.ndarray) -> DataFrame:
    """(word, n, other): the edits of ``words`` (word, n) that the filters let through."""
    shares = mix(letters.astype(np.uint64) + _ONE)

    def deletions(codes, share, total, shards):
        before = np.cumsum(share, axis=1, dtype=np.uint64)
        left = before - share + (total[:, None] - before) * np.uint64(_BACK)
        # A letter that repeats is taken out once.
        last = np.concatenate([codes[:, 1:] != codes[:, :-1], np.ones((len(codes), 1), bool)], axis=1)
        for row, j in np.argwhere(shards.contains(left, codes.shape[1] - 1) & last):
            yield row, j, ""

    def replacements(codes, share, total, shards):
        length = codes.shape[1]
        changed = (total[:, None] - share)[:, :, None] + powers(length)[:, None] * shares
        there = shards.contains(changed, length) & (letters > codes[:, :, None])
        for row, j, k in np.argwhere(there):
            yield row, j, chr(letters[k])

    def run(batches):
        shards = filters.value
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            for at, codes in by_length(words):
                rows = max(1, PROBES // (codes.shape[1] * max(1, len(letters))))
                for begin in range(0, len(at), rows):
                    some = codes[begin : begin + rows]
                    share = spelled(some)
                    total = share.sum(axis=1, dtype=np.uint64)
                    found = []
                    for edits in (deletions, replacements):
                        for row, j, letter in edits(some, share, total, shards):
                            i = at[begin + row]
                            found.append((words[i], counts[i], words[i][:j] + letter + words[i][j + 1 :]))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))], ["word", "n", "other"]
                        )

    return words.mapInArrow(run, "word string, n long, other string")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): both directions of every near pair of ``words`` (word, n; words unique)."""
    lengths = {r[0]: r[1] for r in words.groupBy(F.char_length("word")).count().collect()}
    letters = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint32)
    parts = max(1, -(-sum(lengths.values()) * BITS // 8 // FILTER_BYTES))
    exact = words.toDF("other", "other_n")
    found = []
    for part in range(parts):
        filters = build_shards(words, lengths, part, parts)
        found.append(saved(probe(words, filters, letters).join(exact, "other").select("word", "n", "other", "other_n"), "near-words"))
        filters.unpersist()
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.unionByName(pairs.toDF("other", "other_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of ``forms`` (word, form).

    Every round doubles the steps taken.  Counts grow along a chain by a
    factor, so chains are short and never turn back.
    """
    known = saved(forms.toDF("word", "root"), "roots")
    while True:
        further = known.toDF("root", "further")
        step = known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step = saved(step, "roots")
        known = step.select("word", "root")
        if step.where("moved").isEmpty():
            return known


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``counts`` (word, n; words unique, no nulls).

    The form is the near word with the largest count (ties: the first in
    code-point order) if that is at least ``ratio`` times the word's own,
    else null.  A word without a form is its own root.
    """
    words = saved(counts.select("word", "n"), "words")
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    enough = F.col("best.other_n") >= ratio * F.col("n")
    near = saved(
        near.select("word", "n_near", F.when(enough, F.col("best.other")).alias("form"), F.when(enough, F.col("best.other_n")).alias("form_n")), "forms"
    )
    ends = roots(near.where("form IS NOT NULL").select("word", "form"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
