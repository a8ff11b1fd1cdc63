"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text byte by byte from contexts of variable length, up to
``DEPTH`` bytes.  A context is kept if it is frequent enough and if its
next-byte distribution diverges from that of its own suffix; distributions
are smoothed towards the suffix's.  A byte is scored in the state of the
longest kept context.  Texts are the words with A-Z in lower case, each
followed by a blank, then an end symbol, so bytes add up to tokens.  A token's
probability is smoothed with the unigram model, which remembers whole words.

All counts are taken over the whole training corpus: every task counts the
byte n-grams and words of its documents and Spark adds them up.  A kept
context makes up at least ``FREQUENT`` of the corpus, which bounds the tree
whatever the corpus size, so it can be broadcast.  The unigram score needs
every word's count: words above a share of the corpus (a bounded number) are
looked up in the task, all others in a shuffled join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.automata import segments, steps
from zonecast.llm.language import fold
from zonecast.llm.tables import saved
from zonecast.llm.text import code_words, slices, split_words
from zonecast.sources.tables import read_table

DEPTH = 5
#: Smallest share of all positions that a context stands for.
FREQUENT = 1e-5
#: Smallest gain of a context over its suffix, in nats over all its occurrences.
DIVERGENCE = 10.0
#: Weight of the suffix's distribution, in occurrences.
SMOOTHING = 4.0
#: Weight of the unigram model in a token's probability.
UNIGRAM = 0.5
#: Words of at least this share of all tokens are looked up without a shuffle.
COMMON_WORD = 2e-6
START, END = 0xFF, 0xFE


def _stream(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents' bytes, each with DEPTH start symbols before and one end symbol after.

    A blank ends every word.  Also returns the documents' offsets and where each token (word or end) starts.
    """
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), pa.scalar(" ", words.type))
    data = np.frombuffer((joined[0].as_py() + " ").encode() if len(words) else b"", np.uint8)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.cumsum(sizes) - sizes + owner * (DEPTH + 1) + DEPTH
    lengths = np.bincount(owner, sizes, len(offsets) - 1).astype(np.int64) + DEPTH + 1
    to = np.concatenate([[0], np.cumsum(lengths)])
    out = np.full(to[-1], START, np.uint8)
    out[np.arange(len(data)) + np.repeat(owner * (DEPTH + 1) + DEPTH, sizes)] = data
    out[to[1:] - 1] = END
    return out, to, np.insert(starts, offsets[1:], to[1:] - 1)


def _lowered(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    # Lower-case before any cast: the kernel misreads slices of large strings.
    return split_words(pc.ascii_lower(part.column("text")))


def _add(total: tuple[np.ndarray, np.ndarray], keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([total[0], keys]), np.concatenate([total[1], counts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(word, key, n): how often each word hash (word true) and byte n-gram (word false) occurs in ``texts`` (text).

    An n-gram's key holds the next byte in its lowest byte and the context's bytes, nearest first, above it.
    The end token of every text is the word with key 0.
    """

    def run(batches):
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        words_seen = grams_seen = empty
        for part in slices(batches):
            words, offsets = _lowered(part)
            codes, table = code_words(words)
            ends = np.array([part.num_rows], np.int64)
            words_seen = _add(words_seen, np.append(table, np.uint64(0)), np.append(np.bincount(codes, minlength=len(table)), ends))
            data, _, _ = _stream(words, offsets)
            wide = data.astype(np.uint64)
            grams = np.zeros(max(0, len(wide) - DEPTH), np.uint64)
            for k in range(DEPTH + 1):
                grams |= wide[DEPTH - k : len(wide) - k] << np.uint64(8 * k)
            keys, counts = np.unique(grams[data[DEPTH:] != START], return_counts=True)
            grams_seen = _add(grams_seen, keys, counts)
        for word, (keys, counts) in ((True, words_seen), (False, grams_seen)):
            for i in range(0, len(keys), 100_000):
                key, n = pa.array(keys[i : i + 100_000].view(np.int64)), pa.array(counts[i : i + 100_000])
                yield pa.RecordBatch.from_arrays([pa.array([word] * len(key)), key, n], ["word", "key", "n"])

    counted = texts.select("text").mapInArrow(run, "word boolean, key long, n long")
    return counted.groupBy("word", "key").agg(F.sum("n").alias("n"))


class SuffixTree:
    """The kept contexts as an automaton: next states and log10 probabilities by state and symbol."""

    def __init__(self, order: np.ndarray, context: np.ndarray, following: list[dict[int, int]]):
        seen = sorted({b for row in following for b in row} | {START, END})
        self.symbol = np.full(256, len(seen), np.uint8)
        self.symbol[seen] = np.arange(len(seen))
        self.width = len(seen) + 1
        spread = {(int(k), int(c)): row for k, c, row in zip(order, context, following)}
        shares: dict[tuple[int, int], np.ndarray] = {}
        kept = {(0, 0)}
        for k, c in sorted(spread) or [(0, 0)]:
            counts = np.zeros(self.width)
            row = spread.get((k, c), {})
            counts[self.symbol[list(row)]] = list(row.values())
            total = counts.sum()
            # The last symbol stands for each unseen byte; the start symbol never follows anything.
            below = shares[k - 1, c & ((1 << 8 * (k - 1)) - 1)] if k else np.full(self.width, 1 / 255)
            shares[k, c] = (counts + SMOOTHING * below) / (total + SMOOTHING)
            some = counts > 0
            if k and (counts[some] * np.log(counts[some] / total / below[some])).sum() >= DIVERGENCE:
                # Suffixes give the smoothing, prefixes let the automaton reach the context.
                kept |= {(i - j, (c >> 8 * j) & ((1 << 8 * (i - j)) - 1)) for i in range(k + 1) for j in range(i + 1)}
        states = sorted(kept)
        number = {s: i for i, s in enumerate(states)}
        column = {s: b for b, s in enumerate(seen)}
        self.scores = np.zeros((len(states), self.width), np.float32)
        self.moves = np.zeros((len(states), self.width), np.int32)
        longer: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k, c in states[1:]:
            longer.setdefault((k - 1, c >> 8), []).append((k, c))
        for i, (k, c) in enumerate(states):
            suffix = (k - 1, c & ((1 << 8 * (k - 1)) - 1)) if k else None
            if (k, c) in shares:
                self.scores[i] = np.log10(shares[k, c])
            else:
                self.scores[i] = self.scores[number[suffix]]
            # What a state can't extend, its suffix may.
            if k:
                self.moves[i] = self.moves[number[suffix]]
            for state in longer.get((k, c), ()):
                self.moves[i, column[state[1] & 255]] = number[state]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 probability of every byte of a byte stream; start symbols get 0."""
        symbols = self.symbol[data].astype(np.int64)
        moves, scores = self.moves.ravel(), self.scores.ravel()
        out = np.zeros(len(data))
        # Only bytes after the start symbols count; each segment first reads the DEPTH bytes before it.
        starts, sizes, owner = segments(offsets - np.arange(len(offsets)) * DEPTH)
        state = np.zeros(len(starts), np.int64)
        for k, (n, at) in enumerate(steps(starts + owner * DEPTH, sizes + DEPTH)):
            cell = state[:n] * self.width + symbols[at]
            if k >= DEPTH:
                out[at] = scores[cell]
            state[:n] = moves[cell]
        return out


def suffix_tree(counts: DataFrame) -> SuffixTree:
    """The tree of the n-gram counts; contexts of shorter orders are sums over longer ones."""
    grams = counts.where("NOT word").select("key", "n")
    positions = grams.agg(F.sum("n")).first()[0] or 0
    orders = F.array(*[
        F.struct(F.lit(k).alias("k"), F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context")) for k in range(DEPTH + 1)
    ])
    cells = grams.select(F.inline(orders), F.col("key").bitwiseAND(F.lit(255)).alias("next"), "n")
    rows = (
        cells.groupBy("k", "context", "next").agg(F.sum("n").alias("n"))
        .groupBy("k", "context").agg(F.sum("n").alias("total"), F.collect_list("next").alias("next"), F.collect_list("n").alias("n"))
        .where(F.col("total") >= FREQUENT * positions)
        .toArrow().to_pylist()
    )
    return SuffixTree(np.array([r["k"] for r in rows]), np.array([r["context"] for r in rows]), [dict(zip(r["next"], r["n"])) for r in rows])


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text), by a model of ``training`` (text).

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one smoothed unigram model) and score (suffix tree, its
    tokens smoothed with the unigram model), both log10 probabilities.  A null
    text counts as the empty text, which has only its end token.  Without
    training texts all bytes are equally likely.
    """
    counts = saved(corpus_counts(training), "lm-counts")
    words = counts.where("word").select("key", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where((F.col("n") >= COMMON_WORD * train_tokens) | (F.col("key") == 0)).toArrow()
    keys = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shipped = docs.sparkSession.sparkContext.broadcast((suffix_tree(counts), keys[order], common.column("n").to_numpy()[order]))
    every = train_tokens + distinct + 1

    def run(batches):
        tree, known, times = shipped.value
        known, times = np.append(known, np.uint64(2**64 - 1)), np.append(times, 0)
        for part in slices(batches):
            rows = part.num_rows
            found, offsets = _lowered(part)
            data, to, starts = _stream(found, offsets)
            spelled = np.add.reduceat(tree.score(data, to), starts)
            codes, table = code_words(found)
            hashes = np.insert(table[codes], offsets[1:], np.uint64(0))
            place = np.searchsorted(known, hashes)
            count = np.where(known[place] == hashes, times[place], 0)
            owner = np.repeat(np.arange(rows), np.diff(offsets) + 1)
            here = (count > 0) | (hashes == 0)
            base = np.log10((count[here] + 1) / every)
            score = np.log10((1 - UNIGRAM) * 10.0 ** spelled[here] + UNIGRAM * (count[here] + 1) / every)
            rare = pa.StructArray.from_arrays([pa.array(hashes[~here].view(np.int64)), pa.array(spelled[~here])], ["key", "spelled"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~here], minlength=rows))]).astype(np.int32)
            columns = {
                "doc_id": part.column("doc_id"),
                "n_tokens": pa.array(np.diff(offsets) + 1),
                "n_known": pa.array(np.bincount(owner, count > 0, rows).astype(np.int64)),
                "base_score": pa.array(np.bincount(owner[here], base, rows)),
                "score": pa.array(np.bincount(owner[here], score, rows)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), rare),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<struct<key: long, spelled: double>>",
    )
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    unigram = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(every))
    rare = (
        scored.select("row", F.inline("rare")).join(words, "key", "left")
        .groupBy("row").agg(
            F.count("n").alias("known"),
            F.sum(F.log10(unigram)).alias("base"),
            F.sum(F.log10((1 - UNIGRAM) * F.pow(F.lit(10.0), "spelled") + UNIGRAM * unigram)).alias("tree"),
        )
    )
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "tree"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of six of seven folds; fold 2 is held out."""
    docs = read_table(spark, folder, "documents")
    scores = score_documents(docs, docs.where(fold(7) != 2))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])
