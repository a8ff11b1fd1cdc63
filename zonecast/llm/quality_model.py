"""Quality classifier: a generalised additive model with pairwise interactions.

Every text is reduced to a few measures of its form.  The model holds one
look-up table per measure and a few for pairs of measures, learned by cyclic
boosting: each step fits a very shallow tree to what the model still gets
wrong and adds it to the table of one measure.  A score is the sum of table
entries, so scoring is a handful of vectorised additions.

Measures are taken of all whole texts in one pass.  Only the labelled sample
that the model is fitted on is bounded (``SAMPLE_ROWS``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.language import fold
from zonecast.llm.tables import saved
from zonecast.llm.text import code_words, mix, slices, split_words
from zonecast.sources.tables import read_table

#: Labelled rows to learn from: all, or about so many drawn by a hash of their ids.
SAMPLE_ROWS = 20_000
GOOD = 0.7
MEASURES = [
    "words", "word_length", "distinct_words", "repeated_words", "upper", "digits", "punctuation", "symbols", "other_bytes", "lines", "longest_word",
]
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "punctuation": b".,;:!?'\"()-", "symbols": b"#*$%&|<>@_=+/\\^~[]{}",
    "other_bytes": bytes(range(128, 256)), "lines": b"\n",
}


def measure(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES for every text."""
    rows = len(texts)
    words, offsets = split_words(texts)
    codes, table = code_words(words)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    count = np.diff(offsets).astype(float)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(float)
    pairs = np.unique(mix(table[codes] ^ mix(owner.astype(np.uint64))), return_index=True)[1]
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    each = np.maximum(count, 1)
    longest = np.zeros(rows)
    np.maximum.at(longest, owner, lengths)
    out = {
        "words": np.log1p(count),
        "word_length": np.bincount(owner, lengths, rows) / each,
        "distinct_words": np.bincount(owner[pairs], minlength=rows) / np.sqrt(each),
        "repeated_words": np.bincount(owner, same, rows) / each,
        "longest_word": longest,
    }
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(filled.to_pylist()).encode(), np.uint8)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for name, members in _CLASSES.items():
        member = np.zeros(256, np.int32)
        member[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(member[data])])
        out[name] = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(sizes, 1)
    return np.stack([out[m] for m in MEASURES], axis=1)


class AdditiveModel:
    """Look-up tables over binned measures and pairs of measures, fitted by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 6, bins: int = 24, rate: float = 0.15):
        quantiles = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.tables: dict[tuple[int, ...], np.ndarray] = {(j,): np.zeros(len(e) + 1) for j, e in enumerate(self.edges)}
        if not len(x):
            return
        binned = self._bin(x)
        total = np.full(len(y), self.base)
        for _ in range(rounds):
            for key in list(self.tables):
                total += self._boost(key, binned, y, total, rate)
        wrong = y - 1 / (1 + np.exp(-total))
        tried = [(i, j) for i in range(x.shape[1]) for j in range(i)]
        gains = {key: self._best_tree(*self._sums(key, binned, wrong, np.full(len(y), 0.25)))[0] for key in tried}
        chosen = sorted(tried, key=lambda key: -gains[key])[:pairs]
        for key in chosen:
            self.tables[key] = np.zeros([len(self.edges[j]) + 1 for j in key])
        for _ in range(rounds // 3):
            for key in chosen:
                total += self._boost(key, binned, y, total, rate)

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)], axis=1)

    def _sums(self, key, binned, wrong, curve) -> tuple[np.ndarray, np.ndarray]:
        shape = [len(self.edges[j]) + 1 for j in key]
        cell = np.ravel_multi_index([binned[:, j] for j in key], shape)
        return tuple(np.bincount(cell, v, int(np.prod(shape))).reshape(shape) for v in (wrong, curve))

    @staticmethod
    def _best_tree(wrong: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
        """The gain and the leaf values of the best tree with one split along each axis."""
        g, h = wrong, curve
        for axis in range(wrong.ndim):
            g, h = np.cumsum(g, axis=axis), np.cumsum(h, axis=axis)
        best, split = -1.0, (0,) * wrong.ndim
        parts = lambda s: [(np.s_[: a + 1], np.s_[a + 1 :]) for a in s]
        if wrong.ndim == 1:
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
        else:
            right, low = g[-1:, :] - g, g[:, -1:] - g
            h_right, h_low = h[-1:, :] - h, h[:, -1:] - h
            last, h_last = g[-1, -1] - g - right - low, h[-1, -1] - h - h_right - h_low
            gain = g**2 / (h + 1) + right**2 / (h_right + 1) + low**2 / (h_low + 1) + last**2 / (h_last + 1)
        split = np.unravel_index(int(np.argmax(gain)), gain.shape)
        best = float(gain[split])
        leaves = np.zeros(wrong.shape)
        for corner in np.ndindex(*(2,) * wrong.ndim):
            part = tuple(parts(split)[axis][side] for axis, side in enumerate(corner))
            leaves[part] = wrong[part].sum() / (curve[part].sum() + 1)
        return best, leaves

    def _boost(self, key, binned, y, total, rate) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        step = rate * self._best_tree(*self._sums(key, binned, y - p, p * (1 - p)))[1]
        self.tables[key] = self.tables[key] + step
        return step[tuple(binned[:, j] for j in key)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        binned = self._bin(x)
        total = np.full(len(x), self.base)
        for key, table in self.tables.items():
            total += table[tuple(binned[:, j] for j in key)]
        return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) says which texts are good (1) or not (0); null
    labels are ignored.  Null and empty texts are scored by their measures,
    which are all 0.  Without labels every score is 0.5.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measured(batches):
        for part in slices(batches):
            values = measure(part.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(MEASURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "measures"])

    taken = saved(docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, measures array<double>"), "measures")
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))
    rows = taken.join(known.where(drawn), "doc_id").orderBy("doc_id", "quality").select("measures", "quality").toArrow()
    x = np.array(rows.column("measures").to_pylist(), float).reshape(-1, len(MEASURES))
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel(x, rows.column("quality").to_numpy().astype(float)))

    def scored(batches):
        for batch in batches:
            values = np.array(batch.column("measures").to_pylist(), float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(values))], ["doc_id", "score"])

    return taken.mapInArrow(scored, f"doc_id {kind}, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from three of four folds of the labels."""
    labels = read_table(spark, folder, "labels").where(fold(4) != 2)
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
