"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton holds all substrings of a bounded
sample of its labelled text.  A document is parsed greedily: each phrase is
the longest match that the automaton allows.  Text in the automaton's own
language has long matches and needs few phrases, so the language with the
fewest phrases per character wins.

The sample is the only bounded part (``chars`` characters a language); the
automata therefore have a fixed size and are broadcast.  Every document is
parsed as a whole, in the task that reads it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.automata import segments, steps
from zonecast.llm.text import slices, text_of
from zonecast.session import use_small_batches
from zonecast.sources.tables import read_table

UNKNOWN = "und"
#: Characters of labelled text a language's automaton is built from; one text gives a tenth at most.
SAMPLE_CHARS = 60_000
#: A phrase ends after so many symbols, so that a passage copied from the sample doesn't decide.
LONGEST_PHRASE = 16
_OTHER, _BLANK = 0, 1
#: Text parsed at once; a byte takes some 25 bytes of working memory.
PARSED_BYTES = 1 << 20


def sample_texts(labelled: DataFrame, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """A reproducible sample of ``labelled`` (doc_id, text, lang): up to ``chars`` characters per language."""
    each = max(1, chars // 10)
    known = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    # Texts average well over a hundredth of the budget; 400 of a language fill it.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 400 / n))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    rows = known.where(drawn < share[F.col("lang")]).select("lang", F.left("text", F.lit(each)).alias("text"), drawn.alias("u"))
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    left = dict.fromkeys(counts, chars)
    for r in sorted(rows.collect(), key=lambda r: (r.u, r.text)):
        if left[r.lang] > 0:
            texts[r.lang].append(r.text[: left[r.lang]])
            left[r.lang] -= len(r.text)
    return texts


class Languages:
    """Suffix automata of several languages.

    Most states have a single transition: ``symbol`` and ``next`` hold one for
    every state.  ``table`` has rows only for states with more, which begin at ``row``.
    """

    def __init__(self, texts: dict[str, list[str]]):
        self.names = sorted(texts)
        plain = {name: " ".join(texts[name]).lower() for name in self.names}
        letters = sorted({c for t in plain.values() for c in t if c.isalpha()})
        self.symbols = np.full(0x110000, _BLANK, np.uint8 if len(letters) < 250 else np.uint16)
        self.symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = _OTHER
        for i, c in enumerate(letters):
            self.symbols[ord(c)] = i + 2
        self.width = len(letters) + 2
        none = np.zeros(1, np.int32)
        tables, rows, symbols, nexts = [np.zeros((1, self.width), np.int32)], [none], [none.astype(self.symbols.dtype)], [none]
        self.roots, base, used = [], 1, 1
        for name in self.names:
            codes, _ = self.encode([plain[name]])
            table = _suffix_automaton(codes.tolist(), self.width)
            self.roots.append(base)
            table[table > 0] += base
            first = table.argmax(axis=1)
            symbols.append(first.astype(self.symbols.dtype))
            nexts.append(table[np.arange(len(table)), first])
            several = np.count_nonzero(table, axis=1) > 1
            tables.append(table[several])
            rows.append(np.where(several, np.cumsum(several) - 1 + used, 0).astype(np.int32))
            base, used = base + len(table), used + len(tables[-1])
        self.table, self.row = np.concatenate(tables).ravel(), np.concatenate(rows).astype(np.int64) * self.width
        self.symbol, self.next = np.concatenate(symbols), np.concatenate(nexts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the lower-cased texts, runs of non-letters as one blank, and the texts' offsets."""
        lowered = [t.lower() for t in texts]
        codes = self.symbols[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([0, *map(len, lowered)])
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
        before = np.concatenate([[0], np.cumsum(kept)])
        return codes[kept], before[ends]

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The state after a symbol; 0 where there is none."""
        other = self.table.take(self.row.take(state) + symbol)
        return np.where(self.symbol.take(state) == symbol, self.next.take(state), other)

    def phrases(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per symbol of every text (rows) for every language (columns)."""
        starts, sizes, owner = segments(offsets)
        roots = np.array(self.roots, np.int64)[:, None]
        state = np.repeat(roots, len(starts), axis=1)
        fresh = self.follow(roots, np.arange(self.width))
        fresh = np.where(fresh > 0, fresh, roots)
        cuts, length = np.zeros(state.shape, np.int32), np.zeros(state.shape, np.int8)
        for n, at in steps(starts, sizes):
            symbol = codes[at].astype(np.int64)
            to = self.follow(state[:, :n], symbol)
            ended = (to == 0) | (length[:, :n] == LONGEST_PHRASE)
            cuts[:, :n] += ended
            length[:, :n] = np.where(ended, 1, length[:, :n] + 1)
            state[:, :n] = np.where(ended, fresh.take(symbol, axis=1), to)
        total = np.stack([np.bincount(owner, c, len(offsets) - 1) for c in cuts], axis=1)
        return (total + 1) / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        codes, offsets = self.encode(texts)
        letters = np.concatenate([[0], np.cumsum(codes != _BLANK)])[offsets]
        known = np.diff(letters) > 0
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        needed = self.phrases(codes, offsets)
        best = needed.argmin(axis=1)
        ordered = np.sort(needed, axis=1)
        score = 1 - ordered[:, 0] / ordered[:, 1] if len(self.names) > 1 else np.ones(len(texts))
        names = [self.names[b] if ok else UNKNOWN for b, ok in zip(best, known)]
        return names, np.where(known, score, 0.0)


def _suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring; 0 means none, state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    table = np.zeros((len(moves), width), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row.keys())] = list(row.values())
    return table


def identify(docs: DataFrame, labelled: DataFrame, chars: int = SAMPLE_CHARS) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, lang) is what the languages are learned from.
    Null texts and texts without a letter get ``und`` and score 0, as does
    every text when nothing is labelled.  The score is the share of phrases
    saved against the second-best language; ties go to the first name.
    """
    model = docs.sparkSession.sparkContext.broadcast(Languages(sample_texts(labelled, chars)))

    def run(batches):
        for part in slices(batches, size=PARSED_BYTES):
            names, score = model.value.predict(text_of(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def with_language(docs: DataFrame, labelled: DataFrame, chars: int = SAMPLE_CHARS) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all columns; a null lang becomes the language found."""
    use_small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(Languages(sample_texts(labelled, chars)))

    def run(batches):
        for part in slices(batches, size=PARSED_BYTES):
            names = pa.array(model.value.predict(text_of(part.column("text")))[0], pa.string())
            place = part.schema.get_field_index("lang")
            filled = pc.coalesce(part.column("lang").cast(pa.string()), names)
            yield part.set_column(place, "lang", filled).filter(pc.not_equal(names, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)


def fold(modulus: int) -> Column:
    """A document's fold: the CRC-32 of its id's text, modulo ``modulus``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, docs.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
