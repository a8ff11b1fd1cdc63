"""Words and their hashes over Arrow batches of documents.

A word is a run of characters other than the blank and the ASCII controls 9
to 13.  All helpers work on whole texts; ``slices`` only splits a batch
between documents, so that a task's working memory follows the size of its
longest document and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: A word separator, as a regular expression for Java and for Python.
SEPARATOR = r"[\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into pieces of about ``size`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        # Arrow keeps what is freed for later use, also in a worker that only waits for its next task.
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the offsets of each text's words (a null text has none)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), kept[offsets]


def code_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word's number in a table of the distinct words, and the table's 64-bit hashes."""
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    known = np.array(coded.dictionary.to_pylist(), dtype=object)
    table = pd.util.hash_array(known, categorize=False) if len(known) else np.zeros(0, np.uint64)
    return coded.indices.to_numpy(zero_copy_only=False), table


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    codes, table = code_words(words)
    return table[codes]


def join_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, by position of the first one."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    out = words[:count].copy()
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return mix(out)


def text_of(array: pa.Array) -> list[str]:
    """The texts as Python strings, null as the empty text."""
    return [t or "" for t in array.to_pylist()]
