"""Run a table-driven automaton over many symbol sequences at once.

The sequences are cut into segments of bounded length and all segments take
their k-th step together, so the Python loop is as long as one segment and
every step is a few table look-ups over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SEGMENT = 256


def segments(offsets: np.ndarray, size: int = SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and sequence number of every segment, the longest segments first."""
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][owner] + nth * size
    sizes = np.minimum(size, offsets[1:][owner] - starts)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order], owner[order]


def steps(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every step the number of segments that still run, and their positions."""
    if not len(sizes):
        return
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    for k, n in enumerate(running):
        yield int(n), starts[:n] + k
