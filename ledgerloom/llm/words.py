"""Word and shingle hashes of whole texts, computed on flat byte arrays.

A batch of texts is laid end to end in one byte array, and word boundaries and
64-bit word hashes come from a few numpy passes over it, so no Python code runs
per word.  ASCII letters are lower-cased; bytes above 127 count as letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _BLOCK + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_groups(texts: Sequence[bytes], limit: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_slices(batches: Iterable[pa.RecordBatch], column: int, limit: int = _BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of the texts in ``column``; a longer text stands alone.

    Spark counts rows, not bytes, when it fills a batch.  What a task makes of a slice is
    gone before the next one, so it doesn't hold a batch of long texts several times over.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = done = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]


def word_hashes(texts: Sequence[bytes], breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all ``texts``, and where each text's words begin (one more entry than texts)."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    is_break = np.ones(len(data) + 1, dtype=bool)
    is_break[1:] = breaks[data]
    edges = np.flatnonzero(is_break[1:] != is_break[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK)))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        first, last = starts[lo], ends[hi - 1]
        up, down = _power_tables(int(last - first) + 1)
        total = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * up[: last - first], out=total[1:])
        begin = starts[lo:hi] - first
        out[lo:hi] = (total[ends[lo:hi] - first] - total[begin]) * down[begin]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix(out), np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter, non-empty sequence gives one hash of the whole."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out
