"""Vectorized hashing of UTF-8 text inside Arrow tasks: words, byte windows, shingles.

All functions work on one flat byte array with document offsets, so a task spends its time
in numpy rather than in a loop over documents.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000  # the arrays for a slice take many times as much
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@lru_cache(1)
def return_freed_memory() -> None:
    """Make this process give large blocks back to the system once they are freed.

    Spark keeps Python workers for later tasks, and several wait while others work; without this
    each would hold on to the most it ever used."""
    pa.set_memory_pool(pa.system_memory_pool())
    libc = ctypes.CDLL(None)
    if hasattr(libc, "mallopt"):
        libc.mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows (nulls count as empty)."""
    return_freed_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES):
    """Ranges of whole documents of about ``size`` bytes, to bound the working memory."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span`` turns two of them into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``: equal bytes give equal values."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of bytes, within one document, that ``between`` doesn't mark."""
    inside = ~between[data]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and for each document the index of its first word.

    Space, tab and line or page breaks lie between words; A-Z count as a-z."""
    begins, ends = word_bounds(data, offsets, SPACES)
    return span(prefix_sums(LOWER[data]), begins, ends), np.searchsorted(begins, offsets)


def shingle_sets(column, width: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles.

    Fewer words than ``width`` make one shingle of them all; no words, an empty set.
    """
    data, offsets = utf8(column)
    found: list[np.ndarray] = []
    for first, last in slices(offsets):
        hashes, starts = words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        n = np.diff(starts)
        left = np.repeat(starts[1:], n) - np.arange(len(hashes))  # words from here to the document's end
        total = np.zeros(len(hashes), np.uint64)
        for k in range(min(width, len(hashes))):
            factor = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
            total[:len(hashes) - k] += np.where(left[:len(hashes) - k] > k, hashes[k:] * factor, np.uint64(0))
        total = mix(total)
        for a, m in zip(starts[:-1], n):
            found.append(np.unique(total[a:a + max(1, m - width + 1)]) if m else total[:0])
    return found
