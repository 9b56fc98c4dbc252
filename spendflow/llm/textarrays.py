"""Vectorised spans, hashes and shingles over the UTF-8 bytes of Arrow string columns.

Operators that look at every word of every text run these helpers inside
``mapInArrow``.  A batch is cut into chunks of whole texts of about a
quarter of a megabyte, so memory stays bounded by the longest single text.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_SHIFTS = (np.uint64(30), np.uint64(27), np.uint64(31))

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Everything but ASCII letters, digits and the bytes of other scripts.
NOT_WORD = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << n.bit_length()
        table = np.empty((2, size), np.uint64)
        table[:, 0] = 1
        table[0, 1:], table[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _SHIFTS[0])) * _MIX_A
    h = (h ^ (h >> _SHIFTS[1])) * _MIX_B
    return h ^ (h >> _SHIFTS[2])


def frees_memory(run: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Make a function for ``mapInArrow`` return what it freed to the system when its task ends.

    Spark keeps Python workers for later tasks, and the C library would keep
    the largest task's memory with them.
    """

    @functools.wraps(run)
    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return freeing


def in_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null row has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds.astype(np.int64)


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts fill about ``limit`` bytes; a longer text stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = last


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, offsets from 0) of each chunk of a string column."""
    data, bounds = utf8(column)
    for first, last in chunks(bounds):
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]


def spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """Starts, ends and per-text offsets of the runs of bytes between separators."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=solid[1:-1])
    inner = solid[1:-1]
    opens, closes = inner & ~solid[:-2], inner & ~solid[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[edges] = inner[edges]
    closes[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one pass of prefix sums."""
    power = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[0, : len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * power[1, starts])


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and per-text offsets into them."""
    starts, ends, offsets = spans(data, bounds, separators)
    return hash_spans(LOWER[data], starts, ends), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and per-text offsets into them.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    weights = powers(size + 1)[0]
    first = np.repeat(offsets[:-1] - out[:-1], made) + np.arange(out[-1])
    width = np.repeat(np.minimum(counts, size), made)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[first + k] * weights[k + 1]
        if k and len(width) and width.min() <= k:
            part[width <= k] = 0
        total += part
    return mix(total + width.astype(np.uint64)), out


def sorted_sets(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct values of each text, ascending."""
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        row = np.sort(values[a:b])
        yield row[np.concatenate([[True], row[1:] != row[:-1]])] if len(row) else row
