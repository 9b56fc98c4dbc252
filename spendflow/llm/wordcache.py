"""Remembering a computed value for every distinct piece of text.

Texts repeat their words. A tokenizer then only has to work on each distinct
piece once; the rest are looked up by hash, a whole array at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from spendflow.llm.textarrays import hash_spans


class PieceCache:
    """Integer lists by piece of text, in flat arrays.

    ``compute`` turns a list of distinct pieces (bytes) into one list of
    integers each. At most ``limit`` pieces are kept; then the cache starts
    afresh, so its memory is bounded whatever the vocabulary.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[list[int]]], limit: int = 1 << 20):
        self.compute, self.limit = compute, limit
        self._mask = np.uint64(4 * limit - 1)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(4 * self.limit, np.uint64)
        self._entry = np.zeros(4 * self.limit, np.int32)
        self._first, self._length = np.zeros(self.limit, np.int64), np.zeros(self.limit, np.int32)
        self._values = np.zeros(self.limit, np.int32)
        self._entries = self._used = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        at, open_ = keys & self._mask, np.arange(len(keys))
        while len(open_):
            held = self._keys[at]
            same = held == keys[open_]
            out[open_[same]] = self._entry[at[same]]
            on = ~same & (held != 0)
            open_, at = open_[on], (at[on] + np.uint64(1)) & self._mask
        return out

    def _add(self, keys: np.ndarray, values: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, values), np.int32, len(values))
        flat = np.fromiter((x for v in values for x in v), np.int32, int(lengths.sum()))
        if self._used + len(flat) > len(self._values):
            grown = np.zeros(2 * (self._used + len(flat)), np.int32)
            grown[: self._used] = self._values[: self._used]
            self._values = grown
        self._values[self._used : self._used + len(flat)] = flat
        new = slice(self._entries, self._entries + len(keys))
        self._length[new], self._first[new] = lengths, self._used + np.cumsum(lengths) - lengths
        entry, at = np.arange(new.start, new.stop, dtype=np.int32), keys & self._mask
        while len(keys):
            free = self._keys[at] == 0
            self._keys[at[free]], self._entry[at[free]] = keys[free], entry[free]
            lost = self._keys[at] != keys
            keys, entry, at = keys[lost], entry[lost], (at[lost] + np.uint64(1)) & self._mask
        self._entries, self._used = new.stop, self._used + len(flat)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First value and number of values of each span; ``take`` reads them."""
        keys = hash_spans(data, starts, ends) | np.uint64(1)
        entry = self._find(keys)
        missing = np.flatnonzero(entry < 0)
        if len(missing):
            new, where = np.unique(keys[missing], return_index=True)
            if self._entries + len(new) > self.limit:
                self._clear()
                new, where = np.unique(keys, return_index=True)
                missing = np.arange(len(keys))
                if len(new) > self.limit:
                    self.limit *= 1 << (len(new) // self.limit).bit_length()
                    self._mask = np.uint64(4 * self.limit - 1)
                    self._clear()
            raw = data.tobytes()
            spans = zip(starts[missing[where]].tolist(), ends[missing[where]].tolist(), strict=True)
            self._add(new, self.compute([raw[a:b] for a, b in spans]))
            entry = self._find(keys)
        return self._first[entry], self._length[entry]

    def take(self, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """All values of the looked-up spans, one after the other."""
        ends = np.cumsum(length)
        return self._values[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
