"""Token ids of a byte-level BPE vocabulary, many texts at a time.

The vocabulary splits texts into pieces (words with the space before them,
numbers, punctuation, white space) before it merges bytes, so each distinct
piece is tokenised once and remembered.
"""

from __future__ import annotations

import base64
import functools
import os
import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from spendflow.llm.textarrays import text_chunks
from spendflow.llm.wordcache import PieceCache

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

#: How the vocabulary splits a text; ``piece_starts`` finds the same places.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_END_OF_TEXT = b"<|endoftext|>"


@functools.cache
def _character_classes() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    first = np.array([unicodedata.category(chr(i))[0] for i in range(0x110000)])
    kinds[first == "L"], kinds[first == "N"] = _LETTER, _NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return kinds


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each UTF-8 byte belongs to."""
    table = _character_classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        b0, b1, b2, b3 = (padded[lead + k] for k in range(4))
        b1, b2, b3 = b1 & 63, b2 & 63, b3 & 63
        three, four = b0 >= 0xE0, b0 >= 0xF0
        points = np.where(four, (b0 & 7) << 18 | b1 << 12 | b2 << 6 | b3, np.where(three, (b0 & 15) << 12 | b1 << 6 | b2, (b0 & 31) << 6 | b1))
        kind = table[points]
        kinds[lead] = kinds[lead + 1] = kind
        kinds[lead[three] + 2] = kind[three]
        kinds[lead[four] + 3] = kind[four]
    return kinds


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts begin; ``PATTERN`` states the rule."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds, blank = byte_classes(data), data == 0x20
    text_start = np.zeros(n + 1, bool)
    text_start[bounds] = True
    space = kinds == _SPACE
    start = text_start[:n].copy()
    start[1:] |= (kinds[1:] != kinds[:-1]) & ~blank[:-1]
    start[1:] |= space[1:] & ~space[:-1]
    # The last white space before a word leaves the white space in front of it.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~text_start[1:n])
    inside = np.flatnonzero((data[last] & 0xC0) == 0x80)
    while len(inside):
        last[inside] -= 1
        inside = inside[(data[last[inside]] & 0xC0) == 0x80]
    start[last] = True
    # Endings such as 's after a word are pieces of their own.
    for mark in np.flatnonzero((data[:-1] == 0x27) & start[:-1] & (kinds[1:] == _LETTER) & ~text_start[1:n]):
        tail = bytes(data[mark + 1 : mark + 3])
        size = 1 if tail[:1] in (b"s", b"t", b"m", b"d") else 2 if tail in (b"re", b"ve", b"ll") else 0
        if size and not text_start[mark + 1 : mark + 1 + size].any():
            start[mark + 1] = False
            if mark + 1 + size < n:
                start[mark + 1 + size] = True
    return np.flatnonzero(start)


class ByteBpe:
    """Token ids as the vocabulary's own tokenizer gives them, without special tokens added."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        self._whole = os.path.join(folder, f"{name}.json")
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._cache = PieceCache(self._encode)

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        encode = self._encoding.encode_ordinary
        return [encode(p.decode("utf-8", "replace")) for p in pieces]

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._whole)

    def encode(self, column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Flat ids and per-text offsets of each chunk of a string column."""
        ids, cuts = [], []
        for _, _, data, bounds in text_chunks(column):
            starts = piece_starts(data, bounds)
            first, length = self._cache.lookup(data, starts, np.append(starts[1:], len(data)))
            offsets = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(starts, bounds)]
            values = self._cache.take(first, length)
            if _END_OF_TEXT in (raw := data.tobytes()):
                texts = [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                parts = [
                    np.array(self._tokenizer.encode(t.decode(), add_special_tokens=False).ids, np.int32) if _END_OF_TEXT in t else values[a:b]
                    for t, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True)
                ]
                values, offsets = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            ids.append(values)
            cuts.append(offsets)
        return ids, cuts
