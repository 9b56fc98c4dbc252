"""Removing long passages that an earlier document already has, found by recompression.

Each text is compressed in rounds: pairs of symbols, and runs of one symbol,
become new symbols. A new symbol's name is a hash of what it stands for, so
all tasks name equal runs and pairs alike without sharing a dictionary, and
equal passages get equal symbols but for those that reach over their ends.

A window of words belongs to the largest symbol over its middle word that no
word outside of the window could change. All windows of a symbol share a core
of words. Spark matches the cores, of which there is one for every three words
or so; only windows whose core stands in another document are then compared
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.durable import written
from spendflow.llm.textarrays import hash_spans, mix, powers, spans, text_chunks

#: The rounds: p joins pairs, r joins runs. Later symbols would be too long for their windows.
ORDER = "pppppr"

#: Keys that one task sorts at a time before it sends them off.
BLOCK_KEYS = 4_000_000

#: What is known of a key before blocks meet: nothing; that its block matches it, and it stands for the block; the same, but another stands for it.
_OPEN, _FOUND, _DONE = 0, 1, 2

_FAR = 1 << 40


def stretch_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of words, given the words' hashes."""
    power = powers(len(words) + 1)
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[0, : len(words)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * power[1, starts] + (ends - starts).astype(np.uint64))


def _runs(name: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which symbols continue a run of the one before."""
    same = np.zeros(len(name), bool)
    same[1:] = (name[1:] == name[:-1]) & (text[1:] == text[:-1])
    return same


def window_symbols(words: np.ndarray, offsets: np.ndarray, window: int, order: str = ORDER) -> np.ndarray:
    """The first word of each symbol that windows belong to; the symbols cover all texts without gaps.

    With every symbol goes the stretch of words that decided on it. A symbol
    counts as long as that stretch lies in the part that all windows share
    whose middle word it covers; else the smaller ones below it do.
    """
    before, after = window // 2 + 1, window - window // 2
    start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
    low, high, name = start, end, words
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    opens = np.ones(len(words) + 1, bool)
    for step, kind in enumerate(order):
        apart = text[1:] != text[:-1]
        low_before = np.concatenate([[-_FAR], np.where(apart, -_FAR, low[:-1])])
        high_after = np.concatenate([np.where(apart, _FAR, high[1:]), [_FAR]])
        if kind == "r":
            joins = _runs(name, text)
            low, high = low_before, high_after
        else:
            # A hash splits all symbols into left and right ones. A left one takes a right
            # one that follows it, so no two pairs can claim the same symbol.
            right = (mix(name + np.uint64(step)) & np.uint64(1)).astype(bool)
            joins = np.zeros(len(name), bool)
            joins[1:] = right[1:] & ~right[:-1] & ~apart
            low, high = np.where(right, low_before, low), np.where(right, high, high_after)
        first = np.flatnonzero(~joins)
        size = np.diff(first, append=len(name))
        last = first + size - 1
        made = mix(name[first] * np.uint64(3) + mix(name[last] + size.astype(np.uint64)))
        name, text, start, end = np.where(size > 1, made, name[first]), text[first], start[first], end[last]
        low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
        counts = (size > 1) & (low >= end - before) & (high <= start + after)
        inner = np.zeros(len(words) + 1, np.int32)
        inner[start[counts] + 1] = 1
        inner[end[counts]] -= 1
        opens &= np.cumsum(inner) == 0
    return np.flatnonzero(opens[:-1])


def _block(keys: np.ndarray, ids: np.ndarray, earlier: bool) -> pa.RecordBatch:
    """The distinct (key, doc_id) of a block, with what the block itself can tell of them."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[new], ids[new]
    same = keys[1:] == keys[:-1]
    state = np.where(np.concatenate([[False], same]), _DONE, _OPEN)
    if not earlier:
        state[:-1][same & (state[:-1] == _OPEN)] = _FOUND
    return pa.record_batch({"key": pa.array(keys.view(np.int64)), "doc_id": pa.array(ids), "state": pa.array(state.astype(np.int8))})


def _keyed(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], earlier: bool) -> DataFrame:
    """(key, doc_id, state) of all texts; ``keys_of`` gives a record batch's keys and their row numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            for found, rows in keys_of(batch):
                keys.append(found)
                ids.append(names[rows])
                held += len(found)
                if held > BLOCK_KEYS:
                    yield _block(np.concatenate(keys), np.concatenate(ids), earlier)
                    keys, ids, held = [], [], 0
        if held:
            yield _block(np.concatenate(keys), np.concatenate(ids), earlier)

    return texts.mapInArrow(run, "key long, doc_id long, state byte")


def _matched(keyed: DataFrame, earlier: bool) -> DataFrame:
    """The (key, doc_id) whose key another document has too, or with ``earlier``, one with a smaller doc_id.

    Of each block only one row per key is dealt out by the key; the rows that
    the block has matched already are spread over all tasks. So a key that a
    third of all documents share is no more work for its task than one row for
    each block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, least, held = None, 0, None  # of the last key so far: its smallest doc_id, and a row not yet matched
        for batch in batches:
            key, doc, state = (batch.column(c).to_numpy() for c in ("key", "doc_id", "state"))
            out = [(key[state == _DONE], doc[state == _DONE])]
            key, doc, state = (x[state != _DONE] for x in (key, doc, state))
            if len(key):
                new = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
                if earlier:
                    at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
                    first = np.where(at < 0, least, doc[at])
                    out.append((key[doc > first], doc[doc > first]))
                    least = int(first[-1])
                else:
                    if held is not None and not new[0]:
                        out.append(held)
                    meets = ~new | np.concatenate([~new[1:], [False]]) | (state == _FOUND)
                    out.append((key[meets], doc[meets]))
                    held = None if meets[-1] else (key[-1:], doc[-1:])
                last_key = key[-1]
            keys, docs = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.record_batch({"key": pa.array(keys), "doc_id": pa.array(docs)})

    dealt = F.when(F.col("state") == _DONE, F.xxhash64("key", "doc_id")).otherwise(F.col("key"))
    return keyed.repartition(dealt).sortWithinPartitions("key", "doc_id").mapInArrow(run, "key long, doc_id long")


def _with_keys(documents: DataFrame, matched: DataFrame, how: str, column: str = "matched_keys") -> DataFrame:
    """``documents`` with the keys that were matched for each, listed in ``column``."""
    return documents.join(matched.groupBy("doc_id").agg(F.collect_list("key").alias(column)), "doc_id", how)


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """(first row, words' hashes, offsets of texts, bytes, spans of words) of each chunk of texts."""
    for first, _, data, bounds in text_chunks(column):
        starts, ends, offsets = spans(data, bounds)
        yield first, hash_spans(data, starts, ends), offsets, data, (starts, ends)


def _cores(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Hashes of the cores of all symbols that windows belong to, their texts, and each symbol's first and last such middle word."""
    half = window // 2
    starts = window_symbols(words, offsets, window)
    ends = np.append(starts[1:], len(words))
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.maximum(starts, offsets[text] + half)
    last = np.minimum(ends, offsets[text + 1] - (window - half - 1)) - 1
    some = first <= last
    starts, ends, text, first, last = (x[some] for x in (starts, ends, text, first, last))
    return stretch_hashes(words, ends - 1 - half, starts + window - half), text, first, last


def drop_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` without the words of windows that a document with a smaller doc_id has too.

    Words stand between white space. Every word goes that lies in a run of
    ``window`` words which also occurs in a document with a smaller doc_id;
    what goes is decided on the texts as given. Kept words are joined by one
    space. ``n_words`` and ``n_removed`` count the words before and those that
    went. A null text becomes an empty one. Rows without a doc_id, and repeats
    within one document, lose nothing; rows with the same doc_id are not
    earlier than one another. Two runs count as the same if their 64-bit hashes
    agree. Other columns pass unchanged.
    """

    def cores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, words, offsets, _, _ in _words(batch.column("text")):
            found, text, _, _ = _cores(words, offsets, window)
            yield found, text + row

    def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, words, offsets, _, _ in _words(batch.column("text")):
            found, text, first, last = _cores(words, offsets, window)
            listed = batch.column("matched_keys").slice(row, len(offsets) - 1)
            hit = np.isin(mix(found + text.astype(np.uint64)), mix(_flat(listed) + _rows_of(listed)))
            size = (last - first + 1)[hit]
            middle = np.repeat(first[hit] - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield stretch_hashes(words, middle - window // 2, middle - window // 2 + window), np.repeat(text[hit], size) + row

    named = documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = written(_matched(_keyed(named, cores, False), False), "shared-cores")
    again = written(_matched(_keyed(_with_keys(named, shared, "inner"), windows, True), True), "repeated-windows")
    free = "matched_keys" + "_" * max(map(len, documents.columns))
    return _without(_with_keys(documents, again, "left", free), free, window)


def _flat(listed: pa.Array) -> np.ndarray:
    return pc.list_flatten(listed).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _rows_of(listed: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(listed).to_numpy().astype(np.uint64)


def _without(marked: DataFrame, column: str, window: int) -> DataFrame:
    """The rows without the words in the windows whose keys ``column`` lists."""
    kept_columns = marked.drop(column, "n_words", "n_removed").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for row, words, offsets, data, (starts, ends) in _words(batch.column("text")):
                texts_here = len(offsets) - 1
                listed = batch.column(column).slice(row, texts_here)
                gone = np.zeros(len(words) + 1, np.int64)
                at = np.arange(max(0, len(words) - window + 1))
                text = np.searchsorted(offsets, at, "right") - 1
                touched = np.flatnonzero(np.diff(_offsets(listed)))
                at, text = (x[(at + window <= offsets[text + 1]) & np.isin(text, touched)] for x in (at, text))
                keys = stretch_hashes(words, at, at + window)
                at = at[np.isin(mix(keys + text.astype(np.uint64)), mix(_flat(listed) + _rows_of(listed)))]
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                kept = np.cumsum(gone)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])[offsets]
                n_words.append(np.diff(offsets))
                n_removed.append(np.diff(offsets) - np.diff(before))
                texts.append(_joined(data, starts[kept], ends[kept], before))
            out = {c: batch.column(c) for c in kept_columns.names}
            out["text"] = pa.concat_arrays(texts or [pa.array([], pa.string())])
            out["n_words"] = pa.array(np.concatenate(n_words or [np.zeros(0, np.int64)]))
            out["n_removed"] = pa.array(np.concatenate(n_removed or [np.zeros(0, np.int64)]))
            yield pa.record_batch(out)

    schema = T.StructType([*kept_columns.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return marked.mapInArrow(run, schema)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One string for each text, of its words between ``offsets`` with single spaces."""
    size = ends - starts + 1
    after = np.cumsum(size)
    out = np.append(data, np.uint8(32))[np.repeat(starts - after + size, size) + np.arange(after[-1] if len(after) else 0)]
    out[after - 1] = 32
    bounds = np.concatenate([[0], after])[offsets]
    some = bounds[1:] > bounds[:-1]
    out = np.delete(out, bounds[1:][some] - 1)
    bounds[1:] -= np.cumsum(some)
    return pa.StringArray.from_buffers(len(some), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))


def _offsets(listed: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(listed).fill_null(0).to_numpy())])
