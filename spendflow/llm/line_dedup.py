"""Removing lines that recur across documents.

Lines found in many documents (menus, licence headers, boilerplate) are put
in a sharded minimal perfect hash: each shard maps its line hashes without
gaps onto one array of fingerprints and one of document counts. Documents
then look their lines up in those arrays, so lines never take part in a join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.durable import written
from spendflow.llm.textarrays import LOWER, SPACES, frees_memory, hash_spans, mix, text_chunks

SHARD_LINES = 200_000
_LEVEL = 0x9E3779B97F4A7C15


@dataclass
class LineIndex:
    """A minimal perfect hash over distinct line hashes, with what it indexes.

    Each level is a bit array in which a key that shares its slot with no
    other key sets its bit; the others move on to the next level. A key's
    place in the arrays is the number of set bits before its own.
    """

    levels: list[tuple[int, np.ndarray, np.ndarray]]
    fingerprints: np.ndarray
    documents: np.ndarray

    @classmethod
    def build(cls, lines: np.ndarray, documents: np.ndarray) -> LineIndex:
        levels, places, base = [], np.zeros(len(lines), np.int64), 0
        rest = np.arange(len(lines))
        while len(rest):
            slots = max(64, len(rest) * 3 // 2)
            slot = cls._slot(lines[rest], len(levels), slots)
            held = np.bincount(slot, minlength=-(-slots // 64) * 64) == 1
            bits = np.packbits(held, bitorder="little").view(np.uint64)
            ranks = base + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            alone = held[slot]
            places[rest[alone]] = base + np.cumsum(held)[slot[alone]] - 1
            levels.append((slots, bits, ranks[:-1]))
            rest, base = rest[~alone], int(ranks[-1])
        order = np.argsort(places)
        return cls(levels, lines[order], documents[order].astype(np.uint32))

    @staticmethod
    def _slot(lines: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(lines + np.uint64(_LEVEL * (level + 1) % (1 << 64))) % np.uint64(slots)).astype(np.int64)

    def count(self, lines: np.ndarray) -> np.ndarray:
        """In how many documents each line was found; 0 for lines not indexed."""
        out = np.zeros(len(lines), np.int64)
        open_ = np.arange(len(lines))
        for level, (slots, bits, ranks) in enumerate(self.levels):
            slot = self._slot(lines[open_], level, slots)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1)))
            place, found = ranks[slot[hit] >> 6] + below, open_[hit]
            same = self.fingerprints[place] == lines[found]
            out[found[same]] = self.documents[place[same]]
            open_ = open_[~hit]
        return out


def line_keys(data: np.ndarray, bounds: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of all lines, whether each key is long enough, and per-text offsets.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    """
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([bounds[1:], breaks]))
    offsets = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    solid = np.concatenate([np.flatnonzero(~SPACES[data]), [len(data)]])
    first = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    last = np.maximum(solid[np.searchsorted(solid, ends) - 1] + 1, first)
    last = np.where(first == ends, first, last)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return starts, ends, hash_spans(LOWER[data], first, last), chars[last] - chars[first] >= min_chars, offsets


def count_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """(line, documents): every distinct line hash and in how many rows of ``documents`` it occurs."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, bounds in text_chunks(batch.column("text")):
                _, _, lines, long_enough, offsets = line_keys(data, bounds, min_chars)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(offsets))[long_enough]
                lines = lines[long_enough]
                order = np.lexsort((lines, row))
                lines, row = lines[order], row[order]
                new = np.ones(len(lines), bool)
                new[1:] = (lines[1:] != lines[:-1]) | (row[1:] != row[:-1])
                found.append(lines[new])
            lines, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"line": pa.array(lines.view(np.int64)), "documents": pa.array(counts)})

    parts = documents.select("text").mapInArrow(run, "line long, documents long")
    return parts.groupBy("line").agg(F.sum("documents").alias("documents"))


def index_lines(counted: DataFrame) -> DataFrame:
    """(shard, bytes, index): the counted lines as one ``LineIndex`` for each range of hashes."""
    shards = max(1, -(-counted.count() // SHARD_LINES))

    def build(table: pa.Table) -> pa.Table:
        index = LineIndex.build(
            table["line"].to_numpy().view(np.uint64), table["documents"].to_numpy()
        )
        blob = pickle.dumps(index)
        return pa.table({"shard": table["shard"][:1], "bytes": pa.array([len(blob)]), "index": pa.array([blob], pa.binary())})

    return (
        counted.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(build, "shard long, bytes long, index binary")
    )


def drop_recurring_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, volume_bytes: int = 64 << 20
) -> DataFrame:
    """Remove from every text the lines whose key occurs in ``min_documents`` documents or more.

    Keys shorter than ``min_chars`` code points (1 or more) always stay, so
    empty lines do. The remaining lines are joined by a line feed; a text
    that loses all lines becomes empty. A null text counts as one empty line
    and comes back empty. Each row is one document, repeated rows included.
    ``n_lines`` (before removal) and ``n_dropped`` are added, replacing
    columns of those names; other columns pass unchanged.

    Tasks hold at most ``volume_bytes`` of the index at a time; a larger
    index is applied in several passes over the documents.
    """
    recurring = written(count_lines(documents, max(1, min_chars)).filter(F.col("documents") >= min_documents), "lines")
    index = written(index_lines(recurring), "line-index")
    volumes: list[list[int]] = [[]]
    filled = 0
    for shard, size in index.select("shard", "bytes").orderBy("shard").toLocalIterator():
        if volumes[-1] and filled + size > volume_bytes:
            volumes.append([])
            filled = 0
        volumes[-1].append(shard)
        filled += size
    out = documents.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    for k, shards in enumerate(volumes):
        blobs = [r[0] for r in index.filter(F.col("shard").isin(shards)).select("index").collect()] if shards else []
        out = _drop_lines(written(out, "lines-dropped") if k else out, blobs, min_chars)
    return out


def _drop_lines(documents: DataFrame, blobs: list[bytes], min_chars: int) -> DataFrame:
    names = documents.columns

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [pickle.loads(x) for x in blobs]
        for batch in batches:
            texts, lines, dropped = [], [], []
            for _, _, data, bounds in text_chunks(batch.column("text")):
                starts, ends, keys, long_enough, offsets = line_keys(data, bounds, min_chars)
                gone = np.zeros(len(keys), bool)
                for shard in shards:
                    gone |= shard.count(keys) > 0
                gone &= long_enough
                texts.append(_without(data, bounds, starts, ends, gone, offsets))
                lines.append(np.diff(offsets))
                dropped.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets]))
            columns = dict(zip(names, batch.columns, strict=True))
            if texts:
                before = columns["n_lines"].to_numpy()
                columns["text"] = pa.concat_arrays(texts)
                columns["n_lines"] = pa.array(np.where(before > 0, before, np.concatenate(lines)))
                columns["n_dropped"] = pa.array(columns["n_dropped"].to_numpy() + np.concatenate(dropped))
            yield pa.record_batch(columns)

    return documents.mapInArrow(run, documents.schema)


def _without(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """The texts without the lines marked in ``gone``, the others joined by a line feed."""
    last = np.zeros(len(gone), bool)
    last[offsets[1:] - 1] = True
    change = np.zeros(len(data) + 2, np.int32)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, (ends + ~last)[gone], -1)
    keep = np.cumsum(change[: len(data)]) == 0
    # A text whose last line goes also loses the line feed after its last kept line.
    kept = np.flatnonzero(~gone)
    cut = np.flatnonzero(gone[offsets[1:] - 1])
    before = np.searchsorted(kept, offsets[cut + 1]) - 1
    before = kept[before[(before >= 0) & (kept[before] >= offsets[cut])]] if len(kept) else kept
    keep[ends[before]] = False
    new = np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(new), pa.py_buffer(data[keep]))
