"""Groups of near-duplicate documents by the Jaccard similarity of their word n-grams.

The n-grams have one global order, rare ones first. Two similar sets must share
one of their first few n-grams, so only those are matched. The order is also
cut into fragments (vertical partitioning): for each candidate pair the overlap
is counted in every fragment by itself, and the sum over fragments decides.

Groups of copies are never expanded into all their pairs. Equal sets are one
node from the start. In each set of documents that share an n-gram, all are
first compared with the one that has the fewest rare n-grams; after that, only
pairs that are not yet connected are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.components import connected_components
from spendflow.llm.durable import written
from spendflow.llm.textarrays import frees_memory, in_parts, mix, shingles, sorted_sets, text_chunks, word_hashes

#: N-grams are counted in this many cells; the order only needs to tell frequent ones apart.
CELL_BITS = 20
_SLICES = 64

#: Bits of a set's parity sketch: each n-gram flips one, so two sets differ in at least as many n-grams as bits.
SKETCH_WORDS = 8

FRAGMENTS = 8

#: Sets compared with each other at a time, where more share one n-gram.
BLOCK_SETS = 4096

#: Sets cut into fragments, and pairs of sketches compared, at a time within a task.
BATCH_SETS, BATCH_PAIRS = 1000, 200_000

BROADCAST_ROWS = 500_000


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, bounds in text_chunks(column):
        yield from sorted_sets(*shingles(*word_hashes(data, bounds), size))


def _set_id(grams: np.ndarray) -> int:
    total = np.array([grams.sum() + np.uint64(len(grams))])
    return int((mix(total) ^ np.bitwise_xor.reduce(grams)).view(np.int64)[0])


def describe_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set and bits of every document, and besides these, the counts of all n-grams.

    ``set`` names the set of n-grams: equal sets have one name; it is null
    without words. Rows with a ``slice`` hold a part of one task's counts.
    """

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)

        def rows(ids: pa.Array, n: list, names: list, bits: np.ndarray, slices: list, counts: list) -> pa.RecordBatch:
            words = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * SKETCH_WORDS, pa.int32()), pa.array(bits.ravel().view(np.int64)))
            return pa.record_batch({
                "doc_id": ids, "n_shingles": pa.array(n, pa.int64()), "set": pa.array(names, pa.int64()), "bits": words,
                "slice": pa.array(slices, pa.int32()), "counts": pa.array(counts, pa.binary()),
            })

        for batch in batches:
            n, names, bits = [], [], np.zeros((batch.num_rows, SKETCH_WORDS), np.uint64)
            for k, grams in enumerate(_sets(batch.column("text"), size)):
                n.append(len(grams))
                names.append(_set_id(grams) if len(grams) else None)
                flips = np.bincount((grams & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                bits[k] = np.packbits(flips.astype(np.uint8)).view(np.uint64)
                np.add.at(cells, (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
            yield rows(batch.column("doc_id").cast(pa.int64()), n, names, bits, [None] * len(n), [None] * len(n))
        if cells.any():
            parts = [np.minimum(x, 65535).astype("<u2").tobytes() for x in np.split(cells, _SLICES)]
            none = [None] * _SLICES
            yield rows(pa.array(none, pa.int64()), none, none, np.zeros((_SLICES, SKETCH_WORDS), np.uint64), list(range(_SLICES)), parts)

    schema = "doc_id long, n_shingles long, set long, bits array<long>, slice int, counts binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def count_cells(described: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall in each cell; always the same few megabytes."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<u2").astype(np.int64) for x in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = described.filter(F.col("slice").isNotNull()).select("slice", "counts")
    found = parts.groupBy("slice").applyInArrow(add, "slice int, counts binary").orderBy("slice").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in found] or [np.zeros(1 << CELL_BITS, np.int64)])


def first_grams(documents: DataFrame, cells: np.ndarray, size: int, percent: int) -> DataFrame:
    """(gram, set, place): the n-grams of each set of which a similar set must share one.

    A similar set holds at least ``percent`` % of the n-grams, so it cannot
    miss all of the first ``n - needed + 1``. Sets that are only similar to
    equal ones are left out.
    """
    ranks = np.minimum(cells, (1 << 20) - 1).astype(np.uint64) << np.uint64(44)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams, names, kept = [np.zeros(0, np.uint64)], [], []
            for found in _sets(batch.column("text"), size):
                n = len(found)
                if not n or 100 * n < percent * (n + 1) or (name := _set_id(found)) in seen:
                    continue
                seen.add(name)
                keys = np.sort(ranks[(found >> np.uint64(64 - CELL_BITS)).astype(np.int64)] | found & np.uint64((1 << 44) - 1))
                grams.append(keys[: n + percent * -n // 100 + 1])
                names.append(name)
                kept.append(len(grams[-1]))
            ends = np.cumsum(kept, dtype=np.int64)
            place = np.arange(ends[-1] if kept else 0) - np.repeat(ends - kept, kept).astype(np.int64)
            yield pa.record_batch({
                "gram": pa.array(np.concatenate(grams).view(np.int64)),
                "set": pa.array(np.repeat(np.array(names, np.int64), kept)),
                "place": pa.array(place.astype(np.int32)),
            })

    return documents.select("text").mapInArrow(run, "gram long, set long, place int")


def shared_grams(grams: DataFrame) -> DataFrame:
    """The rows whose n-gram occurs in two different sets or more, each set once."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = None, False  # the last row so far, and whether its n-gram is known to be shared
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch])
            gram, name = rows["gram"].to_numpy(), rows["set"].to_numpy()
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])
            at = np.flatnonzero(new)
            same = gram[at[1:]] == gram[at[:-1]]
            keep = np.concatenate([[shared], same]) | np.concatenate([same, [False]])
            held, shared = rows.slice(int(at[-1]), 1).combine_chunks().to_batches()[0], bool(keep[-1])
            yield from rows.take(at[:-1][keep[:-1]]).to_batches()
        if shared:
            yield held

    return grams.repartition("gram").sortWithinPartitions("gram", "set").mapInArrow(run, grams.schema)


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` with a broadcast hint if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _most_apart(n: Column, m: Column, percent: int) -> Column:
    """In how many n-grams two similar sets of these sizes can differ."""
    return F.floor((100 - percent) * (n + m) / (100 + percent))


def similar_pairs(pairs: DataFrame, sets: DataFrame, judged: list[DataFrame], documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets with ``100 * overlap >= percent * union``, but for those in ``judged``, which grows by what is looked at.

    Sketches first rule out pairs that differ too much for certain. For the
    others the overlap is counted fragment by fragment and summed. The first
    fragment goes ahead, with two bytes for each n-gram: a pair that could not
    reach the limit even if all the rest agreed needs no exact counts.
    """
    about = sets.select("set", "n", "bits")
    a = about.toDF("a", "n_a", "bits_a")
    b = about.toDF("b", "n_b", "bits_b")
    apart = sum((F.bit_count(F.get("bits_a", F.lit(k)).bitwiseXOR(F.get("bits_b", F.lit(k)))) for k in range(SKETCH_WORDS)), F.lit(0))
    pairs = pairs.distinct()
    for earlier in judged:
        pairs = pairs.join(earlier.select("a", "b"), ["a", "b"], "left_anti")
    near = pairs.join(a, "a").join(b, "b").filter(apart <= _most_apart(F.col("n_a"), F.col("n_b"), percent))
    near = written(near.select("a", "b", "n_a", "n_b"), "pairs")
    judged.append(near)

    def enough(overlap: Column) -> Column:
        return 100 * overlap >= percent * (F.col("n_a") + F.col("n_b") - overlap)

    ahead = _overlaps(near, sets, documents, size, range(1), short=True)
    most = F.col("overlap") + F.least(F.col("n_a") - F.col("held_a"), F.col("n_b") - F.col("held_b"))
    open_ = written(ahead.filter(enough(most)).select("a", "b", "n_a", "n_b"), "pairs")
    return _overlaps(open_, sets, documents, size, range(FRAGMENTS)).filter(enough(F.col("overlap"))).select("a", "b")


def _overlaps(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, which: range, short: bool = False) -> DataFrame:
    """``pairs`` with how many n-grams of the given fragments both sets hold (overlap), and each (held_a, held_b).

    With ``short`` n-grams the overlap is the most that it can be.
    """
    needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    chosen = written(sets.join(needed, "set").select("set", "doc_id"), "compared")
    texts = documents.join(_small(chosen), "doc_id").select("set", "text")
    fragments = written(_fragments(texts, size, which, short), "fragments")
    common = pairs.select("a", "b").join(fragments.toDF("a", "fragment", "grams_a", "in_a"), "a")
    common = common.join(fragments.toDF("b", "fragment", "grams_b", "in_b"), ["b", "fragment"])
    # Short n-grams of one set can be equal; each such loss may hide a common one.
    lost = F.col("in_a") - F.size("grams_a")
    parts = common.select("a", "b", "fragment", (F.size(F.array_intersect("grams_a", "grams_b")) + lost).alias("part"), "in_a", "in_b")
    # A set whose document was given twice meets its partner twice.
    parts = parts.groupBy("a", "b", "fragment").agg(*[F.max(c).alias(c) for c in ("part", "in_a", "in_b")])
    total = parts.groupBy("a", "b").agg(F.sum("part").alias("overlap"), F.sum("in_a").alias("held_a"), F.sum("in_b").alias("held_b"))
    return pairs.join(total, ["a", "b"])


def _fragments(texts: DataFrame, size: int, which: range, short: bool) -> DataFrame:
    """(set, fragment, grams, held): the given fragments of each text's n-grams, cut at fixed places of one global order.

    ``short`` n-grams keep two bytes and may coincide; ``held`` is their number before that.
    """
    step = 1 << 64 - FRAGMENTS.bit_length() + 1
    edges = np.array([k * step for k in [*which, which.stop] if k < FRAGMENTS], np.uint64)
    kind = np.int16 if short else np.int64

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, BATCH_SETS):
            yield cut(batch)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts: list[np.ndarray] = []
        names, held = [], []
        for name, grams in zip(batch.column("set").to_pylist(), _sets(batch.column("text"), size), strict=True):
            if not len(grams) or _set_id(grams) != name:
                continue  # another text of the same doc_id
            names.append(name)
            found = np.split(grams, np.searchsorted(grams, edges))[1 : len(which) + 1]
            held += map(len, found)
            parts += [np.unique(x.astype(np.uint16)).view(np.int16) for x in found] if short else [x.view(np.int64) for x in found]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return pa.record_batch({
            "set": pa.array(np.repeat(np.array(names, np.int64), len(which))),
            "fragment": pa.array(np.tile(np.array(which, np.int32), len(names))),
            "grams": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *parts]))),
            "held": pa.array(held, pa.int32()),
        })

    return texts.mapInArrow(run, f"set long, fragment int, grams array<{'short' if short else 'long'}>, held int")


def unconnected_pairs(shared: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """(a, b): sets that share an n-gram, may be similar, and are in different groups.

    With ``nearest`` each set is only paired with the closest one by sketch.
    Where more than ``BLOCK_SETS`` sets share an n-gram, blocks of them meet
    pair by pair, so no task holds them all.
    """
    # Only rows whose n-gram is held by different groups get their sketch.
    named = shared.select("gram", "set").join(groups.toDF("set", "group"), "set", "left")
    named = named.select("gram", "set", F.coalesce("group", "set").alias("group"))
    open_ = named.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("held"))
    open_ = open_.filter("low <> high").select("gram", F.ceil(F.col("held") / BLOCK_SETS).cast("int").alias("blocks"))
    rows = named.join(open_, "gram").join(sets.select("set", "n", "bits"), "set").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("other", "blocks")
    rows = rows.repartition("gram", "one", "two").sortWithinPartitions("gram", "one", "two", "set")

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            keys = [table[c].to_numpy() for c in ("gram", "one", "two")]
            starts = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
            rest = table.slice(int(starts[-1]))
            if starts[-1]:
                yield compare(table.slice(0, int(starts[-1])), starts)
        if rest is not None:
            yield compare(rest, np.array([0, rest.num_rows]))

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        table = table.combine_chunks()
        name, n, group, block, one, two = (table[c].to_numpy() for c in ("set", "n", "group", "block", "one", "two"))
        bits = pa.compute.list_flatten(table["bits"]).to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        sizes = np.diff(starts)
        bucket = np.repeat(np.arange(len(sizes)), sizes)

        def near(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            limit = (100 - percent) * (n[i] + n[j]) // (100 + percent)
            apart = sum(np.bitwise_count(bits[i, k] ^ bits[j, k]).astype(np.int64) for k in range(SKETCH_WORDS))
            meets = (group[i] != group[j]) & (np.minimum(block[i], block[j]) == one[i]) & (np.maximum(block[i], block[j]) == two[i])
            return meets & (apart <= limit), apart

        pairs = [np.zeros((2, 0), np.int64)]
        small = sizes <= 16
        for step in range(1, int(sizes[small].max(initial=0))):
            i = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[bucket[step:]])
            pairs.append(np.stack([i, i + step])[:, near(i, i + step)[0]])
        for first, size in zip(starts[:-1][~small].tolist(), sizes[~small].tolist(), strict=True):
            inside = np.arange(first, first + size)
            kinds, counts = np.unique(group[inside], return_counts=True)
            minor = inside[group[inside] != kinds[counts.argmax()]]
            for at in np.array_split(minor, max(1, len(minor) * size // BATCH_PAIRS)):
                i, j = np.repeat(at, size), np.tile(inside, len(at))
                yes, apart = near(i, j)
                if nearest:
                    apart = np.where(yes, apart, 1 << 30).reshape(len(at), size)
                    best = apart.argmin(axis=1)
                    yes = apart[np.arange(len(at)), best] < 1 << 30
                    pairs.append(np.stack([at[yes], inside[best[yes]]]))
                else:
                    pairs.append(np.stack([i, j])[:, yes])
        found = np.concatenate(pairs, axis=1)
        ends = np.unique(np.sort(name[found], axis=0), axis=1)
        return pa.record_batch({"a": pa.array(ends[0]), "b": pa.array(ends[1])})

    return rows.mapInArrow(run, "a long, b long")


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words stand between white space, with A-Z lower-cased. A document's set
    holds its distinct runs of ``size`` words, or its whole sequence if that
    is shorter. Two documents are linked if ``100 * overlap >= percent *
    union``; ``component_id`` is the smallest doc_id that links lead to. A
    document without words (null, empty or white space) has 0 shingles and is
    linked with nothing. Repeated rows come back as often as given.
    """
    documents = documents.select("doc_id", "text")
    described = written(describe_sets(documents, size), "sets")
    held = described.filter(F.col("slice").isNull())
    sets = held.filter(F.col("set").isNotNull()).groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")
    )
    sets = written(sets, "distinct-sets")
    shared = written(shared_grams(first_grams(documents, count_cells(described), size, percent)), "shared-grams")

    least = shared.groupBy("gram").agg(F.min(F.struct("place", "set"))["set"].alias("centre"))
    centred = shared.join(least, "gram").filter("set <> centre")
    pairs = centred.select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b"))
    judged: list[DataFrame] = []
    links = written(similar_pairs(pairs, sets, judged, documents, size, percent), "similar")
    groups = written(connected_components(links), "groups")
    for nearest in (True, False):
        pairs = written(unconnected_pairs(shared, sets, groups, percent, nearest), "unconnected")
        if pairs.isEmpty():
            break
        links = links.union(written(similar_pairs(pairs, sets, judged, documents, size, percent), "similar"))
        groups = written(connected_components(links), "groups")

    named = groups.join(sets, F.col("node") == F.col("set")).groupBy("component").agg(F.min("doc_id").alias("first"))
    first = groups.join(named, "component").select(F.col("node").alias("set"), "first")
    alone = sets.select("set", F.col("doc_id").alias("own"))
    joined = held.select("doc_id", "n_shingles", "set").join(alone, "set", "left").join(first, "set", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("first", "own", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with its own columns.

    Of several rows with that doc_id one stays. Documents without words stay,
    and so do all without a doc_id.
    """
    named = documents.filter(F.col("doc_id").isNotNull())
    kept = group_near_duplicates(named, size, percent).filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    one = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.unionByName(documents.filter(F.col("doc_id").isNull()))
