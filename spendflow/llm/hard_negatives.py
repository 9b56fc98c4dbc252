"""Hard negatives for training on embeddings, found with bounds on angles.

With each vector its angles to a few reference directions are stored. Angles
obey the triangle inequality: the angle between two vectors lies between the
difference and the sum of their angles to any direction. Its cosine times both
norms bounds their score. Vectors that lie close together share one bound, and
only those whose bounds reach into the wanted window of scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.llm.durable import written

#: Reference directions, chosen among so many vectors.
DIRECTIONS, DIRECTION_SAMPLE = 16, 2000

#: Vectors that share one bound.
TILE = 64

#: Anchors compared with all vectors at a time; they travel to every task.
BLOCK_ANCHORS = 2000

#: What rounding can add to or take from a bound, as a share of both norms.
SLACK = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    length = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, v) of the rows that can take part, each component x as floor(scale * x)."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform(v, lambda x: F.floor(x * scale)).alias("v"))


def _directions(sample: np.ndarray) -> np.ndarray:
    """Directions far from each other: each next one is the vector least like those chosen."""
    norm = np.linalg.norm(sample, axis=1)
    unit = sample[norm > 0] / norm[norm > 0, None]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(unit), -1.0)
    for _ in range(min(DIRECTIONS, len(unit))):
        chosen.append(unit[nearest.argmin()])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), sample.shape[1])


def _angles(v: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each direction."""
    norm = np.linalg.norm(v, axis=1)
    return norm, np.arccos(np.clip(v @ directions.T / np.maximum(norm, 1e-300)[:, None], -1, 1))


def store_angles(vectors: DataFrame, directions: np.ndarray, width: int) -> DataFrame:
    """``vectors`` with their norm and angles, those close to the same direction side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norm, angles = _angles(_matrix(batch.column("v"), width), directions)
            near = angles.argmin(axis=1) if len(directions) else np.zeros(len(norm), int)
            closest = angles.min(axis=1) if len(directions) else norm
            ends = pa.array(np.arange(len(norm) + 1) * len(directions), pa.int32())
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("vec_id", "label", "v")}, "norm": pa.array(norm),
                "angles": pa.ListArray.from_arrays(ends, pa.array(angles.ravel())), "near": pa.array(near.astype(np.int32)), "closest": pa.array(closest),
            })

    kept = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    stored = vectors.mapInArrow(run, f"{kept}, norm double, angles array<double>, near int, closest double")
    return stored.repartitionByRange("label", "near", "closest", "vec_id").sortWithinPartitions("label", "near", "closest", "vec_id")


class _Anchors:
    """Some anchors with their angles, and bounds on their scores with whole tiles of vectors."""

    def __init__(self, rows: pa.Table, width: int, directions: int):
        rows = rows.combine_chunks()
        self.vec_id, self.label, self.norm = (rows[c].to_numpy() for c in ("vec_id", "label", "norm"))
        self.v = _matrix(_one(rows["v"]), width)
        self.angles = _matrix(_one(rows["angles"]), directions)

    def bounds(self, norm: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and most that each anchor can score with any vector of a tile."""
        low, high = angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(np.maximum(self.angles - high, low - self.angles), 0).max(axis=1, initial=0)
        farthest = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1, initial=np.pi)
        small, large = self.norm * norm.min(), self.norm * norm.max()
        most, least = np.cos(nearest) + SLACK, np.cos(np.minimum(farthest, np.pi)) - SLACK
        return np.where(least > 0, small, large) * least, np.where(most > 0, large, small) * most


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` largest finite scores of each row; of equal ones the first."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        above, equal = scores > least, scores == least
        above |= equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    else:
        above = np.ones(scores.shape, bool)
    return above & np.isfinite(scores)


def _best_rows(stored: DataFrame, anchors: _Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, k: int, width: int) -> DataFrame:
    """(anchor, window, vec_id, score): the ``k`` first vectors in each window of scores of each anchor.

    ``low`` and ``high`` hold one column for each window; ``same_label`` says
    whether vectors must have the anchor's label or another. What scores below
    an anchor's k-th so far in all its windows is left out unscored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = low.copy()  # of each window: what a further vector must score at least
        for batch in batches:
            vec_id, label, norm = (batch.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
            v, angles = _matrix(batch.column("v"), width), _matrix(batch.column("angles"), anchors.angles.shape[1])
            scores = np.full((len(anchors.vec_id), len(vec_id)), -np.inf)
            for first in range(0, len(vec_id), TILE):
                tile = slice(first, first + TILE)
                least, most = anchors.bounds(norm[tile], angles[tile])
                reached = ((most[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)
                kinds = np.unique(label[tile])
                if len(kinds) == 1:
                    reached &= (anchors.label == kinds[0]) == same_label
                scores[reached, tile] = anchors.v[reached] @ v[tile].T
            order = np.argsort(vec_id, kind="stable")
            scores, vec_id, label = scores[:, order], vec_id[order], label[order]
            barred = (anchors.label[:, None] == label) != same_label
            scores[barred | (anchors.vec_id[:, None] == vec_id)] = -np.inf
            for w in range(low.shape[1]):
                inside = np.where((scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
                anchor, at = np.nonzero(taken := _first(inside, k))
                full = taken.sum(axis=1) == k
                floor[full, w] = np.maximum(floor[full, w], np.where(taken, inside, np.inf).min(axis=1)[full])
                yield pa.record_batch({
                    "anchor": pa.array(anchor.astype(np.int32)), "window": pa.array(np.full(len(anchor), w, np.int32)),
                    "vec_id": pa.array(vec_id[at]), "score": pa.array(inside[anchor, at].astype(np.int64)),
                })

    found = stored.mapInArrow(run, "anchor int, window int, vec_id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on
    them. Components become whole numbers, floor(scale * x), and a score is an
    inner product. An anchor's positives are its best ``positives`` other rows
    of the same label. For each, the best ``negatives`` rows of another label
    are returned that score from ``low`` to ``high`` percent of the positive.
    Equal scores rank by ascending vec_id. Rows with a null id, label, vector or
    component, or an infinite or NaN one, take no part; shorter vectors end in
    zeros. Rows with one vec_id are no partners of each other.
    """
    rows = written(whole_vectors(vectors, scale), "whole-vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    spread = rows.select("v").filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // DIRECTION_SAMPLE))) == 0).limit(DIRECTION_SAMPLE)
    directions = _directions(_matrix(_one(spread.toArrow().combine_chunks()["v"]), width))
    stored = written(store_angles(rows, directions, width), "angles")
    chosen = stored.filter(anchors)
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS))
    parts = [chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b) for b in range(blocks)]
    found = [_mine_block(stored, part, width, len(directions), positives, negatives, low, high) for part in parts]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _mine_block(stored: DataFrame, chosen: DataFrame, width: int, directions: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    anchors = _Anchors(chosen.select("vec_id", "label", "norm", "v", "angles").toArrow(), width, directions)
    n = len(anchors.vec_id)
    open_ = np.full((n, 1), np.inf)
    near = _best_rows(stored, anchors, -open_, open_, True, positives, width).select("anchor", "rank", "vec_id", "score").toArrow()
    anchor, rank, score = (near[c].to_numpy() for c in ("anchor", "rank", "score"))
    least, most = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
    least[anchor, rank - 1], most[anchor, rank - 1] = -(-low * score // 100), high * score // 100
    far = _best_rows(stored, anchors, least, most, False, negatives, width)
    pairs = stored.sparkSession.createDataFrame(
        pa.table({
            "anchor": near["anchor"], "window": pa.array((rank - 1).astype(np.int32)), "anchor_id": pa.array(anchors.vec_id[anchor]),
            "positive_id": near["vec_id"], "positive_score": near["score"],
        })
    )
    named = far.join(F.broadcast(pairs), ["anchor", "window"])
    return named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
