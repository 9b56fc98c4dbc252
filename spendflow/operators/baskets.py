"""Which products are bought together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets of items that a task counts at a time.
COUNTED_SETS = 1024


def frequent_sets(baskets: DataFrame, items: str, needed: int) -> DataFrame:
    """(items, baskets): every set of items that at least ``needed`` baskets hold, in code point order.

    Each task keeps one bit per basket and frequent item.  Sets are counted one
    size after the other, and only those of which every smaller set is frequent.
    The driver holds the sets found; with ``needed`` a share of all baskets,
    their number doesn't grow with the baskets.
    """
    spark, held = baskets.sparkSession, baskets.select(items).persist()
    alone = held.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    alone = sorted(tuple(r) for r in alone.where(F.col("baskets") >= needed).collect())
    names = [name for name, _ in alone]
    found = {(at,): count for at, (_, count) in enumerate(alone)}
    bits = held.mapInArrow(_bits(names), "bits binary").persist()
    bits.count()
    held.unpersist()
    wanted = _longer(list(found))
    while wanted:
        counts = bits.mapInArrow(_count(np.array(wanted), len(names)), "at int, baskets long").groupBy("at").agg(F.sum("baskets").alias("baskets"))
        larger = {wanted[r["at"]]: r.baskets for r in counts.where(F.col("baskets") >= needed).collect()}
        found |= larger
        wanted = _longer(sorted(larger))
    bits.unpersist()
    return spark.createDataFrame([([names[at] for at in places], count) for places, count in found.items()], "items array<string>, baskets long")


def _longer(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more item of which all subsets of the size before are among ``sets``, which are sorted."""
    known, longer = set(sets), []
    for _, alike in groupby(sets, key=lambda s: s[:-1]):
        for one, other in combinations(alike, 2):
            both = (*one, other[-1])
            if all(part in known for part in combinations(both, len(one))):
                longer.append(both)
    return longer


def _bits(names: list[str]):
    """A function for ``mapInArrow``: one row per batch of baskets, with a bit for each item and basket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and names:
                column = batch.column(0)
                at = pc.index_in(pc.list_flatten(column), value_set=pa.array(names, column.type.value_type))
                basket = pc.list_parent_indices(column).to_numpy()[at.is_valid().to_numpy(zero_copy_only=False)]
                holds = np.zeros((len(names), -(-batch.num_rows // 64) * 64), bool)
                holds[at.drop_null().to_numpy(), basket] = True
                yield pa.record_batch({"bits": pa.array([np.packbits(holds, axis=1).tobytes()], pa.binary())})

    return run


def _count(wanted: np.ndarray, names: int):
    """A function for ``mapInArrow``: how many of a task's baskets hold each of the ``wanted`` sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for bits in batch.column(0):
                rows = np.frombuffer(bits.as_buffer(), np.uint64).reshape(names, -1)
                for first in range(0, len(wanted), COUNTED_SETS):
                    some = wanted[first:first + COUNTED_SETS]
                    held = rows[some[:, 0]]
                    for place in range(1, some.shape[1]):
                        held &= rows[some[:, place]]
                    total[first:first + COUNTED_SETS] += np.bitwise_count(held).sum(axis=1, dtype=np.int64)
        yield pa.record_batch({"at": pa.array(np.arange(len(wanted), dtype=np.int32)), "baskets": pa.array(total)})

    return run


def association_rules(baskets: DataFrame, items: str, percent: int = 1) -> DataFrame:
    """One rule per member of each set of items that at least ``percent`` % of all baskets hold.

    ``items`` is a column of distinct strings.  The member is the consequent,
    the rest of its set the antecedent, in code point order.  Sets of any size
    count.
    """
    total = baskets.count()
    sets = frequent_sets(baskets, items, max(1, -(-total * percent // 100)))
    rules = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(total))).alias("lift"))
