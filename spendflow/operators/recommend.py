"""Products that a customer is likely to buy, from what all customers bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.session import work_dir

#: Items scored at a time; their factors travel to every task.
BLOCK_ITEMS = 20_000

#: Users scored at a time within a task.
BLOCK_USERS = 512


def number(values: DataFrame, column: str, alias: str) -> DataFrame:
    """The distinct values of ``column`` with whole numbers from 0 without gaps, as a stored table.

    Each task numbers its own rows; the rows of the tasks before are added.
    """
    path = work_dir(values.sparkSession, "numbers")
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    values.select(column).distinct().select(column, F.spark_partition_id().alias("__part"), within.alias("__at")).write.parquet(path)
    stored = values.sparkSession.read.parquet(path)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    parts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    parts = parts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    return stored.join(F.broadcast(parts), "__part").select(column, (F.col("__at") + F.col("__before")).cast("int").alias(alias))


def recommend(bought: DataFrame, user: str, item: str, k: int = 10, rank: int = 8, regularity: float = 1.0) -> DataFrame:
    """(user, item, rank, score): for each user the ``k`` items with the highest scores that they haven't bought.

    ``bought`` has a row for every purchase.  Users and items get factors from
    alternating least squares on how often a user bought an item.  Each task
    scores its users against a block of items at a time, a matrix product, and
    keeps the best; nothing pairs all users with all items.
    """
    users, items = number(bought, user, "__user"), number(bought, item, "__item")
    counts = bought.groupBy(user, item).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.join(users, user).join(items, item).select("__user", "__item", F.log1p("__n").alias("__n"))
    counts = counts.persist()
    if counts.isEmpty():
        return bought.select(user, item, F.lit(0).alias("rank"), F.lit(0.0).alias("score")).limit(0)
    parts = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = ALS(rank=rank, maxIter=6, regParam=regularity, alpha=10.0, implicitPrefs=True, userCol="__user", itemCol="__item",
                ratingCol="__n", numUserBlocks=parts, numItemBlocks=parts, seed=7).fit(counts)
    owned = counts.groupBy("__user").agg(F.collect_list("__item").alias("owned"))
    asked = model.userFactors.join(owned, F.col("id") == F.col("__user")).select("__user", "features", "owned")
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = None
    for block in range(blocks):
        table = model.itemFactors.where(F.pmod("id", F.lit(blocks)) == block).toArrow().combine_chunks()
        part = asked.mapInArrow(_best_items(table["id"].to_numpy(), _rows(table["features"].chunk(0)), k), "__user int, __item int, score double")
        found = part if found is None else found.unionAll(part)
    best = Window.partitionBy("__user").orderBy(F.desc("score"), "__item")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(users, "__user").join(items, "__item").select(user, item, "rank", "score")


def _rows(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)


def _best_items(ids: np.ndarray, factors: np.ndarray, k: int):
    """A function for ``mapInArrow`` that scores users against these items."""
    place = np.full(int(ids.max()) + 1, -1)
    place[ids] = np.arange(len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_USERS):
                rows = batch.slice(first, BLOCK_USERS)
                scores = _rows(rows.column("features")) @ factors.T
                owned = pc.list_flatten(rows.column("owned")).to_numpy()
                user = pc.list_parent_indices(rows.column("owned")).to_numpy()
                here = owned < len(place)
                user, owned = user[here], place[owned[here]]
                scores[user[owned >= 0], owned[owned >= 0]] = -np.inf
                top = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                at = np.repeat(np.arange(len(scores)), top.shape[1])
                best = scores[at, top.ravel()]
                real = np.isfinite(best)
                yield pa.record_batch({
                    "__user": rows.column("__user").take(pa.array(at[real])),
                    "__item": pa.array(ids[top.ravel()[real]].astype(np.int32)), "score": pa.array(best[real]),
                })

    return run
