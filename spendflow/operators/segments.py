"""Groups of similar rows by k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs from different starting points, of which the closest fit is kept.
STARTS = 6

#: Rows per task. Each step of k-means has an answer from every task, so few tasks with many of these short rows do best.
TASK_ROWS = 100_000


def segment(rows: DataFrame, columns: Sequence[str], k: int = 5, alias: str = "segment") -> DataFrame:
    """``rows`` with the number of their segment, from 0 to ``k`` - 1.

    Features are ln(1 + x) of ``columns``, shifted and scaled to mean 0 and
    standard deviation 1, or 0 throughout where they don't vary.
    """
    logs = rows.select("*", *[F.log1p(c).alias(f"__{c}") for c in columns])
    shape = logs.agg(*[f(f"__{c}").alias(f"{name}{c}") for c in columns for name, f in (("mean_", F.avg), ("spread_", F.stddev_pop))],
                     F.count(F.lit(1)).alias("rows")).first()
    if shape[f"mean_{columns[0]}"] is None:
        return rows.withColumn(alias, F.lit(0))
    scaled = [((F.col(f"__{c}") - shape[f"mean_{c}"]) / (shape[f"spread_{c}"] or 1.0)).alias(f"__{c}") for c in columns]
    points = VectorAssembler(inputCols=[f"__{c}" for c in columns], outputCol="__features").transform(logs.select(*rows.columns, *scaled))
    points = points.drop(*[f"__{c}" for c in columns]).repartition(1 + shape["rows"] // TASK_ROWS).persist()
    fits = []
    for seed in range(STARTS):
        means = KMeans(k=k, featuresCol="__features", predictionCol=alias, seed=seed, maxIter=200, tol=1e-6,
                       initMode="random" if seed % 2 else "k-means||")
        fits.append(means.fit(points))
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return best.transform(points).drop("__features")
