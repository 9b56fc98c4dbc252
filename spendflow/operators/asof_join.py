"""The latest earlier row of the same key: an as-of join that spreads busy keys over time.

A window over all rows of a key would run in one task, however busy the key.
Here each key is cut into days. A row finds its match within its own day, or
else takes the last one of the days before, which are one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.columns import bucket_of, micros

DAY_US = 86_400_000_000


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                  right_time: str, value: str, bucket_us: int = DAY_US) -> DataFrame:
    """``left`` with ``right_time`` and ``value`` of the latest right row of
    the same ``keys`` at or before ``left_time``.

    Every left row comes back once.  Of right rows that share the latest time
    the smallest ``value`` counts.  A NULL key or time matches nothing, and
    without a match both new columns are NULL.  The names of ``left`` and the
    two new ones must differ.
    """
    keys = list(keys)
    known = [F.col(c).isNotNull() for c in keys]
    complete = known[0]
    for k in known[1:]:
        complete = complete & k
    wanted = left.where(complete).select(*keys).distinct()
    # Most keys of a large right side have no left row; they are dropped before anything is sorted.
    times = (right.where(complete & F.col(right_time).isNotNull())
             .join(wanted, keys, "left_semi")
             .groupBy(*keys, F.col(right_time).alias("__at")).agg(F.min(value).alias("__value"))
             .select(*keys, "__at", F.struct(F.col("__at").alias("at"), F.col("__value").alias("value")).alias("__last"),
                     F.lit(None).cast(left.select(F.struct("*")).schema[0].dataType).alias("__row")))
    asked = left.select(*keys, F.col(left_time).alias("__at"),
                        F.lit(None).cast(times.schema["__last"].dataType).alias("__last"), F.struct("*").alias("__row"))
    rows = times.unionByName(asked).withColumn("__bucket", bucket_of(micros("__at"), bucket_us))
    # Right rows come first among equal times, as a match may lie at the very same time.
    so_far = (Window.partitionBy(*keys, "__bucket").orderBy("__at", F.col("__row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (rows.withColumn("__near", F.last("__last", ignorenulls=True).over(so_far))
            .where(F.col("__row").isNotNull()).select(*keys, "__bucket", "__near", "__row"))
    days = rows.where(complete).groupBy(*keys, "__bucket").agg(F.max("__last.at").alias("__at"), F.max_by("__last", "__last.at").alias("__last"))
    days_before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("__far", F.last("__last", ignorenulls=True).over(days_before))
               .where(F.col("__far").isNotNull()).select(*keys, "__bucket", "__far"))
    found = near.join(carried, [*keys, "__bucket"], "left").withColumn(
        "__match", F.when(complete & F.col("__bucket").isNotNull(), F.coalesce("__near", "__far")))
    return found.select("__row.*", F.col("__match.at").alias(right_time), F.col("__match.value").alias(value))
