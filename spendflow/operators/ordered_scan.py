"""Running maximum in arrival order, computed as a distributed prefix scan.

For each row, ``prior_max`` is the largest value among rows whose order value
is strictly smaller (within the same group).  A window over the whole table
would run in one task.  Instead:

1. rows with equal order values are collapsed to their maximum, with partial
   aggregation, so a burst of rows sharing one arrival time costs one row;
2. the distinct order values are cut into ranges of equal size at sampled
   quantiles, and each range runs a running-max window in its own task;
3. the maximum of each range, one row per range, gives the maximum of all
   earlier ranges through a window over that small table, broadcast back;
4. the result per order value is joined back to the rows.

Every step is a built-in operator; the range count bounds the only data that
passes the driver (the cut points) and the only broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PID = "__range"
_ORD = "__ord"
_VAL = "__val"
_GRP = "__grp"
_GMAX = "__gmax"
_LOCAL = "__local_prior"
_BEFORE = "__before"
_RMAX = "__range_max"


def range_cuts(values: DataFrame, column: str, ranges: int) -> list[float]:
    """Up to ``ranges - 1`` increasing cut points splitting ``column`` into
    ranges of about equal row count (sampled, relative error 1/(10 ranges))."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = values.approxQuantile(column, probs, 1.0 / (10 * ranges))
    return sorted(set(cuts))


def assign_range(df: DataFrame, column: str, cuts: list[float], alias: str) -> DataFrame:
    """Add ``alias``: the number of cut points at or below ``column``, found
    by binary search in the JVM (Spark's Bucketizer)."""
    if not cuts:
        return df.withColumn(alias, F.lit(0))
    splits = [-math.inf] + list(cuts) + [math.inf]
    tmp = "__range_input"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=alias, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, F.col(column).cast("double")))
    return out.withColumn(alias, F.col(alias).cast("int")).drop(tmp)


def prior_max(df: DataFrame, order_col: str, value_col: str, alias: str = "prior_max",
              group_col: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``alias``: the max of ``value_col`` (a timestamp) over rows of the
    same ``group_col`` with a strictly smaller ``order_col`` (a timestamp);
    NULL when there is none.  Rows keep all their columns and multiplicity."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grp = F.coalesce(F.col(group_col).cast("string"), F.lit("")) if group_col else F.lit("")
    keyed = (df.withColumn(_GRP, grp)
               .withColumn(_ORD, F.unix_micros(F.col(order_col)))
               .withColumn(_VAL, F.unix_micros(F.col(value_col))))
    distinct = keyed.groupBy(_GRP, _ORD).agg(F.max(_VAL).alias(_GMAX))
    cuts = range_cuts(distinct.select(F.col(_ORD).cast("double").alias(_ORD)), _ORD, n)
    ranged = assign_range(distinct, _ORD, cuts, _PID)
    earlier_in_range = (Window.partitionBy(_PID, _GRP).orderBy(_ORD)
                        .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn(_LOCAL, F.max(_GMAX).over(earlier_in_range))
    per_range = ranged.groupBy(_PID, _GRP).agg(F.max(_GMAX).alias(_RMAX))
    earlier_ranges = (Window.partitionBy(_GRP).orderBy(_PID)
                      .rowsBetween(Window.unboundedPreceding, -1))
    # At most (cut points + 1) rows per group; Spark broadcasts them if that is little.
    before = per_range.select(_PID, _GRP, F.max(_RMAX).over(earlier_ranges).alias(_BEFORE))
    prior = (local.join(before, on=[_PID, _GRP], how="left")
                  .select(_GRP, _ORD, F.greatest(_LOCAL, _BEFORE).alias(alias)))
    out = keyed.join(prior, on=[_GRP, _ORD], how="left")
    return out.withColumn(alias, F.timestamp_micros(F.col(alias))).drop(_GRP, _ORD, _VAL)
