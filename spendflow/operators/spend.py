"""Spend per key per tumbling time window, and ranking of the result.

``windowed_sum`` is one definition for tables and streams: on a stream it
becomes a stateful aggregation keyed like the batch one.  Windows are
half-open and aligned to the UTC epoch, whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.columns import window_columns


def windowed_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str | Column,
                 duration: str = "1 hour", alias: str = "total_cost") -> DataFrame:
    """Sum of ``value`` per ``keys`` and tumbling window of ``ts``.

    Rows with a NULL time fall in no window; NULL keys are groups of their
    own; a group whose values are all NULL sums to NULL.  Aggregation is
    partial before the shuffle, so a hot key ships one buffer per partition.
    """
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(*[F.col(k) for k in keys], F.window(F.col(ts), duration).alias("window")) \
            .agg(F.sum(v).alias(alias))
    return agg.select(*keys, *window_columns("window"), alias)


def rank(df: DataFrame, by: str, tiebreak: Sequence[str] = (), k: int | None = None,
         ascending: bool = False) -> DataFrame:
    """Order by ``by`` (descending by default, NULLs last), ``tiebreak`` after.

    With ``k`` only the first ``k`` rows are kept; Spark then keeps a top-k
    heap per partition instead of sorting everything.  Without it the rows
    are range-partitioned and sorted in parallel.
    """
    first = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    ordered = df.orderBy(first, *[F.asc_nulls_last(c) for c in tiebreak])
    return ordered.limit(k) if k is not None else ordered
