"""Summary and grouped statistics over invoice lines.

Every aggregate here is algebraic or a sketch, so Spark computes a partial
result per input partition and shuffles only one small buffer per group: a
hot key (one wholesale account, the NULL customer) costs no more than a cold
one.  Exact distinct counts are planned as a second aggregation keyed by the
counted value, which spreads that work over the values too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.columns import line_cost


def non_null_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of non-NULL values of ``column``."""
    return df.agg(F.count(column).alias(alias))


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(column).alias(alias))


def approx_distinct(df: DataFrame, column: str,
                    settings: Sequence[tuple[str, float]]) -> DataFrame:
    """HyperLogLog++ estimates of the distinct count at each relative standard
    deviation in ``settings`` (pairs of output name and rsd)."""
    return df.agg(*[F.approx_count_distinct(column, rsd).alias(name)
                    for name, rsd in settings])


def sketch_log_k(rsd: float) -> int:
    """Smallest HLL sketch size (log2 of buckets) whose relative standard
    error, 1.04 / sqrt(2**k), is at most ``rsd``."""
    k = math.ceil(2 * math.log2(1.04 / rsd))
    return min(max(k, 4), 21)


def distinct_estimate(column: str, rsd: float) -> Column:
    """Estimated distinct non-NULL values at relative standard error ``rsd``.

    Uses Spark's mergeable HLL sketch, which counts small sets (a few dozen
    values, as in an hour of sales) almost exactly before switching to
    the estimator, so small groups stay within the stated error.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), sketch_log_k(rsd)))


def nulls_last_key(columns: Sequence[str]) -> Column:
    """An ordering struct that sorts ascending by ``columns`` with NULLs last."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def first_last(df: DataFrame, value: str, order: Sequence[str],
               first_alias: str, last_alias: str) -> DataFrame:
    """``value`` of the first and the last row in ``order`` (ascending, NULLs
    last).  NULL values are not skipped.  An extremum aggregate, not a sort:
    each partition keeps one candidate for each end."""
    key = nulls_last_key(order)
    return df.agg(F.min_by(F.col(value), key).alias(first_alias),
                  F.max_by(F.col(value), key).alias(last_alias))


def quantity_totals(df: DataFrame, column: str = "Quantity") -> DataFrame:
    """Count, 64-bit sum, average and mean of the non-NULL values, one pass."""
    q = F.col(column)
    return df.agg(F.count(q).alias("total_transactions"),
                  F.sum(q.cast("long")).alias("total_purchases"),
                  F.avg(q).alias("avg_purchases"),
                  F.expr(f"mean(`{column}`)").alias("mean_purchases"))


def quantity_ratio(df: DataFrame, column: str = "Quantity") -> DataFrame:
    """Sum over count as a fraction, beside the average and the mean."""
    totals = quantity_totals(df, column)
    return totals.select(
        F.try_divide(F.col("total_purchases").cast("double"),
                     F.col("total_transactions").cast("double")).alias("purchases_per_transaction"),
        "avg_purchases", "mean_purchases")


def max_line_cost(df: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice",
                  alias: str = "max_line_cost") -> DataFrame:
    """The largest quantity times price over the whole input, one global value."""
    return df.agg(F.max(line_cost(quantity, price)).alias(alias))


def grouped(df: DataFrame, keys: Sequence[str],
            pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Group by ``keys`` and apply (column, aggregate function, output name)
    triples.  A list, not a mapping, so one column can take several
    statistics; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(*[F.expr(f"{fn}(`{c}`)").alias(name)
                                   for c, fn, name in pairs])


def rows_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of rows per distinct combination of ``keys``."""
    return df.groupBy(*keys).count()


def invoice_statistics(df: DataFrame, invoice: str = "InvoiceNo",
                       quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Per invoice: line rows, non-NULL quantity count, sum, mean, population
    standard deviation and total line cost, in one grouped pass."""
    q = F.col(quantity)
    return df.groupBy(invoice).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count(q).alias("quantity_count"),
        F.sum(q.cast("long")).alias("quantity_sum"),
        F.avg(q).alias("avg_quantity"),
        F.stddev_pop(q).alias("stddev_pop_quantity"),
        F.sum(line_cost(quantity, price)).alias("total_cost"))


def batch_summary(df: DataFrame, stock: str = "StockCode", quantity: str = "Quantity",
                  price: str = "UnitPrice", rsd: float = 0.02) -> DataFrame:
    """One row: stock code counts (non-NULL, exact and approximate distinct),
    quantity count, sum, average, mean and ratio, and the largest line cost.

    Lines are summed up per stock code first, so the distinct counts only see
    each code once."""
    q = F.col(quantity)
    by_code = df.groupBy(F.col(stock).alias("code")).agg(
        F.count(stock).alias("lines"), F.count(q).alias("n"), F.sum(q.cast("long")).alias("total"),
        F.max(line_cost(quantity, price)).alias("most"))
    average = F.try_divide(F.sum("total").cast("double"), F.sum("n").cast("double"))
    row = by_code.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("stock_count"),
        F.count("code").alias("stock_distinct"),
        F.approx_count_distinct("code", rsd).alias("stock_approx_distinct"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("quantity_count"),
        F.sum("total").alias("quantity_sum"),
        average.alias("quantity_avg"),
        average.alias("quantity_mean"),
        F.max("most").alias("max_line_cost"))
    return row.select(
        "stock_count", "stock_distinct", "stock_approx_distinct", "quantity_count",
        "quantity_sum", "quantity_avg", "quantity_mean",
        F.try_divide(F.col("quantity_sum").cast("double"),
                     F.col("quantity_count").cast("double")).alias("purchases_per_transaction"),
        "max_line_cost")
