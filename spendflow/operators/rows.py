"""Row-level operators: projections, renames, sampling, key shifts, filters
and NULL handling.  Each maps a DataFrame to a DataFrame row by row, so it
works unchanged on a table and on a stream and never shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.columns import keyed_fraction, line_cost
from spendflow.sources.tables import register_view


def sql_select(spark: SparkSession, df: DataFrame, view: str,
               columns: Sequence[str]) -> DataFrame:
    """Register ``df`` as ``view`` and select ``columns`` from it through SQL."""
    register_view(df, view)
    names = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {names} FROM `{view}`")


def with_line_cost(df: DataFrame, customer: str = "CustomerID",
                   quantity: str = "Quantity", price: str = "UnitPrice",
                   ts: str = "InvoiceDate", alias: str = "total_cost") -> DataFrame:
    """Customer, line cost (quantity times price, NULL if either is NULL) and time."""
    return df.select(F.col(customer), line_cost(quantity, price).alias(alias), F.col(ts))


def as_events(df: DataFrame, key: str, ts: str, prefix: str,
              keep: Iterable[str] = ()) -> DataFrame:
    """Shape rows to ``<prefix>AdId`` and ``<prefix>Time`` so that two event
    tables can be joined without name clashes; ``keep`` carries extra columns."""
    return df.select(F.col(key).alias(f"{prefix}AdId"),
                     F.col(ts).alias(f"{prefix}Time"),
                     *[F.col(c) for c in keep])


def sample(df: DataFrame, fraction: float, seed: int | None = None,
           key: str | Column | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without ``key`` every row draws its own uniform number (repeatable only
    with a seed, on the same partitioning).  With ``key`` the draw is a hash of
    the key, so the same rows are kept on every run.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.rand(seed) if key is None else keyed_fraction(key, seed or 0)
    return df.where(draw < F.lit(fraction))


def offset_key(df: DataFrame, key: str = "adId", n: int = 50,
               source: str | None = None) -> DataFrame:
    """Replace ``key`` by ``source - n`` (``source`` defaults to ``key``) as a
    64-bit integer; NULL stays NULL, and a result outside 64 bits is NULL."""
    shifted = F.try_subtract(F.col(source or key).cast("long"), F.lit(n).cast("long"))
    return df.withColumn(key, shifted)


def key_filter(df: DataFrame, predicate: str | Column = "adId > 0") -> DataFrame:
    """Rows for which a SQL predicate holds; NULL counts as false."""
    return df.where(predicate)


def drop_columns(df: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Drop columns by name, ignoring case and names that match nothing."""
    return df.drop(*list(columns))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows holding a NULL in any column (or any column of ``subset``)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)
