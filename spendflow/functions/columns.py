"""Column helpers.  Every helper returns a Catalyst expression, so it stays in
whole-stage generated code; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_cost(quantity: str | Column = "Quantity",
              price: str | Column = "UnitPrice") -> Column:
    """Quantity times unit price as a double; NULL when either is NULL."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def micros(ts: str | Column) -> Column:
    """Microseconds since the UTC epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, at microsecond precision."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def bucket_of(us: Column, width_us: int) -> Column:
    """Floor division of a microsecond count by a bucket width.

    Both operands are exact in a double below 2**53, and the quotient is never
    closer than 1/width to the next integer, so the floor is exact.
    """
    return F.floor(us / F.lit(float(width_us))).cast("long")


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(bucket_of(micros(ts), 86_400_000_000).cast("int"))


def window_columns(window: str | Column = "window") -> list[Column]:
    """Flatten a ``window`` struct into ``window_start`` and ``window_end``."""
    w = _col(window)
    return [w.getField("start").alias("window_start"),
            w.getField("end").alias("window_end")]


def keyed_fraction(key: str | Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from a row key.

    Rows with equal keys get equal numbers, so a sample made with it is the
    same on every run and on every engine that hashes the same way.
    """
    h = F.xxhash64(F.lit(seed), _col(key))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
