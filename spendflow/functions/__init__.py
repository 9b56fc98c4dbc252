"""Column expressions shared by the operators; all are built-in Spark functions."""

from spendflow.functions.columns import (
    bucket_of,
    keyed_fraction,
    line_cost,
    micros,
    seconds_between,
    window_columns,
)

__all__ = ["bucket_of", "keyed_fraction", "line_cost", "micros",
           "seconds_between", "window_columns"]
