"""Typed columns from text, with what could not be read kept beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.sources.tables import CSV_TIMESTAMP_FORMAT

#: Holds the text of a record that has more or fewer fields than there are columns.
BROKEN_RECORD = "_broken_record"

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def text_schema(schema: T.StructType) -> T.StructType:
    """The columns of ``schema`` as text, and one for broken records."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(BROKEN_RECORD, T.StringType())])


def _value(text: Column, kind: T.DataType, timestamp_format: str) -> Column:
    """The value that ``text`` stands for, or NULL.  White space around a number is no part of one."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(timestamp_format))
    if isinstance(kind, (T.IntegralType, T.FractionalType)):
        pattern = _WHOLE if isinstance(kind, T.IntegralType) else _NUMBER
        return F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast(kind))
    return text.try_cast(kind)


def typed(rows: DataFrame, schema: T.StructType, timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> DataFrame:
    """``rows`` of text with the types of ``schema``, and ``unreadable``: (column, text) of each value without one.

    Such a value becomes NULL; a missing one was never there to read.  A broken
    record comes first in the list, without a column name and with its whole
    text.  Columns that ``schema`` doesn't name pass unchanged.
    """
    values = {f.name: _value(F.col(f.name), f.dataType, timestamp_format) for f in schema}

    def lost(column: str, name: str | None, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).cast("string").alias("column"), F.col(column).alias("text")))

    found = [lost(f.name, f.name, F.col(f.name).isNotNull() & values[f.name].isNull())
             for f in schema if not isinstance(f.dataType, T.StringType)]
    if BROKEN_RECORD in rows.columns:
        found.insert(0, lost(BROKEN_RECORD, None, F.col(BROKEN_RECORD).isNotNull()))
    rest = [c for c in rows.columns if c not in values and c != BROKEN_RECORD]
    return rows.select(*[v.alias(name) for name, v in values.items()], *rest, F.array_compact(F.array(*found)).alias("unreadable"))
