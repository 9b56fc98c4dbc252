"""Compare a Spark result with DuckDB running expected-result SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("retail_lines", "ad_impressions", "ad_clicks", "ad_campaigns")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return list(table.column_names), [tuple(_norm(v) for v in r.values())
                                      for r in table.to_pylist()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row: tuple):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, float):
            out.append((0, f"{x:.4g}"))
        else:
            out.append((0, repr(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> int:
    cols, got = spark_rows(spark_df)
    want_cols, want = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols], (cols, want_cols)
    rows_match(got, want, ordered)
    return len(got)
