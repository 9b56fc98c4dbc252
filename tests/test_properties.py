"""Windowed spend and per-group statistics against plain Python on random
small tables with NULL keys, NULL times, NULL costs, returns and repeats."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from spendflow.operators import spend, stats
from spendflow.functions.columns import line_cost

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()), T.StructField("CustomerID", T.LongType()),
    T.StructField("Quantity", T.IntegerType()), T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("InvoiceDate", T.TimestampType())])


def random_lines(seed: int, n: int = 250):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        minute = rng.randrange(0, 3 * 24 * 60)
        rows.append((
            rng.choice(["100001", "100002", "C100002", "100003 ", None]),
            rng.choice([None, 14911, 14911, 20001, 20002]),
            rng.choice([None, -3, 1, 2, 5, 12, 10000]),
            rng.choice([None, 0.0, 1.25, 2.5, -4.0]),
            None if rng.random() < 0.05 else EPOCH + dt.timedelta(days=19723, minutes=minute,
                                                                  seconds=rng.choice([0, 59]))))
    rows += rows[: n // 10]  # repeated rows
    return rows


@pytest.mark.parametrize("seed", [11, 12, 13])
@pytest.mark.parametrize("minutes", [10, 60, 1440])
def test_windowed_sum_matches_python(spark, seed, minutes):
    rows = random_lines(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["CustomerID"], r["window_start"]): r["total_cost"]
           for r in spend.windowed_sum(df, ["CustomerID"], "InvoiceDate", line_cost(),
                                       f"{minutes} minutes").collect()}
    want = defaultdict(list)
    for _, cust, q, p, t in rows:
        if t is None:
            continue
        us = (t - EPOCH) // dt.timedelta(microseconds=1)
        start = us - us % (minutes * 60_000_000)
        key = (cust, (EPOCH + dt.timedelta(microseconds=start)).replace(tzinfo=None))
        want[key].append(None if q is None or p is None else q * p)
    assert len(got) == len(want)
    for key, costs in want.items():
        vals = [c for c in costs if c is not None]
        g = got[key]
        if not vals:
            assert g is None
        else:
            assert math.isclose(g, sum(vals), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("seed", [21, 22])
def test_invoice_statistics_match_python(spark, seed):
    rows = random_lines(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["InvoiceNo"]: r for r in stats.invoice_statistics(df).collect()}
    groups = defaultdict(list)
    for inv, _, q, p, _ in rows:
        groups[inv].append((q, p))
    assert set(got) == set(groups)
    for inv, items in groups.items():
        r = got[inv]
        qs = [q for q, _ in items if q is not None]
        costs = [q * p for q, p in items if q is not None and p is not None]
        assert r["line_rows"] == len(items) and r["quantity_count"] == len(qs)
        if qs:
            mean = sum(qs) / len(qs)
            assert r["quantity_sum"] == sum(qs)
            assert math.isclose(r["avg_quantity"], mean, rel_tol=1e-12)
            sd = math.sqrt(sum((q - mean) ** 2 for q in qs) / len(qs))
            assert math.isclose(r["stddev_pop_quantity"], sd, rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r["quantity_sum"] is None and r["avg_quantity"] is None
            assert r["stddev_pop_quantity"] is None
        if costs:
            assert math.isclose(r["total_cost"], sum(costs), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r["total_cost"] is None


def test_first_last_keeps_null_codes(spark):
    t = EPOCH + dt.timedelta(days=19723)
    schema = "StockCode string, InvoiceDate timestamp, InvoiceNo string"
    df = spark.createDataFrame([("B", t, "2"), ("A", t, "1"), (None, t + dt.timedelta(hours=1), "3"),
                                ("Z", None, "4")], schema)
    row = stats.first_last(df, "StockCode", ["InvoiceDate", "InvoiceNo", "StockCode"],
                           "first", "last").first()
    # NULL dates sort last, so the row with no date is the last one.
    assert row["first"] == "A" and row["last"] == "Z"
    df2 = df.where("InvoiceDate IS NOT NULL")
    row2 = stats.first_last(df2, "StockCode", ["InvoiceDate", "InvoiceNo", "StockCode"],
                            "first", "last").first()
    assert row2["first"] == "A" and row2["last"] is None
