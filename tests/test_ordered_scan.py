"""The distributed running maximum against a brute-force scan, with ties in
the order column, NULL values, several groups and skewed order values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.operators.ordered_scan import prior_max

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType([T.StructField("g", T.StringType()), T.StructField("o", T.TimestampType()),
                       T.StructField("v", T.TimestampType()), T.StructField("id", T.LongType())])


def ts(us):
    return None if us is None else EPOCH + dt.timedelta(microseconds=us)


def brute(rows, grouped):
    out = {}
    for g, o, v, i in rows:
        cands = [v2 for g2, o2, v2, _ in rows
                 if (g2 == g or not grouped) and o2 < o and v2 is not None]
        out[i] = max(cands) if cands else None
    return out


@pytest.mark.parametrize("seed", [5, 6, 7])
@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_prior_max_matches_brute_force(spark, seed, grouped, ranges):
    rng = random.Random(seed)
    rows = []
    hot = rng.randrange(0, 1000)
    for i in range(300):
        o = hot if rng.random() < 0.3 else rng.randrange(0, 1000)  # a third share one time
        v = None if rng.random() < 0.1 else o + rng.randrange(-500, 50)
        rows.append((rng.choice(["a", "b"]), o, v, i))
    df = spark.createDataFrame([(g, ts(o), ts(v), i) for g, o, v, i in rows], SCHEMA)
    out = prior_max(df, "o", "v", alias="p", group_col="g" if grouped else None, ranges=ranges)
    got = {r["id"]: (None if r["p"] is None else int(r["pu"]))
           for r in out.withColumn("pu", F.unix_micros("p")).collect()}
    assert out.count() == len(rows)
    assert got == brute(rows, grouped)
