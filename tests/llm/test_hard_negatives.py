"""Hard negatives, compared with scoring every pair of vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from spendflow.llm import hard_negatives as module
from spendflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, norm int"


def mined_by_hand(rows, positives=5, negatives=10):
    sound = [
        (row[0], [math.floor(256 * x) for x in row[1]], row[2]) for row in rows
        if None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    out = []
    for anchor, own, label in sound:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, kind) for i, v, kind in sound if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and 30 * -score <= -100 * r[0] <= 90 * -score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(window[:negatives])]
    return sorted(out)


def mined(spark, rows):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    return sorted(tuple(r) for r in found.collect())


def test_equals_all_pairs(spark, monkeypatch):
    """Clusters, equal vectors, a label with few rows, zero vectors, and rows that take no part."""
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 15)
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(600):
        label = draw.randrange(4)
        # Sixteenths are exact as 32-bit numbers.
        rows.append((i, [round(16 * (x + draw.gauss(0, 0.6))) / 16 for x in centres[label]], label if i % 7 else (label + 1) % 4, "v", 1))
    rows += [(1000 + i, rows[1][1], i % 2, "v", 1) for i in range(60)]
    rows += [(2000, rows[5][1], 9, "", 1), (2001, rows[5][1], 9, "", 1), (2010, [0.0] * 6, 1, "", 1), (2011, [0.0] * 6, 2, "", 1)]
    rows += [(3000, None, 1, "", 1), (3010, [math.nan] * 6, 1, "", 1), (3020, [math.inf] + [0.0] * 5, 1, "", 1), (3030, [None] + [1.0] * 5, 1, "", 1), (3040, [1.0] * 6, None, "", 1)]
    assert mined(spark, rows) == mined_by_hand(rows)


def test_shorter_vectors_end_in_zeros(spark):
    rows = [(0, [1.0, 1.0], 1, "", 1), (1, [1.0], 1, "", 1), (2, [0.5], 2, "", 1), (3, [], 2, "", 1)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 65536, 32768)]


def test_empty_table_and_no_anchor(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1, "", 1), (2, [1.0], 2, "", 1)]) == []
