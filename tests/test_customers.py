"""As-of matches, baskets, segments and recommendations against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spendflow.operators import recommend as recommending
from spendflow.operators.asof_join import latest_before
from spendflow.operators.baskets import association_rules, frequent_sets
from spendflow.operators.recommend import recommend
from spendflow.operators.segments import segment
from spendflow.plans import customers
from tests.compare import assert_same_rows

START = dt.datetime(2024, 3, 1)


def test_latest_before_over_many_days(spark):
    """A busy key, days without right rows, equal times, repeated rows and NULLs."""
    draw = random.Random(4)

    def moment():
        return draw.choice([None, *[START + dt.timedelta(hours=draw.randrange(24 * 40)) for _ in range(30)]])

    keys = ["busy"] * 6 + ["calm", "other", None]
    left = [(draw.choice(keys), moment(), i // 2) for i in range(300)]
    right = [(draw.choice(keys), moment(), draw.choice("abc")) for _ in range(200)]
    got = latest_before(spark.createDataFrame(left, "k string, at timestamp, id int"),
                        spark.createDataFrame(right, "k string, bought timestamp, name string"), ["k"], "at", "bought", "name")
    want = []
    for k, at, i in left:
        before = [(-t.timestamp(), name, t) for key, t, name in right if None not in (k, at, t) and key == k and t <= at]
        want.append((k, at, i, *((min(before)[2], min(before)[1]) if before else (None, None))))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_rules_equal_counting_every_set(spark):
    draw = random.Random(8)
    baskets = [sorted({f"p{int(draw.paretovariate(0.8))}" for _ in range(draw.randint(1, 9))}) for _ in range(300)]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(b, n))
    frequent = {s: n for s, n in counts.items() if 100 * n >= 3 * len(baskets)}
    want = set()
    for items, n in frequent.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != one)
            want.add((rest, one, n, round(n / 300, 9), round(n / counts[rest], 9), round(n / counts[rest] / (counts[one,] / 300), 9)))
    assert max(len(s) for s in frequent) > 2
    found = association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "items", percent=3)
    assert {(tuple(r[0]), r[1], r[2], *(round(x, 9) for x in r[3:])) for r in found.collect()} == want


def test_sets_are_counted_over_all_parts_of_the_baskets(spark):
    """More baskets than one batch or one word of bits holds, and none of the sets kept by chance."""
    items = F.filter(F.array(*[F.when(F.col("id") % n == 0, F.lit(f"i{n}")) for n in (2, 3, 5, 7)]), lambda x: x.isNotNull())
    found = frequent_sets(spark.range(0, 25_000, 1, 2).select(items.alias("items")), "items", needed=800)
    want = {tuple(f"i{n}" for n in some): -(-25_000 // math.prod(some)) for size in range(1, 5) for some in itertools.combinations((2, 3, 5, 7), size)}
    assert {tuple(r["items"]): r.baskets for r in found.collect()} == {k: n for k, n in want.items() if n >= 800}


def test_rules_of_no_baskets(spark):
    assert association_rules(spark.createDataFrame([], "items array<string>"), "items").collect() == []


def test_habits_equal_sql(spark, sf0001):
    rows = customers.customer_segments(spark, sf0001).drop("segment")
    assert_same_rows(rows, sf0001, customers.CUSTOMER_HABITS_SQL)


def test_segments_are_tight(spark):
    """Five clear groups are found; nearly all rows are nearest to the mean of their own group."""
    draw = random.Random(1)
    centres = [(1, 1, 10), (300, 1, 10), (1, 50, 10), (1, 50, 90_000), (300, 2, 90_000)]
    rows = [(i, *(c * draw.uniform(0.7, 1.4) for c in centres[i % 5])) for i in range(500)]
    found = segment(spark.createDataFrame(rows, "id long, a double, b double, c double"), ["a", "b", "c"]).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.segment].add(r.id % 5)
    assert sorted(groups) == [0, 1, 2, 3, 4] and all(len(g) == 1 for g in groups.values())


def test_few_rows_are_segmented_in_one_task(spark):
    """However many tasks the rows come from, as each answers in every step."""
    rows = spark.range(0, 60, 1, 30).select(F.col("id").cast("double").alias("a"))
    assert segment(rows, ["a"], k=2).select(F.spark_partition_id()).distinct().count() == 1


def test_segments_of_five_or_fewer_different_rows(spark):
    five = spark.createDataFrame([(i, float(i), 1.0) for i in range(5)], "id long, a double, b double")
    assert {r.segment for r in segment(five, ["a", "b"]).collect()} == {0, 1, 2, 3, 4}
    same = spark.createDataFrame([(i, 2.0) for i in range(3)], "id long, a double")
    assert {r.segment for r in segment(same, ["a"]).collect()} <= {0, 1, 2, 3, 4}
    assert segment(five.limit(0), ["a"]).collect() == []


def test_recommends_what_similar_customers_bought(spark, monkeypatch):
    """Two tastes: everyone gets products of their own taste that they lack, also when products come in blocks."""
    monkeypatch.setattr(recommending, "BLOCK_ITEMS", 7)
    draw = random.Random(6)
    bought = [(10**12 + u, f"{'xy'[u % 2]}{p}") for u in range(60) for p in draw.sample(range(12), 8)]
    rows = recommend(spark.createDataFrame(bought, "who long, what string"), "who", "what", k=4).collect()
    assert len(rows) == 60 * 4 and not {(r.who, r.what) for r in rows} & set(bought)
    assert sum(r.what[0] == "xy"[r.who % 2] for r in rows) > 0.95 * len(rows)
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.who, r.rank)), key=lambda r: r.who):
        own = list(own)
        assert [r.rank for r in own] == [1, 2, 3, 4] and all(a.score >= b.score for a, b in itertools.pairwise(own))


def test_recommendations_beat_half_of_popularity(spark, sf001):
    found = customers.product_recommendations(spark, sf001).persist()
    quality = customers.recommendation_quality(found).first()
    bought = customers.sales.customer_purchases(customers.lines(spark, sf001)).where("StockCode IS NOT NULL")
    rows = bought.select("CustomerID", customers.sales.product().alias("p"), F.unix_micros("InvoiceDate").alias("t")).collect()
    cut = max(r.t for r in rows) - 30 * 86_400_000_000
    before, after = {(r.CustomerID, r.p) for r in rows if r.t < cut}, {(r.CustomerID, r.p) for r in rows if r.t >= cut}
    popular = [p for p, _ in Counter(p for _, p in before).most_common()]
    hits = sum((c, p) in after for c in {c for c, _ in before} for p in [p for p in popular if (c, p) not in before][:10])
    assert 2 * quality.bought_later >= hits and math.isclose(quality.share, quality.bought_later / quality.recommendations)
    assert {(r.CustomerID, r.StockCode) for r in found.where("bought_later").collect()} <= after


def test_recommends_nothing_without_purchases(spark):
    assert recommend(spark.createDataFrame([], "who long, what string"), "who", "what").collect() == []


def test_odd_rows(spark, odd):
    for query in (customers.product_association_rules, customers.product_recommendations, customers.customer_segments):
        assert query(spark, os.path.join(odd)).count() > 0
