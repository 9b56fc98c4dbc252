"""Queries without an exact answer: sketches within their error, samples
within their binomial spread, and laws between columns."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendflow.plans import ads, retail
from tests.compare import duckdb_rows


def test_approx_distinct_within_three_rsd(spark, sf001):
    row = retail.stock_code_approx_distinct(spark, sf001).first()
    (exact,), = duckdb_rows(sf001, retail.STOCK_CODE_DISTINCT_SQL)[1]
    for col, rsd in (("approx_distinct_rsd_10", 0.1), ("approx_distinct_rsd_02", 0.02),
                     ("approx_distinct_rsd_01", 0.01)):
        assert abs(row[col] - exact) <= 3 * rsd * exact


def test_hourly_approx_distinct(spark, sf001):
    got = {r["window_start"]: r for r in retail.hourly_approx_distinct_stock(spark, sf001).collect()}
    df = retail.lines(spark, sf001).where(F.col("InvoiceDate").isNotNull())
    exact = df.groupBy(F.window("InvoiceDate", "1 hour").start.alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("StockCode").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["s"]]
        assert g["line_rows"] == r["n"]
        assert abs(g["approx_distinct_stock"] - r["d"]) <= max(1, 0.06 * r["d"])


def test_batch_summary_laws(spark, sf001):
    row = retail.retail_batch_summary(spark, sf001).first()
    totals = retail.quantity_totals(spark, sf001).first()
    assert row["stock_count"] == retail.stock_code_count(spark, sf001).first()[0]
    assert row["stock_distinct"] == retail.stock_code_distinct(spark, sf001).first()[0]
    assert abs(row["stock_approx_distinct"] - row["stock_distinct"]) <= 0.06 * row["stock_distinct"]
    assert row["quantity_count"] == totals["total_transactions"]
    assert row["quantity_sum"] == totals["total_purchases"]
    assert math.isclose(row["quantity_avg"], row["purchases_per_transaction"], rel_tol=1e-12)
    assert row["quantity_avg"] == row["quantity_mean"]
    assert row["max_line_cost"] == retail.max_line_cost(spark, sf001).first()[0]


def test_quantity_ratio_law(spark, odd):
    row = retail.quantity_ratio(spark, odd).first()
    assert math.isclose(row[0], row[1], rel_tol=1e-12) and row[1] == row[2]


def test_invoice_count_law(spark, odd):
    bad = retail.invoice_quantity_count(spark, odd).where("quant <> count_quantity").count()
    assert bad == 0


def test_click_sample_spread(spark, sf001):
    n = ads.clicks(spark, sf001).count()
    kept = ads.click_sample(spark, sf001)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    # kept rows are input rows, never more often than in the input
    extra = kept.exceptAll(ads.clicks(spark, sf001)).count()
    assert extra == 0


def test_keyed_sample_is_repeatable(spark, sf001):
    from spendflow.operators.rows import sample
    df = ads.clicks(spark, sf001)
    a = sample(df, 0.1, key="receivedAt", seed=7)
    b = sample(df, 0.1, key="receivedAt", seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
