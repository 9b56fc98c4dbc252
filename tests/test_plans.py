"""Plan shape: no Python in the hot path, no nested-loop or cartesian joins,
top-k without a global sort, and scans pruned to the columns a query uses."""

from __future__ import annotations

import pytest

from spendflow.plans import ads, retail

BATCH = [retail.hourly_spend, retail.ten_minute_spend, retail.daily_spend, retail.spend_ranking,
         retail.top_customer_hours, retail.top_customers_by_spend, retail.retail_batch_summary,
         retail.invoice_summary, retail.stock_code_first_last, retail.daily_stock_profile,
         retail.hourly_approx_distinct_stock, ads.ad_key_join, ads.ad_interval_join,
         ads.ad_attribution_batch, ads.unclicked_impressions, ads.unattributed_clicks,
         ads.campaign_hourly_click_through, ads.click_delay_by_campaign, ads.late_ad_events]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_and_no_pairwise_joins(spark, sf001, query):
    plan = physical(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("query", [retail.top_customer_hours, retail.top_customers_by_spend])
def test_top_k_uses_bounded_heap(spark, sf001, query):
    assert "TakeOrderedAndProject" in physical(query(spark, sf001))


def test_scan_is_pruned_and_filtered(spark, sf001):
    df = retail.hourly_spend(spark, sf001)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<Quantity:int,InvoiceDate:timestamp,UnitPrice:double,CustomerID:bigint>" in formatted
    assert "IsNotNull(InvoiceDate)" in formatted


def test_aggregation_is_partial(spark, sf001):
    plan = physical(retail.invoice_summary(spark, sf001))
    assert plan.count("HashAggregate") >= 2 or "partial_" in plan


def test_interval_join_keys_include_bucket(spark, sf001):
    plan = physical(ads.ad_interval_join(spark, sf001))
    assert "__left_bucket" in plan and "__right_bucket" in plan
