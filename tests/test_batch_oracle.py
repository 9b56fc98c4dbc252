"""Batch queries against their expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from spendflow.plans import ads, customers, retail
from tests.compare import assert_same_rows

CASES = [
    (retail.retail_lines_scan, retail.RETAIL_LINES_SCAN_SQL),
    (retail.retail_sql_projection, retail.RETAIL_SQL_PROJECTION_SQL),
    (retail.line_cost_rows, retail.LINE_COST_SQL),
    (retail.retail_drop_columns, retail.RETAIL_LINES_SCAN_SQL),
    (retail.retail_drop_null_rows, retail.RETAIL_DROP_NULL_ROWS_SQL),
    (retail.stock_code_count, retail.STOCK_CODE_COUNT_SQL),
    (retail.stock_code_distinct, retail.STOCK_CODE_DISTINCT_SQL),
    (retail.stock_code_first_last, retail.STOCK_CODE_FIRST_LAST_SQL),
    (retail.quantity_totals, retail.QUANTITY_TOTALS_SQL),
    (retail.quantity_ratio, retail.QUANTITY_RATIO_SQL),
    (retail.max_line_cost, retail.MAX_LINE_COST_SQL),
    (retail.invoice_customer_rows, retail.INVOICE_CUSTOMER_ROWS_SQL),
    (retail.invoice_quantity_count, retail.INVOICE_QUANTITY_COUNT_SQL),
    (retail.invoice_avg_quantity, retail.INVOICE_AVG_QUANTITY_SQL),
    (retail.invoice_quantity_stddev, retail.INVOICE_QUANTITY_STDDEV_SQL),
    (retail.invoice_statistics, retail.INVOICE_STATISTICS_SQL),
    (retail.invoice_summary, retail.INVOICE_SUMMARY_SQL),
    (retail.hourly_spend, retail.HOURLY_SPEND_SQL),
    (retail.ten_minute_spend, retail.TEN_MINUTE_SPEND_SQL),
    (retail.daily_spend, retail.DAILY_SPEND_SQL),
    (retail.spend_ranking, retail.SPEND_RANKING_SQL),
    (retail.daily_stock_profile, retail.DAILY_STOCK_PROFILE_SQL),
    (ads.impression_shape, ads.IMPRESSION_SHAPE_SQL),
    (ads.click_key_offset, ads.CLICK_KEY_OFFSET_SQL),
    (ads.click_key_filter, ads.CLICK_KEY_FILTER_SQL),
    (ads.ad_key_join, ads.AD_KEY_JOIN_SQL),
    (ads.ad_interval_join, ads.AD_INTERVAL_JOIN_SQL),
    (ads.ad_attribution_batch, ads.AD_ATTRIBUTION_BATCH_SQL),
    (ads.unclicked_impressions, ads.UNCLICKED_IMPRESSIONS_SQL),
    (ads.unattributed_clicks, ads.UNATTRIBUTED_CLICKS_SQL),
    (ads.campaign_hourly_click_through, ads.CAMPAIGN_HOURLY_CLICK_THROUGH_SQL),
    (ads.click_delay_by_campaign, ads.CLICK_DELAY_BY_CAMPAIGN_SQL),
    (ads.late_ad_events, ads.LATE_AD_EVENTS_SQL),
    (ads.campaign_delivery_report, ads.CAMPAIGN_DELIVERY_REPORT_SQL),
    (customers.returns_with_purchase, customers.RETURNS_WITH_PURCHASE_SQL),
    (customers.product_catalogue, customers.PRODUCT_CATALOGUE_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.sales_by_country_and_month, customers.SALES_BY_COUNTRY_AND_MONTH_SQL),
    (customers.campaign_market_sales, customers.CAMPAIGN_MARKET_SALES_SQL),
    (ads.click_through_by_country, ads.CLICK_THROUGH_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, query, sql, folder):
    from tests.conftest import data_root
    root = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql,k", [
    (retail.top_customer_hours, retail.HOURLY_SPEND_SQL, 20),
    (retail.top_customers_by_spend, retail.TOP_CUSTOMERS_BY_SPEND_SQL.split("ORDER BY")[0], 20),
])
def test_top_k_totals(spark, sf001, query, sql, k):
    """Top-k rows are in descending order and hold the k largest totals."""
    from tests.compare import duckdb_rows, spark_rows
    cols, got = spark_rows(query(spark, sf001))
    _, every = duckdb_rows(sf001, sql)
    totals = [r[cols.index("total_cost")] for r in got]
    assert len(got) == min(k, len(every))
    assert all(a >= b for a, b in zip(totals, totals[1:]))
    best = sorted((r[-1] for r in every if r[-1] is not None), reverse=True)[:k]
    assert [round(x, 6) for x in totals] == [round(x, 6) for x in best]


def test_spend_ranking_is_ordered(spark, sf001):
    from tests.compare import spark_rows
    _, got = spark_rows(retail.spend_ranking(spark, sf001))
    totals = [r[3] for r in got]
    numbers = [t for t in totals if t is not None]
    assert totals[:len(numbers)] == numbers
    assert all(a >= b for a, b in zip(numbers, numbers[1:]))
