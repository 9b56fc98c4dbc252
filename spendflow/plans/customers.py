"""Customers and products: returns, catalogue, retention, segments, baskets and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.columns import micros
from spendflow.operators import sales
from spendflow.operators.asof_join import DAY_US
from spendflow.operators.baskets import association_rules
from spendflow.operators.recommend import recommend
from spendflow.operators.segments import segment
from spendflow.plans.retail import lines
from spendflow.sources.tables import read_table

_SALE = "Quantity > 0 AND UnitPrice > 0"


def returns_with_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product."""
    return sales.returns_with_purchase(lines(spark, root))


RETURNS_WITH_PURCHASE_SQL = f"""
WITH bought AS (
  SELECT CustomerID, upper(trim(StockCode)) AS product, InvoiceDate AS purchase_time, min(InvoiceNo) AS purchase_invoice
  FROM retail_lines WHERE {_SALE} AND CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL
  GROUP BY ALL
), returned AS (
  SELECT *, upper(trim(StockCode)) AS product FROM retail_lines WHERE InvoiceNo LIKE 'C%' AND Quantity < 0
)
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, r.InvoiceDate, r.Quantity, b.purchase_invoice, b.purchase_time,
       (epoch_us(r.InvoiceDate) - epoch_us(b.purchase_time)) / 86400e6 AS days_to_return
FROM returned r ASOF LEFT JOIN bought b
  ON r.CustomerID = b.CustomerID AND r.product = b.product AND r.InvoiceDate >= b.purchase_time
"""


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each product's usual description, latest price and selling period."""
    return sales.product_catalogue(lines(spark, root))


PRODUCT_CATALOGUE_SQL = f"""
WITH sold AS (
  SELECT upper(trim(StockCode)) AS product, trim(regexp_replace(upper(Description), ' +', ' ', 'g')) AS text, InvoiceDate, UnitPrice
  FROM retail_lines WHERE {_SALE} AND StockCode IS NOT NULL
), usual AS (
  SELECT product, text FROM (
    SELECT product, text, row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, text) AS place
    FROM sold WHERE text IS NOT NULL GROUP BY product, text
  ) WHERE place = 1
), latest AS (
  SELECT product, UnitPrice FROM (
    SELECT product, UnitPrice, row_number() OVER (PARTITION BY product ORDER BY InvoiceDate DESC, UnitPrice DESC) AS place
    FROM sold WHERE InvoiceDate IS NOT NULL
  ) WHERE place = 1
)
SELECT s.product AS StockCode, any_value(u.text) AS description, count(*) AS sale_lines,
       any_value(l.UnitPrice) AS latest_price, min(s.InvoiceDate) AS first_sold, max(s.InvoiceDate) AS last_sold
FROM sold s LEFT JOIN usual u ON s.product = u.product LEFT JOIN latest l ON s.product = l.product
GROUP BY s.product
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later one."""
    return sales.customer_retention(lines(spark, root))


CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM retail_lines WHERE {_SALE} AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), first AS (
  SELECT CustomerID, min(month) AS cohort_month FROM active GROUP BY CustomerID
), cohorts AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month
), months AS (
  SELECT cohort_month, cohort_customers,
         unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month
  FROM cohorts
), buyers AS (
  SELECT cohort_month, month, count(*) AS n FROM active JOIN first USING (CustomerID) GROUP BY ALL
)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.month) AS INTEGER) AS months_since, m.cohort_customers,
       coalesce(b.n, 0) AS active_customers, coalesce(b.n, 0) / m.cohort_customers AS retention
FROM months m LEFT JOIN buyers b ON b.cohort_month = m.cohort_month AND b.month = m.month
"""


def sales_by_country_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales, deductions, invoices, customers and products per country and month, with all totals."""
    return sales.sales_by_country_and_month(lines(spark, root))


SALES_BY_COUNTRY_AND_MONTH_SQL = """
WITH l AS (
  SELECT *, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, CAST(Quantity AS DOUBLE) * UnitPrice AS cost FROM retail_lines
)
SELECT grouping(Country) = 1 AS all_countries, Country AS country, grouping(month) = 1 AS all_months, month,
       coalesce(sum(cost) FILTER (cost > 0), 0) AS sales, coalesce(sum(cost) FILTER (cost < 0), 0) AS deductions,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers,
       count(DISTINCT upper(trim(StockCode))) AS products
FROM l GROUP BY CUBE (Country, month)
"""


def campaign_market_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales in every booked campaign's market while it ran, beside those of the four weeks before."""
    return sales.campaign_market_sales(lines(spark, root), read_table(spark, root, "ad_campaigns"))


CAMPAIGN_MARKET_SALES_SQL = f"""
WITH sold AS (
  SELECT Country, CAST(InvoiceDate AS DATE) AS day, CAST(Quantity AS DOUBLE) * UnitPrice AS cost
  FROM retail_lines WHERE {_SALE} AND InvoiceDate IS NOT NULL
), flight AS (
  SELECT campaignId, marketCountry, flightStart, least(coalesce(flightEnd, DATE '9999-12-31'), (SELECT max(day) FROM sold)) AS last
  FROM ad_campaigns
), sums AS (
  SELECT f.*, greatest(last - flightStart + 1, 0) AS days,
         (SELECT coalesce(sum(cost), 0) FROM sold WHERE Country = marketCountry AND day BETWEEN flightStart AND last) AS during,
         (SELECT coalesce(sum(cost), 0) FROM sold WHERE Country = marketCountry AND day BETWEEN flightStart - 28 AND flightStart - 1) / 28 AS before
  FROM flight f
), known AS (
  SELECT *, flightStart IS NOT NULL AND marketCountry IS NOT NULL AS known FROM sums
)
SELECT campaignId, marketCountry, CASE WHEN flightStart IS NOT NULL THEN days END AS flight_days,
       CASE WHEN known THEN during / nullif(days, 0) END AS daily_sales, CASE WHEN known THEN before END AS daily_sales_before,
       CASE WHEN known THEN during / nullif(days, 0) / nullif(before, 0) END AS sales_ratio
FROM known
"""


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments by how recently, how often and for how much each customer buys."""
    return segment(sales.customer_habits(lines(spark, root)), ["recency_days", "invoices", "spend"], k=5)


CUSTOMER_HABITS_SQL = f"""
WITH bought AS (
  SELECT * FROM retail_lines WHERE {_SALE} AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
)
SELECT CustomerID, (epoch_us((SELECT max(InvoiceDate) FROM bought)) - epoch_us(max(InvoiceDate))) / 86400e6 AS recency_days,
       count(DISTINCT InvoiceNo) AS invoices, sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS spend
FROM bought GROUP BY CustomerID
"""


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Who buys these products also buys that one: sets found in 1 % of all invoices."""
    sold = lines(spark, root).where(sales.is_sale() & F.col("StockCode").isNotNull())
    baskets = sold.groupBy("InvoiceNo").agg(F.collect_set(sales.product()).alias("products"))
    return association_rules(baskets, "products", percent=1)


def product_recommendations(spark: SparkSession, root: str, tested_days: int = 30) -> DataFrame:
    """Ten new products for each customer, and whether they bought them in the last days, which nothing is learned from."""
    bought = sales.customer_purchases(lines(spark, root)).where(F.col("StockCode").isNotNull()).select(
        "CustomerID", sales.product().alias("StockCode"), "InvoiceDate")
    latest = bought.agg(F.max(micros("InvoiceDate"))).first()[0]
    later = micros("InvoiceDate") >= F.lit(latest) - tested_days * DAY_US
    best = recommend(bought.where(~later), "CustomerID", "StockCode", k=10)
    later = bought.where(later).select("CustomerID", "StockCode", F.lit(True).alias("bought")).distinct()
    return best.join(later, ["CustomerID", "StockCode"], "left").select(
        "CustomerID", "StockCode", "rank", "score", F.coalesce("bought", F.lit(False)).alias("bought_later"))


def recommendation_quality(recommended: DataFrame) -> DataFrame:
    """One row: recommendations, those bought later, and their share."""
    hits = F.count_if("bought_later")
    return recommended.agg(F.count(F.lit(1)).alias("recommendations"), hits.alias("bought_later"), (hits / F.count(F.lit(1))).alias("share"))
