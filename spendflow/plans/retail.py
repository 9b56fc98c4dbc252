"""Retail analytics over invoice lines: line costs, summary and per-invoice
statistics, and customer spend per time window with its rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.functions.columns import line_cost, window_columns
from spendflow.operators import rows, spend, stats
from spendflow.sources.tables import RETAIL_SCHEMA, read_table

RETAIL = "retail_lines"
RETAIL_COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]
SPEND_COLUMNS = ["CustomerID", "window_start", "window_end", "total_cost"]


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The invoice lines, all nine columns in their stated order."""
    return read_table(spark, root, RETAIL).select(*RETAIL_COLUMNS)


# ---------------------------------------------------------------- scans, rows

def retail_lines_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice line, values unchanged; names resolve without regard to case."""
    return lines(spark, root)


RETAIL_LINES_SCAN_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country, SourceFile
FROM retail_lines
"""


def retail_sql_projection(spark: SparkSession, root: str) -> DataFrame:
    """Invoice number, description and date selected through the SQL view
    ``retail_table``."""
    return rows.sql_select(spark, lines(spark, root), "retail_table",
                           ["InvoiceNo", "Description", "InvoiceDate"])


RETAIL_SQL_PROJECTION_SQL = "SELECT InvoiceNo, Description, InvoiceDate FROM retail_lines"


def line_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer, line cost and invoice date of each line."""
    return rows.with_line_cost(lines(spark, root))


LINE_COST_SQL = """
SELECT CustomerID, CAST(Quantity AS DOUBLE) * UnitPrice AS total_cost, InvoiceDate
FROM retail_lines
"""


def retail_drop_columns(spark: SparkSession, root: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """The lines without ``columns``; with none given they pass unchanged."""
    return rows.drop_columns(lines(spark, root), columns)


def retail_drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """The lines that hold no NULL in any column."""
    return rows.drop_incomplete(lines(spark, root))


RETAIL_DROP_NULL_ROWS_SQL = RETAIL_LINES_SCAN_SQL + """
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
  AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
  AND CustomerID IS NOT NULL AND Country IS NOT NULL AND SourceFile IS NOT NULL
"""


# ------------------------------------------------------------- whole-table stats

def stock_code_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-NULL stock codes."""
    return stats.non_null_count(lines(spark, root), "StockCode", "stock_count")


STOCK_CODE_COUNT_SQL = "SELECT count(StockCode) AS stock_count FROM retail_lines"


def stock_code_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct stock codes, compared byte for byte."""
    return stats.distinct_count(lines(spark, root), "StockCode", "stock_distinct")


STOCK_CODE_DISTINCT_SQL = "SELECT count(DISTINCT StockCode) AS stock_distinct FROM retail_lines"


def stock_code_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stock codes estimated at relative standard deviations 0.1, 0.02, 0.01."""
    return stats.approx_distinct(lines(spark, root), "StockCode", [
        ("approx_distinct_rsd_10", 0.1), ("approx_distinct_rsd_02", 0.02),
        ("approx_distinct_rsd_01", 0.01)])


def stock_code_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Stock code of the first and last line by date, invoice and code."""
    return stats.first_last(lines(spark, root), "StockCode",
                            ["InvoiceDate", "InvoiceNo", "StockCode"],
                            "first_stock_code", "last_stock_code")


STOCK_CODE_FIRST_LAST_SQL = """
SELECT
  (SELECT StockCode FROM retail_lines
   ORDER BY InvoiceDate ASC NULLS LAST, InvoiceNo ASC NULLS LAST, StockCode ASC NULLS LAST
   LIMIT 1) AS first_stock_code,
  (SELECT StockCode FROM retail_lines
   ORDER BY InvoiceDate DESC NULLS FIRST, InvoiceNo DESC NULLS FIRST, StockCode DESC NULLS FIRST
   LIMIT 1) AS last_stock_code
"""


def quantity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, average and mean of the line quantities."""
    return stats.quantity_totals(lines(spark, root))


QUANTITY_TOTALS_SQL = """
SELECT count(Quantity) AS total_transactions, CAST(sum(Quantity) AS BIGINT) AS total_purchases,
       avg(Quantity) AS avg_purchases, avg(Quantity) AS mean_purchases
FROM retail_lines
"""


def quantity_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Sum over count of the quantities beside their average and mean."""
    return stats.quantity_ratio(lines(spark, root))


QUANTITY_RATIO_SQL = """
SELECT CAST(sum(Quantity) AS DOUBLE) / nullif(count(Quantity), 0) AS purchases_per_transaction,
       avg(Quantity) AS avg_purchases, avg(Quantity) AS mean_purchases
FROM retail_lines
"""


def max_line_cost(spark: SparkSession, root: str) -> DataFrame:
    """The largest single line cost."""
    return stats.max_line_cost(lines(spark, root))


MAX_LINE_COST_SQL = "SELECT max(CAST(Quantity AS DOUBLE) * UnitPrice) AS max_line_cost FROM retail_lines"


def retail_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of stock code counts, quantity totals and the largest line cost."""
    return stats.batch_summary(lines(spark, root))


# -------------------------------------------------------------- grouped stats

def invoice_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (invoice, customer)."""
    return stats.rows_per_group(lines(spark, root), ["InvoiceNo", "CustomerID"])


INVOICE_CUSTOMER_ROWS_SQL = """
SELECT InvoiceNo, CustomerID, count(*) AS count FROM retail_lines GROUP BY InvoiceNo, CustomerID
"""


def invoice_quantity_count(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL quantities per invoice, once by function and once by SQL text."""
    df = lines(spark, root)
    return df.groupBy("InvoiceNo").agg(F.count("Quantity").alias("quant"),
                                       F.expr("count(Quantity)").alias("count_quantity"))


INVOICE_QUANTITY_COUNT_SQL = """
SELECT InvoiceNo, count(Quantity) AS quant, count(Quantity) AS count_quantity
FROM retail_lines GROUP BY InvoiceNo
"""


def invoice_avg_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Average quantity per invoice, given as a (column, function) pair."""
    return stats.grouped(lines(spark, root), ["InvoiceNo"],
                         [("Quantity", "avg", "avg_quantity")])


INVOICE_AVG_QUANTITY_SQL = "SELECT InvoiceNo, avg(Quantity) AS avg_quantity FROM retail_lines GROUP BY InvoiceNo"


def invoice_quantity_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Average and population standard deviation of quantity per invoice."""
    return stats.grouped(lines(spark, root), ["InvoiceNo"],
                         [("Quantity", "avg", "avg_quantity"),
                          ("Quantity", "stddev_pop", "stddev_pop_quantity")])


INVOICE_QUANTITY_STDDEV_SQL = """
SELECT InvoiceNo, avg(Quantity) AS avg_quantity, stddev_pop(Quantity) AS stddev_pop_quantity
FROM retail_lines GROUP BY InvoiceNo
"""


def invoice_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: rows, quantity count, average and population deviation."""
    return stats.invoice_statistics(lines(spark, root)).select(
        "InvoiceNo", "line_rows", "quantity_count", "avg_quantity", "stddev_pop_quantity")


INVOICE_STATISTICS_SQL = """
SELECT InvoiceNo, count(*) AS line_rows, count(Quantity) AS quantity_count,
       avg(Quantity) AS avg_quantity, stddev_pop(Quantity) AS stddev_pop_quantity
FROM retail_lines GROUP BY InvoiceNo
"""


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: rows, quantity count, sum, mean, deviation and total cost."""
    return stats.invoice_statistics(lines(spark, root))


INVOICE_SUMMARY_SQL = """
SELECT InvoiceNo, count(*) AS line_rows, count(Quantity) AS quantity_count,
       CAST(sum(Quantity) AS BIGINT) AS quantity_sum, avg(Quantity) AS avg_quantity,
       stddev_pop(Quantity) AS stddev_pop_quantity,
       sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS total_cost
FROM retail_lines GROUP BY InvoiceNo
"""


# --------------------------------------------------------------- time windows

def spend_per_window(df: DataFrame, duration: str) -> DataFrame:
    """Spend per customer per tumbling window of invoice date."""
    return spend.windowed_sum(df, ["CustomerID"], "InvoiceDate",
                              line_cost("Quantity", "UnitPrice"), duration)


def hourly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer per one-hour window."""
    return spend_per_window(lines(spark, root), "1 hour")


def ten_minute_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer per ten-minute window."""
    return spend_per_window(lines(spark, root), "10 minutes")


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer per UTC day."""
    return spend_per_window(lines(spark, root), "1 day")


def _spend_sql(seconds: int) -> str:
    us = seconds * 1_000_000
    return f"""
SELECT CustomerID,
       to_timestamp((epoch_us(InvoiceDate) // {us}) * {seconds}) AS window_start,
       to_timestamp((epoch_us(InvoiceDate) // {us}) * {seconds} + {seconds}) AS window_end,
       sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS total_cost
FROM retail_lines
WHERE InvoiceDate IS NOT NULL
GROUP BY 1, 2, 3
"""


HOURLY_SPEND_SQL = _spend_sql(3600)
TEN_MINUTE_SPEND_SQL = _spend_sql(600)
DAILY_SPEND_SQL = _spend_sql(86400)


def spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every customer-hour, highest spend first, NULL totals last."""
    return spend.rank(hourly_spend(spark, root), "total_cost",
                      tiebreak=["CustomerID", "window_start"])


SPEND_RANKING_SQL = HOURLY_SPEND_SQL


def top_customer_hours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` customer-hours with the highest spend."""
    return spend.rank(hourly_spend(spark, root), "total_cost",
                      tiebreak=["CustomerID", "window_start"], k=k)


TOP_CUSTOMER_HOURS_SQL = HOURLY_SPEND_SQL.rstrip() + """
ORDER BY total_cost DESC NULLS LAST, CustomerID ASC NULLS LAST, window_start
LIMIT 20
"""


def top_customers_by_spend(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total spend at any time."""
    df = lines(spark, root).where(F.col("CustomerID").isNotNull())
    totals = df.groupBy("CustomerID").agg(F.sum(line_cost()).alias("total_cost"))
    return spend.rank(totals, "total_cost", tiebreak=["CustomerID"], k=k)


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CustomerID, sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS total_cost
FROM retail_lines WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
ORDER BY total_cost DESC NULLS LAST, CustomerID
LIMIT 20
"""


def daily_stock_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rows, non-NULL stock codes, distinct codes and quantity."""
    df = lines(spark, root).where(F.col("InvoiceDate").isNotNull())
    agg = df.groupBy(F.window("InvoiceDate", "1 day").alias("window")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count("StockCode").alias("stock_count"),
        F.count_distinct("StockCode").alias("stock_distinct"),
        F.sum(F.col("Quantity").cast("long")).alias("quantity_sum"))
    return agg.select(*window_columns("window"), "line_rows", "stock_count",
                      "stock_distinct", "quantity_sum")


DAILY_STOCK_PROFILE_SQL = """
SELECT to_timestamp((epoch_us(InvoiceDate) // 86400000000) * 86400) AS window_start,
       to_timestamp((epoch_us(InvoiceDate) // 86400000000) * 86400 + 86400) AS window_end,
       count(*) AS line_rows, count(StockCode) AS stock_count,
       count(DISTINCT StockCode) AS stock_distinct,
       CAST(sum(Quantity) AS BIGINT) AS quantity_sum
FROM retail_lines WHERE InvoiceDate IS NOT NULL
GROUP BY 1, 2
"""


def stock_sketch_per_window(df: DataFrame, duration: str = "1 hour", rsd: float = 0.02) -> DataFrame:
    """Per window: line rows and a mergeable sketch of the stock codes."""
    agg = df.where(F.col("InvoiceDate").isNotNull()).groupBy(
        F.window("InvoiceDate", duration).alias("window")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.hll_sketch_agg("StockCode", stats.sketch_log_k(rsd)).alias("stock"))
    return agg.select(*window_columns("window"), "line_rows", "stock")


def estimated_stock(sketched: DataFrame) -> DataFrame:
    """``stock_sketch_per_window`` rows with the number of stock codes in place of the sketch."""
    return sketched.withColumn("stock", F.hll_sketch_estimate("stock")).withColumnRenamed("stock", "approx_distinct_stock")


def approx_distinct_stock_per_window(df: DataFrame, duration: str = "1 hour",
                                     rsd: float = 0.02) -> DataFrame:
    """Per window: line rows and the estimated number of distinct stock codes."""
    return estimated_stock(stock_sketch_per_window(df, duration, rsd))


def hourly_approx_distinct_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: line rows and distinct stock codes estimated at rsd 0.02."""
    return approx_distinct_stock_per_window(lines(spark, root))


QUANTITY_TOTALS_STREAM_SQL = """
SELECT count(Quantity) AS total_transactions, CAST(sum(Quantity) AS BIGINT) AS total_purchases,
       avg(Quantity) AS avg_purchases
FROM retail_lines
"""
