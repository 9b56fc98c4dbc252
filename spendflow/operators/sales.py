"""Sales among the invoice lines, and what they tell about products and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.columns import line_cost, micros, seconds_between, utc_day
from spendflow.operators.asof_join import latest_before

SECONDS_A_DAY = 86_400


def product(code: str = "StockCode") -> Column:
    """The product a code names: case and spaces at either end don't matter."""
    return F.upper(F.trim(F.col(code)))


def is_sale() -> Column:
    """True for lines that sell something: units and price are above 0."""
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def returns_with_purchase(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the
    same product and the days between them; NULLs where there is none."""
    returns = lines.where(F.startswith("InvoiceNo", F.lit("C")) & (F.col("Quantity") < 0)).select(
        "InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", product().alias("product"))
    bought = lines.where(is_sale()).select(
        "CustomerID", product().alias("product"), F.col("InvoiceDate").alias("purchase_time"),
        F.col("InvoiceNo").alias("purchase_invoice"))
    found = latest_before(returns, bought, ["CustomerID", "product"], "InvoiceDate", "purchase_time", "purchase_invoice")
    days = seconds_between("purchase_time", "InvoiceDate") / F.lit(float(SECONDS_A_DAY))
    return found.select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity",
                        "purchase_invoice", "purchase_time", days.alias("days_to_return"))


def product_catalogue(lines: DataFrame) -> DataFrame:
    """One row per product sold: lines, usual description, latest price and selling period.

    Lines are first counted per product and description, so the most frequent
    one is found among counts, and no product's lines ever meet in one place.
    """
    text = F.trim(F.regexp_replace(F.upper("Description"), " +", " "))
    dated = F.when(F.col("InvoiceDate").isNotNull(), F.struct("InvoiceDate", "UnitPrice"))
    spelled = lines.where(is_sale() & F.col("StockCode").isNotNull()).groupBy(
        product().alias("product"), text.alias("text")).agg(
        F.count(F.lit(1)).alias("lines"), F.max(dated).alias("latest"), F.min("InvoiceDate").alias("first_sold"))
    usual = F.when(F.col("text").isNotNull(), F.struct((-F.col("lines")).alias("rank"), "text"))
    return spelled.groupBy(F.col("product").alias("StockCode")).agg(
        F.min(usual)["text"].alias("description"), F.sum("lines").alias("sale_lines"),
        F.max("latest")["UnitPrice"].alias("latest_price"), F.min("first_sold").alias("first_sold"),
        F.max("latest")["InvoiceDate"].alias("last_sold"))


def customer_purchases(lines: DataFrame) -> DataFrame:
    """Sales to known customers at a known time."""
    return lines.where(is_sale() & F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())


def customer_retention(lines: DataFrame) -> DataFrame:
    """For each month of first purchases, how many of its customers buy in every month since.

    Months without buyers are included, up to the month of the latest purchase.
    """
    month = F.trunc("InvoiceDate", "month")
    active = customer_purchases(lines).select("CustomerID", month.alias("month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "CustomerID").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # From here on there is one row per pair of months at most.
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    months = F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int")))
    grid = counts.where("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"), months.alias("months_since"))
    buyers = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", buyers.alias("active_customers"),
        (buyers / F.col("cohort_customers")).alias("retention"))


def customer_habits(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, counted from the latest of all, invoices and spend."""
    bought = customer_purchases(lines)
    latest = bought.agg(F.max(micros("InvoiceDate"))).first()[0]
    days = (F.lit(latest) - F.max(micros("InvoiceDate"))) / F.lit(SECONDS_A_DAY * 1e6)
    return bought.groupBy("CustomerID").agg(
        days.alias("recency_days"), F.countDistinct("InvoiceNo").alias("invoices"), F.sum(line_cost()).alias("spend"))


def sales_by_country_and_month(lines: DataFrame) -> DataFrame:
    """Sales, deductions and distinct invoices, customers and products per country and UTC month, with all totals.

    Every value that is to be counted is first reduced to one row per country
    and month. Only what is left is repeated for the totals, so a country with
    most of the lines costs no more than its distinct values.
    """
    country, month = F.col("Country").alias("country"), F.trunc(utc_day("InvoiceDate"), "month").alias("month")
    cost = line_cost()
    sums = lines.groupBy(country, month).agg(
        F.sum(F.when(cost > 0, cost)).alias("sales"), F.sum(F.when(cost < 0, cost)).alias("deductions"))
    counted = {"invoices": F.col("InvoiceNo"), "customers": F.col("CustomerID").cast("string"), "products": product()}
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in counted.items()]))
    seen = lines.select(country, month, values.alias("one")).select("country", "month", "one.*").where("value IS NOT NULL").distinct()

    totals = [F.grouping("country").cast("boolean").alias("all_countries"), F.grouping("month").cast("boolean").alias("all_months")]
    keys = ["all_countries", "country", "all_months", "month"]
    sums = sums.cube("country", "month").agg(*totals, *[F.sum(c).alias(c) for c in ("sales", "deductions")])
    each = [["kind", "value", *group] for group in (["country", "month"], ["country"], ["month"], [])]
    once = seen.groupingSets([[F.col(c) for c in group] for group in each], "kind", "value", "country", "month").agg(*totals)
    counts = once.groupBy(*keys).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in counted])
    # Both parts have one row per group, and NULL countries and months are groups too, so they are stacked, not joined.
    return sums.unionByName(counts, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("sales", "deductions")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])


def campaign_market_sales(lines: DataFrame, campaigns: DataFrame, days_before: int = 28) -> DataFrame:
    """Daily sales in each campaign's market on the days of its flight, beside those of the days before it.

    Sales are first summed per country and UTC day, so the join with the
    campaigns never meets single lines. The flight ends with the latest sale
    of any country if it is booked for longer or without an end.
    """
    daily = lines.where(is_sale() & F.col("InvoiceDate").isNotNull()).groupBy(
        F.col("Country").alias("__country"), utc_day("InvoiceDate").alias("__day")).agg(F.sum(line_cost()).alias("__sales"))
    latest = F.lit(daily.agg(F.max("__day")).first()[0]).cast("date")
    end = F.when(latest.isNotNull(), F.least("flightEnd", latest))
    booked = campaigns.select("campaignId", "marketCountry", "flightStart", end.alias("__end"))
    length = F.greatest(F.datediff("__end", "flightStart") + 1, F.lit(0))
    booked = booked.withColumn("flight_days", F.when(F.col("flightStart").isNotNull(), length))
    reach = F.col("__day").between(F.date_sub("flightStart", days_before), F.greatest("__end", "flightStart"))
    near = (F.col("marketCountry") == F.col("__country")) & reach
    during = F.col("__day").between(F.col("flightStart"), F.col("__end"))
    known = F.col("flightStart").isNotNull() & F.col("marketCountry").isNotNull()
    sums = booked.join(daily, near, "left").groupBy("campaignId", "marketCountry", "flightStart", "flight_days").agg(
        F.coalesce(F.sum(F.when(during, F.col("__sales"))), F.lit(0.0)).alias("__during"),
        F.coalesce(F.sum(F.when(F.col("__day") < F.col("flightStart"), F.col("__sales"))), F.lit(0.0)).alias("__before"))
    result = sums.select(
        "campaignId", "marketCountry", "flight_days",
        F.when(known, F.try_divide("__during", F.col("flight_days"))).alias("daily_sales"),
        F.when(known, F.col("__before") / F.lit(float(days_before))).alias("daily_sales_before"))
    return result.withColumn("sales_ratio", F.try_divide("daily_sales", "daily_sales_before"))
