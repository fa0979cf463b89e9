"""Headline KPIs, time trends and dimension rollups of a slice.

Each is one grouped aggregate: a partial aggregate runs map-side, so only one
row per key and task crosses the shuffle, however skewed the keys are.
Keyed rollups leave out rows whose key is null; totals keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum, money_text, ratio

# The flat profit assumption: there is no cost data, so profit is a fixed
# share of revenue.
PROFIT_MARGIN = 0.2


def revenue_kpis(s: DataFrame, margin: float = PROFIT_MARGIN) -> DataFrame:
    """One row: revenue, orders, customers, order value, basket size, profit.

    Orders and customers are exact distinct counts of non-null ids and names.
    Basket size sums quantity over lines that belong to an order. Ratios are
    0 without orders, and an empty slice gives zeros.
    """
    agg = s.agg(
        F.coalesce(exact_sum("total_price"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_name").alias("total_customers"),
        F.coalesce(
            exact_sum(F.when(F.col("order_id").isNotNull(), F.col("quantity"))), F.lit(0.0)
        ).alias("basket_quantity"),
    )
    return agg.select(
        "total_revenue",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_customers").cast("bigint").alias("total_customers"),
        F.coalesce(ratio("total_revenue", "total_orders"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(ratio("basket_quantity", "total_orders"), F.lit(0.0)).alias("avg_basket_size"),
        (F.col("total_revenue") * F.lit(margin)).alias("total_profit"),
        F.lit(margin * 100).alias("avg_profit_margin"),
    )


def daily_revenue(s: DataFrame) -> DataFrame:
    """Revenue per calendar day that has rows."""
    return (
        s.groupBy(F.col("order_date").cast("date").alias("date"))
        .agg(exact_sum("total_price").alias("revenue"))
    )


def _month_start(col: str = "order_date"):
    return F.trunc(F.col(col).cast("date"), "month")


def monthly_revenue(s: DataFrame) -> DataFrame:
    """Revenue per calendar month with rows, labelled yyyy-MM."""
    return (
        s.groupBy(_month_start().alias("m"))
        .agg(exact_sum("total_price").alias("revenue"))
        .select(F.date_format("m", "yyyy-MM").alias("month"), "revenue")
    )


def day_name(ts: Column) -> Column:
    """English day name of a timestamp, 'Monday' .. 'Sunday'."""
    return F.element_at(F.array(*[F.lit(d) for d in _DAY_NAMES]), F.dayofweek(ts))


def weekday_revenue(s: DataFrame) -> DataFrame:
    """Revenue per English day name ('Monday' .. 'Sunday')."""
    return (
        s.groupBy(F.dayofweek("order_date").alias("dow"))
        .agg(exact_sum("total_price").alias("revenue"))
        .select(
            F.element_at(
                F.array(*[F.lit(d) for d in _DAY_NAMES]), F.col("dow")
            ).alias("day"),
            "revenue",
        )
    )


# English day names in Spark's dayofweek order (1 = Sunday).
_DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def hourly_revenue(s: DataFrame) -> DataFrame:
    """Revenue and distinct orders per hour of day (0-23)."""
    return s.groupBy(F.hour("order_date").cast("int").alias("hour")).agg(
        exact_sum("total_price").alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def _keyed_revenue(s: DataFrame, key: str, name: str) -> DataFrame:
    return (
        s.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(name))
        .agg(exact_sum("total_price").alias("revenue"))
    )


def category_revenue(s: DataFrame) -> DataFrame:
    """Revenue per non-null category, spelled exactly."""
    return _keyed_revenue(s, "category", "name")


def payment_revenue(s: DataFrame) -> DataFrame:
    """Revenue per non-null payment method."""
    return _keyed_revenue(s, "payment_mode", "method")


def geography_analysis(s: DataFrame) -> DataFrame:
    """Revenue, distinct customers, distinct orders and order value per country."""
    return (
        s.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            exact_sum("total_price").alias("revenue"),
            F.count_distinct("customer_name").cast("bigint").alias("customers"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
        .withColumn("aov", ratio("revenue", "orders"))
    )


def country_month_kpis(s: DataFrame) -> DataFrame:
    """Geography figures per country and yyyy-MM month."""
    return (
        s.where(F.col("country").isNotNull())
        .groupBy("country", _month_start().alias("m"))
        .agg(
            exact_sum("total_price").alias("revenue"),
            F.count_distinct("customer_name").cast("bigint").alias("customers"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
        .select(
            "country",
            F.date_format("m", "yyyy-MM").alias("month"),
            "revenue",
            "customers",
            "orders",
            ratio("revenue", "orders").alias("aov"),
        )
    )


def monthly_category_revenue(s: DataFrame) -> DataFrame:
    """Revenue and distinct orders per yyyy-MM month and non-null category."""
    return (
        s.where(F.col("category").isNotNull())
        .groupBy(_month_start().alias("m"), "category")
        .agg(
            exact_sum("total_price").alias("revenue"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
        .select(F.date_format("m", "yyyy-MM").alias("month"), "category", "revenue", "orders")
    )


def summary_metrics(s: DataFrame, margin: float = PROFIT_MARGIN) -> DataFrame:
    """The report's six labelled figures as display text (Metric, Value)."""
    k = revenue_kpis(s, margin)
    pairs = [
        ("Total Revenue", money_text("total_revenue")),
        ("Total Orders", F.col("total_orders").cast("string")),
        ("Total Customers", F.col("total_customers").cast("string")),
        ("Average Order Value", money_text("avg_order_value")),
        ("Total Profit", money_text("total_profit")),
        ("Average Profit Margin", F.lit(f"{margin * 100:g}%")),
    ]
    entries = F.array(*[F.struct(F.lit(m).alias("Metric"), v.alias("Value")) for m, v in pairs])
    return k.select(F.inline(entries))


REVENUE_KPIS_SQL = """
WITH s AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL),
a AS (
  SELECT coalesce(sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE, 0.0) AS total_revenue,
         count(DISTINCT order_id)::BIGINT AS total_orders,
         count(DISTINCT customer_name)::BIGINT AS total_customers,
         coalesce(sum(CAST(quantity AS DECIMAL(18,4))) FILTER (WHERE order_id IS NOT NULL)::DOUBLE, 0.0) AS q
  FROM s)
SELECT total_revenue, total_orders, total_customers,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE total_revenue / total_orders END AS avg_order_value,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE q / total_orders END AS avg_basket_size,
       total_revenue * 0.2 AS total_profit,
       20.0 AS avg_profit_margin
FROM a
"""

DAILY_REVENUE_SQL = """
SELECT CAST(order_date AS DATE) AS date, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

WEEKDAY_REVENUE_SQL = """
SELECT dayname(order_date) AS day, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

HOURLY_REVENUE_SQL = """
SELECT CAST(hour(order_date) AS INTEGER) AS hour,
       sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_REVENUE_SQL = """
SELECT category AS name, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM order_lines WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1
"""

PAYMENT_REVENUE_SQL = """
SELECT payment_mode AS method, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue
FROM order_lines WHERE order_date IS NOT NULL AND payment_mode IS NOT NULL GROUP BY 1
"""

GEOGRAPHY_ANALYSIS_SQL = """
SELECT country, revenue, customers, orders,
       CASE WHEN orders = 0 THEN NULL ELSE revenue / orders END AS aov
FROM (
  SELECT country, sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue,
         count(DISTINCT customer_name)::BIGINT AS customers,
         count(DISTINCT order_id)::BIGINT AS orders
  FROM order_lines WHERE order_date IS NOT NULL AND country IS NOT NULL GROUP BY country)
"""

COUNTRY_MONTH_KPIS_SQL = """
SELECT country, month, revenue, customers, orders,
       CASE WHEN orders = 0 THEN NULL ELSE revenue / orders END AS aov
FROM (
  SELECT country, strftime(order_date, '%Y-%m') AS month,
         sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue,
         count(DISTINCT customer_name)::BIGINT AS customers,
         count(DISTINCT order_id)::BIGINT AS orders
  FROM order_lines WHERE order_date IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, category,
       sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders
FROM order_lines WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""

SUMMARY_METRICS_SQL = """
WITH k AS (""" + REVENUE_KPIS_SQL + """),
f AS (SELECT total_revenue, total_orders, total_customers, avg_order_value, total_profit FROM k)
SELECT 'Total Revenue' AS Metric,
       '₹' || CASE WHEN total_revenue < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(total_revenue)) AS Value FROM f
UNION ALL SELECT 'Total Orders', CAST(total_orders AS VARCHAR) FROM f
UNION ALL SELECT 'Total Customers', CAST(total_customers AS VARCHAR) FROM f
UNION ALL SELECT 'Average Order Value',
       '₹' || CASE WHEN avg_order_value < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(avg_order_value)) FROM f
UNION ALL SELECT 'Total Profit',
       '₹' || CASE WHEN total_profit < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(total_profit)) FROM f
UNION ALL SELECT 'Average Profit Margin', '20%'
"""
