"""Result bundles for the dashboard, customer, product and report pages.

A bundle is a dict of named DataFrames, one per part of the page. To ship a
bundle as one dataset, :func:`as_records` turns it into rows of
(section, position, record) where record is the part's row as JSON: every
part stays distributed, and no list of customers or days is ever gathered
into one row. Intermediates that several parts read (the fused revenue
rollups, the customer table) are built once and written to the checkpoint
folder, so the slice is not scanned again for each of those parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ratio
from ledgerline.functions.money import sum_of_parts, sum_parts
from ledgerline.operators import customers, forecast, metrics, products
from ledgerline.operators.ranking import first_k
from ledgerline.schema import SALES_COLUMNS
from ledgerline.session import materialize
from ledgerline.sources.csv_files import write_csv


def as_records(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack a bundle's parts into (section, position, record) rows."""
    out = None
    for i, (name, df) in enumerate(parts.items()):
        rec = df.select(
            F.lit(name).alias("section"),
            F.lit(i).alias("position"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("record"),
        )
        out = rec if out is None else out.unionByName(rec)
    return out


# Dashboard parts that are plain revenue sums per key, and each part's key.
_SUM_PARTS = {
    "trends_daily": lambda: F.date_format("order_date", "yyyy-MM-dd"),
    "trends_monthly": lambda: F.date_format("order_date", "yyyy-MM"),
    "trends_weekly": lambda: metrics.day_name(F.col("order_date")),
    "category_analysis": lambda: F.col("category"),
    "payment_methods": lambda: F.col("payment_mode"),
}


def revenue_rollups(s: DataFrame) -> DataFrame:
    """Revenue per key for several rollups in one pass: (part, key, revenue).

    Rows are summed per day, category and payment method first. Only these sums
    are expanded once per rollup, so one scan and small shuffles serve all of
    them. Null keys are left out.
    """
    units, large = sum_parts("total_price")
    day = F.col("order_date").cast("date").alias("order_date")
    sums = s.groupBy(day, "category", "payment_mode").agg(units.alias("units"), large.alias("large"))
    keys = F.array(*[F.struct(F.lit(p).alias("part"), k().alias("key")) for p, k in _SUM_PARTS.items()])
    return (
        sums.select(F.inline(keys), "units", "large")
        .where(F.col("key").isNotNull())
        .groupBy("part", "key")
        .agg(sum_of_parts(F.sum("units"), F.sum("large")).alias("revenue"))
    )


def dashboard(s: DataFrame, profile: DataFrame | None = None) -> dict[str, DataFrame]:
    """The dashboard response for one slice, whose ``customer_profile`` can be given.

    The five plain rollups come from one fused aggregate and the customer
    parts from one customer table; both are small and written once to the
    checkpoint folder, then split into parts.
    """
    sums = materialize(revenue_rollups(s))

    def part(name: str, key: str, key_type: str = "string") -> DataFrame:
        return sums.where(F.col("part") == name).select(
            F.col("key").cast(key_type).alias(key), "revenue"
        )

    monthly = sums.where(F.col("part") == "trends_monthly").select(F.col("key").alias("m"), "revenue")
    fc = forecast.forecast_of(forecast.last_two_of(monthly))
    growth = fc.select("growth_rate").scalar()
    months = fc.select("months").scalar()
    summary = (
        F.when(months < 2, F.lit("Under two months of sales: the forecast applies a 5% baseline growth."))
        .when(growth >= 0, F.format_string("Revenue is expected to grow by %.1f%% next month.", growth))
        .otherwise(F.format_string("Revenue is expected to decrease by %.1f%% next month.", F.abs(growth)))
    )
    profile = materialize(customers.customer_profile(s)) if profile is None else profile
    clv = profile.select(
        "customer_name",
        F.col("total_spent").alias("lifetime_value"),
        F.col("order_count").alias("orders"),
        F.col("first_purchase").alias("first_order"),
        F.col("last_purchase").alias("last_order"),
        ratio("total_spent", "order_count").alias("avg_order"),
    )
    return {
        "revenue_metrics": metrics.revenue_kpis(s).withColumn("growth_rate", growth),
        "trends_daily": part("trends_daily", "date", "date"),
        "trends_monthly": part("trends_monthly", "month"),
        "trends_weekly": part("trends_weekly", "day"),
        "trends_hourly": metrics.hourly_revenue(s),
        "category_analysis": part("category_analysis", "name"),
        "geography_analysis": metrics.geography_analysis(s),
        "product_analysis": products.product_revenue(s),
        "payment_methods": part("payment_methods", "method"),
        "clv_table": clv,
        "customer_segments": customers.segments_of(profile),
        "predictive": fc.select(
            "confidence_score", "growth_rate", "forecast_revenue", summary.alias("summary")
        ),
    }


def customer_analysis(s: DataFrame, sales: DataFrame, profile: DataFrame | None = None) -> dict[str, DataFrame]:
    """The customer page: count, top ten, retention and loyalty metrics, segments.

    The customers' profile, unless given, and their scores (one row per customer)
    are built once and written to the checkpoint folder; every part is a small read.
    """
    profile = materialize(customers.customer_profile(s)) if profile is None else profile
    scores = materialize(customers.customer_scores(s, sales, profile))
    retention = customers.retention_of(scores)
    loyalty = customers.loyalty_of(scores)
    figures = retention.select(
        "repeat_customers",
        "retention_rate",
        loyalty.select("loyalty_index").scalar().alias("loyalty_index"),
        loyalty.select("avg_customer_value").scalar().alias("avg_customer_value"),
    )
    return {
        "total_customers": retention.select("total_customers"),
        "top_customers": customers.top_of(scores),
        "metrics": figures,
        "segments": customers.segments_of(scores),
    }


def product_analysis(s: DataFrame) -> dict[str, DataFrame]:
    """The product page: count, top ten, category revenue and country ranking."""
    return {
        "total_products": products.product_count(s),
        "top_products": products.top_products(s),
        "category_summary": metrics.category_revenue(s),
        "geography": products.country_ranking(s).select("country", "revenue"),
    }


def _require_rows(s: DataFrame) -> None:
    if s.isEmpty():
        raise ValueError("the slice is empty; there is nothing to report")


def executive_report(s: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The executive report's figures, its top products and its category table.

    An empty slice is an error.
    """
    _require_rows(s)
    top = first_k(
        products.product_revenue(s),
        [F.desc("total_revenue"), F.asc("product_name"), F.asc("category")],
        k,
    ).select("rank", "product_name", "category", F.col("total_revenue").alias("revenue"))
    ranked = products.category_ranking(s)
    first = top.where(F.col("rank") == 1)
    kpis = metrics.revenue_kpis(s)
    figures = kpis.select(
        "total_revenue",
        "total_orders",
        "avg_order_value",
        first.select("product_name").scalar().alias("top_product"),
        first.select("category").scalar().alias("top_product_category"),
        ranked.where(F.col("rank") == 1).select("category").scalar().alias("top_category"),
    )
    return {"figures": figures, "top_products": top, "categories": ranked}


def write_tables(report: dict[str, DataFrame], folder: str) -> None:
    """Write the executive report's top products and ranked categories as CSV under ``folder``."""
    for name in ("top_products", "categories"):
        write_csv(report[name].orderBy("rank").coalesce(1), f"{folder}/{name}")


# Names of the four export datasets, in the order they are written.
EXPORT_DATASETS = ("Summary", "Sales Data", "Category Analysis", "Geography Analysis")


def export_report(s: DataFrame, folder: str) -> DataFrame:
    """Write the four-part analysis export of a slice under ``folder``.

    Each dataset is a CSV folder named after it (blanks become '_'). Returns
    one row per dataset with the rows written, counted from the output.
    An empty slice is an error and writes nothing.
    """
    _require_rows(s)
    geo = metrics.geography_analysis(s).select(
        "country",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("total_customers"),
        F.col("aov").alias("avg_order_value"),
    )
    cat = metrics.category_revenue(s).select(
        F.col("name").alias("Category"), F.col("revenue").alias("Total Revenue")
    )
    tables = {
        "Summary": metrics.summary_metrics(s),
        "Sales Data": s.select(*SALES_COLUMNS),
        "Category Analysis": cat,
        "Geography Analysis": geo,
    }
    spark = s.sparkSession
    written = []
    for name in EXPORT_DATASETS:
        path = f"{folder.rstrip('/')}/{name.replace(' ', '_')}"
        write_csv(tables[name], path)
        n = spark.read.options(header="true", multiLine="true", escape='"').csv(path).count()
        written.append((name, n))
    return spark.createDataFrame(written, "dataset string, rows bigint")


EXECUTIVE_REPORT_SQL = """
WITH s AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL),
k AS (SELECT sum(CAST(total_price AS DECIMAL(18,4)))::DOUBLE AS total_revenue,
             count(DISTINCT order_id)::BIGINT AS total_orders FROM s),
p AS (SELECT product_name, category, sum(CAST(total_price AS DECIMAL(18,4))) AS r FROM s
      WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
      ORDER BY r DESC, product_name, category LIMIT 1),
c AS (SELECT category, sum(CAST(total_price AS DECIMAL(18,4))) AS r FROM s
      WHERE category IS NOT NULL GROUP BY 1 ORDER BY r DESC, category LIMIT 1)
SELECT total_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE total_revenue / total_orders END AS avg_order_value,
       (SELECT product_name FROM p) AS top_product,
       (SELECT category FROM p) AS top_product_category,
       (SELECT category FROM c) AS top_category
FROM k
"""

EXPORT_REPORT_SQL = """
WITH s AS (SELECT * FROM order_lines WHERE order_date IS NOT NULL)
SELECT 'Summary' AS dataset, 6::BIGINT AS rows
UNION ALL SELECT 'Sales Data', count(*)::BIGINT FROM s
UNION ALL SELECT 'Category Analysis', count(DISTINCT category)::BIGINT FROM s
UNION ALL SELECT 'Geography Analysis', count(DISTINCT country)::BIGINT FROM s
"""
