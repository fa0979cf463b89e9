"""Bounded-memory estimates for very large stores.

Distinct counts use theta sketches (``theta_sketch_agg``), which keep the
smallest hashes of a group's values. Up to ``2 ** lg_k`` distinct values a
sketch holds them all and its count is exact; beyond that its size stays the
same and the relative standard error is about 1 / sqrt(2 ** lg_k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import exact_sum
from ledgerline.operators.products import product_revenue
from ledgerline.operators.ranking import first_k

# About 0.4% standard error; exact up to 65,536 distinct values.
COUNTRY_LG_K = 16
# About 0.8% standard error; exact up to 16,384 distinct values.
DAILY_LG_K = 14


def _estimate(col: str, lg_k: int):
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_k)).cast("bigint")


def approx_customer_counts(s: DataFrame, lg_k: int = COUNTRY_LG_K) -> DataFrame:
    """Per country: exact revenue, estimated distinct customers and orders."""
    return (
        s.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            exact_sum("total_price").alias("revenue"),
            _estimate("customer_name", lg_k).alias("est_customers"),
            _estimate("order_id", lg_k).alias("est_orders"),
        )
    )


def approx_daily_customers(s: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Per calendar date: estimated distinct customers and the exact row count."""
    return (
        s.where(F.col("customer_name").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("date"))
        .agg(
            _estimate("customer_name", lg_k).alias("est_customers"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )


def approx_top_products(s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, in one aggregation pass.

    Per-product revenue is a hash aggregate whose memory is bounded by the
    number of products (it spills beyond that), and the top ``k`` cut keeps
    ``k`` rows per task. The sums are exact, which is within any error bound.
    """
    ranked = first_k(
        product_revenue(s).where(F.col("total_revenue") >= 0),
        [F.desc("total_revenue"), F.asc("product_name"), F.asc("category")],
        k,
    )
    return ranked.select("rank", "product_name", "category", F.col("total_revenue").alias("est_revenue"))
