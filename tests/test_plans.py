"""Plan shape and invariance checks."""

from __future__ import annotations

import re

import pytest

from ledgerline.operators import metrics
from ledgerline.operators.slicing import SalesFilter, slice_sales
from ledgerline.sources.tables import read_order_lines


def _plan(df) -> str:
    """The formatted physical plan, with scan details untruncated."""
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dimension_filters_reach_the_scan(spark, small):
    s = slice_sales(read_order_lines(spark, small), SalesFilter("all_time", category="Home", country="India"))
    plan = _plan(metrics.revenue_kpis(s))
    assert "PushedFilters" in plan and "EqualTo(category,Home)" in plan and "EqualTo(country,India)" in plan
    assert "IsNotNull(order_date)" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(metrics.category_revenue(slice_sales(read_order_lines(spark, small))))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "category" in schema and "total_price" in schema and "customer_name" not in schema


ANALYTICS_JOBS = [
    "slice_sales", "range_totals", "revenue_kpis", "daily_revenue", "monthly_revenue", "weekday_revenue",
    "hourly_revenue", "category_revenue", "payment_revenue", "geography_analysis", "country_month_kpis",
    "monthly_category_revenue", "product_revenue", "product_stats", "top_products", "product_count",
    "product_name_revenue", "best_sellers", "category_ranking", "country_ranking", "customer_lifetime_value",
    "customer_recency", "customer_retention", "rfm_loyalty", "loyalty_summary", "retention_rate",
    "top_customers", "customer_segments", "frequency_segments", "revenue_forecast", "country_forecasts",
    "category_forecasts", "predictive_insights", "browse_page", "page_info", "search_sales", "filter_options",
    "duplicate_line_report", "approx_customer_counts", "approx_daily_customers", "approx_top_products",
    "request_kpis", "clean_upload_rows", "upload_ingest_summary", "resolve_upload_headers",
]


@pytest.mark.parametrize("name", ANALYTICS_JOBS)
def test_no_cross_joins(spark, small, name):
    from ledgerline import jobs

    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_request_kpis_shuffles_no_single_lines(spark, small):
    from ledgerline import jobs

    # Only sums and distinct ids per filter key are dealt anew, never lines by their date.
    assert not re.search(r"hashpartitioning\([^)]*order_date", _plan(jobs.request_kpis(spark, small)))
