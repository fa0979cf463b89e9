"""Ready-to-run jobs: each reads the input tables from a folder of Parquet
files and returns the result DataFrame of one question, with the default
request (all dates, no dimension filter) unless stated.

These are the entry points a scheduler calls; the operators they wrap take
DataFrames and parameters and are the API for anything custom.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    approximate,
    baskets,
    browse,
    cohorts,
    customers,
    drivers,
    forecast,
    intake,
    learned_forecast,
    metrics,
    name_typos,
    products,
    slicing,
)
from ledgerline.operators.slicing import SalesFilter
from ledgerline.plans import reports
from ledgerline.plans import requests as request_plans
from ledgerline.schema import SALES_SCHEMA
from ledgerline.session import configure, run_dir
from ledgerline.sources.csv_files import export_sales_csv
from ledgerline.sources.store import read_snapshot, write_snapshot
from ledgerline.sources.tables import read_order_lines, read_table
from ledgerline.streaming import aggregates as running
from ledgerline.streaming.sources import read_stream

# Clock used by the jobs that need "now": the close of the upload window
# after the stored history. Pass another ``as_of`` to the operators to move it.
DEFAULT_AS_OF = datetime(2025, 1, 31, 0, 0, 0)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_order_lines(spark, folder)


def _default_slice(spark: SparkSession, folder: str, flt: SalesFilter | None = None):
    sales = _sales(spark, folder)
    return sales, slicing.slice_sales(sales, flt)


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _default_slice(spark, folder)[1]


def imputed_slice(spark: SparkSession, folder: str) -> DataFrame:
    return slicing.imputed_slice(_sales(spark, folder), DEFAULT_AS_OF)


def range_totals(spark: SparkSession, folder: str) -> DataFrame:
    return slicing.range_totals(_sales(spark, folder))


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_kpis(_default_slice(spark, folder)[1])


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_revenue(_default_slice(spark, folder)[1])


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue(_default_slice(spark, folder)[1])


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weekday_revenue(_default_slice(spark, folder)[1])


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_revenue(_default_slice(spark, folder)[1])


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_revenue(_default_slice(spark, folder)[1])


def payment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_revenue(_default_slice(spark, folder)[1])


def geography_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.geography_analysis(_default_slice(spark, folder)[1])


def country_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.country_month_kpis(_default_slice(spark, folder)[1])


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_category_revenue(_default_slice(spark, folder)[1])


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = _default_slice(spark, folder)[1]
    if s.isEmpty():
        raise ValueError("the slice is empty; there is no summary to show")
    return metrics.summary_metrics(s)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue(_default_slice(spark, folder)[1])


def product_stats(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_stats(_default_slice(spark, folder)[1])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products(_default_slice(spark, folder)[1])


def product_count(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_count(_default_slice(spark, folder)[1])


def product_name_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_name_revenue(_default_slice(spark, folder)[1])


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return products.best_sellers(_default_slice(spark, folder)[1])


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_ranking(_default_slice(spark, folder)[1])


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return products.country_ranking(_default_slice(spark, folder)[1])


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(_default_slice(spark, folder)[1])


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.customer_recency(s, sales)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.customer_retention(s, sales)


def rfm_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.rfm_loyalty(s, sales)


def loyalty_summary(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.loyalty_summary(s, sales)


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.retention_rate(s, sales)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return customers.top_customers(s, sales)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(_default_slice(spark, folder)[1])


def frequency_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.frequency_segments(_default_slice(spark, folder)[1])


def customer_recency_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_recency_as_of(_default_slice(spark, folder)[1], DEFAULT_AS_OF)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(_default_slice(spark, folder)[1])


def flat_baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.flat_baseline_forecast(_default_slice(spark, folder)[1])


def country_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecasts_by(_default_slice(spark, folder)[1], "country")


def category_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecasts_by(_default_slice(spark, folder)[1], "category")


def predictive_insights(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.predictive_insights(_default_slice(spark, folder)[1])


def _uploads(spark: SparkSession, folder: str):
    configure(spark)
    return (
        read_table(spark, folder, "upload_files"),
        read_table(spark, folder, "upload_rows"),
        read_table(spark, folder, "header_aliases"),
    )


def audit_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return intake.audit_upload_files(_uploads(spark, folder)[0])


def resolve_upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    files, _, aliases = _uploads(spark, folder)
    return intake.resolve_upload_headers(files, aliases)


def upload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Why each rejected upload failed, for its sender."""
    files, _, aliases = _uploads(spark, folder)
    return intake.upload_rejections(files, aliases)


def clean_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return intake.clean_upload_rows(*_uploads(spark, folder))


def upload_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return intake.upload_ingest_summary(*_uploads(spark, folder))


def browse_page(spark: SparkSession, folder: str) -> DataFrame:
    return browse.browse_page(_sales(spark, folder))


def page_info(spark: SparkSession, folder: str) -> DataFrame:
    return browse.page_info(_sales(spark, folder))


def search_sales(spark: SparkSession, folder: str) -> DataFrame:
    return browse.search_sales(_sales(spark, folder), read_table(spark, folder, "search_terms"))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return browse.filter_options(_sales(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return browse.duplicate_line_report(_sales(spark, folder))


def approx_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_customer_counts(_default_slice(spark, folder)[1])


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_daily_customers(_default_slice(spark, folder)[1])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_products(_default_slice(spark, folder)[1])


def request_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return request_plans.request_kpis(read_table(spark, folder, "slice_requests"), _sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(_default_slice(spark, folder)[1])


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_directory(_default_slice(spark, folder)[1])


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(_default_slice(spark, folder)[1])


def customer_name_typos(spark: SparkSession, folder: str) -> DataFrame:
    return name_typos.customer_name_typos(_default_slice(spark, folder)[1])


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.revenue_change_drivers(_default_slice(spark, folder)[1])


def dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.as_records(reports.dashboard(_default_slice(spark, folder)[1]))


def customer_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    sales, s = _default_slice(spark, folder)
    return reports.as_records(reports.customer_analysis(s, sales))


def product_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.as_records(reports.product_analysis(_default_slice(spark, folder)[1]))


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's figures; its two tables are written beside each other as CSV."""
    report = reports.executive_report(_default_slice(spark, folder)[1])
    reports.write_tables(report, run_dir(spark, "executive-report"))
    return report["figures"]


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _default_slice(spark, folder)[1]
    return reports.export_report(s, run_dir(spark, "export-report"))


def export_slice_csv(spark: SparkSession, folder: str) -> DataFrame:
    s = _default_slice(spark, folder)[1]
    return export_sales_csv(s, run_dir(spark, "export-csv"))


def snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    path = write_snapshot(_sales(spark, folder), run_dir(spark, "snapshots"), DEFAULT_AS_OF)
    return read_snapshot(spark, path)


def learned_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learned_forecast.learned_revenue_forecast(_default_slice(spark, folder)[1])


def _running(spark: SparkSession, folder: str, build, purpose: str) -> DataFrame:
    configure(spark)
    rows = read_stream(spark, folder, SALES_SCHEMA, name="order_lines")
    return running.run_figure(build(rows), run_dir(spark, purpose))


def streaming_revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.revenue_kpis, "stream-kpis")


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.daily_revenue, "stream-daily")


def streaming_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.hourly_revenue, "stream-hourly")


def streaming_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.customer_profile, "stream-customers")


def streaming_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.country_revenue, "stream-countries")


def streaming_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, running.monthly_growth, "stream-growth")
