"""Hand-checked answers over a small table of edge cases.

The table below is made up for the test: one order spans two lines, one line
has no order id, one has no date, countries differ only in case, and dates
sit on range boundaries.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import  metrics
from ledgerline.operators.slicing import SalesFilter, slice_sales
from tests.conftest import sales_frame

EDGE_ROWS = """order_id,order_date,customer_name,product_name,category,quantity,unit_price,total_price,country,payment_mode
E01,2023-12-20 09:00:00,c1,Desk,Home,1,50000,50000,India,UPI
E02,2024-01-10 10:00:00,c2,Pen,Office,2,50,100,India,Cash
E02,2024-01-10 10:00:00,c2,Ink,Office,1,200,200,India,Cash
E03,2024-01-31 23:00:00,c2,Pen,Office,10,50,500,india,Cash
E04,2024-03-01 08:00:00,c3,Pen,Home,1,100,100,USA,UPI
E05,2024-03-05 08:00:00,c3,Pen,Home,1,100,100,USA,UPI
E06,2024-03-08 11:59:59,c3,Ink,Office,1,100,100,USA,UPI
E07,2024-03-08 12:00:00,c3,Ink,Office,1,100,100,USA,UPI
E08,2024-03-10 23:00:00,c3,Ink,Office,1,100,100,USA,UPI
,2024-03-12 00:00:00,c4,Pen,Office,3,50,150,UK,Cash
E09,2024-03-14 06:00:00,c5,Lamp,Home,1,250,250,India,Cash
E10,2024-03-15 12:00:00,c1,Lamp,,0.5,200,100,India,
E11,,c6,Desk,Home,1,900,900,UK,Cash
"""


@pytest.fixture(scope="module")
def sales(spark):
    return sales_frame(spark, EDGE_ROWS).cache()


def _rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_kpis(sales):
    s = slice_sales(sales)
    k = metrics.revenue_kpis(s).first()
    assert s.count() == 12
    assert k.total_revenue == 51800 and k.total_orders == 10 and k.total_customers == 5
    assert k.avg_order_value == pytest.approx(5180)
    assert k.avg_basket_size == pytest.approx(2.05)
    assert k.total_profit == pytest.approx(10360) and k.avg_profit_margin == 20.0


@pytest.mark.parametrize(
    "flt, rows, revenue",
    [
        (SalesFilter("last_7_days"), 5, 700.0),
        (SalesFilter("last_7_days", country="USA"), 4, 400.0),
        (SalesFilter("last_30_days"), 8, 1000.0),
        (SalesFilter("this_month"), 8, 1000.0),
        (SalesFilter("last_month"), 0, 0.0),
        (SalesFilter("this_year"), 11, 1800.0),
        (SalesFilter("last_year"), 1, 50000.0),
    ],
)
def test_ranges_follow_the_filtered_anchor(sales, flt, rows, revenue):
    s = slice_sales(sales, flt)
    assert s.count() == rows
    assert metrics.revenue_kpis(s).first().total_revenue == revenue


def test_last_7_days_boundary(sales):
    ids = {r.order_id for r in slice_sales(sales, SalesFilter("last_7_days")).collect()}
    assert "E07" in ids and "E06" not in ids


def test_unknown_range_is_an_error():
    with pytest.raises(ValueError):
        SalesFilter("Last_7_Days")
    assert SalesFilter(None).date_range == "all_time"
    assert SalesFilter("all_time", category="all", country=None, brand="Pen").dimensions() == {"product_name": "Pen"}


def test_weekday_and_hourly_add_up(sales):
    s = slice_sales(sales)
    total = metrics.revenue_kpis(s).first().total_revenue
    assert sum(r.revenue for r in metrics.weekday_revenue(s).collect()) == pytest.approx(total)
    assert sum(r.revenue for r in metrics.hourly_revenue(s).collect()) == pytest.approx(total)
    assert sum(r.revenue for r in metrics.daily_revenue(s).collect()) == pytest.approx(total)
    days = {r.day for r in metrics.weekday_revenue(s).collect()}
    assert days <= {"Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"}


def test_summary_metrics_text(sales):
    rows = dict(metrics.summary_metrics(slice_sales(sales)).select("Metric", "Value").collect())
    assert rows["Total Revenue"] == "₹51,800.00"
    assert rows["Total Orders"] == "10"
    assert rows["Average Profit Margin"] == "20%"
    neg = metrics.summary_metrics(slice_sales(sales).withColumn("total_price", F.lit(-1234.5)))
    assert dict(neg.collect())["Total Revenue"] == "₹-14,814.00"


def test_range_totals(sales):
    from ledgerline.operators.slicing import range_totals

    got = {r.date_range: (r.rows, r.revenue, r.orders) for r in range_totals(sales).collect()}
    assert got == {
        "all_time": (12, 51800.0, 10),
        "last_7_days": (5, 700.0, 4),
        "last_30_days": (8, 1000.0, 7),
        "this_month": (8, 1000.0, 7),
        "last_month": (0, 0.0, 0),
        "this_year": (11, 1800.0, 9),
        "last_year": (1, 50000.0, 1),
    }


def test_request_kpis(spark, sales):
    from datetime import datetime

    from ledgerline.plans.requests import request_kpis

    # Logged requests made up for the test, including invalid range names.
    reqs = spark.createDataFrame(
        [
            (1, datetime(2024, 4, 1), "dashboard", None, None, None, None),
            (2, datetime(2024, 4, 1), "dashboard", "last_7_days", "all", "USA", "all"),
            (3, datetime(2024, 4, 1), "dashboard", "Last_7_Days", None, None, None),
            (4, datetime(2024, 4, 1), "dashboard", " this_month", None, None, None),
            (5, datetime(2024, 4, 1), "dashboard", "this_month", "Office", None, None),
            (6, datetime(2024, 4, 1), "dashboard", "all_time", None, "india", None),
            (7, datetime(2024, 4, 1), "dashboard", "last_month", None, None, None),
            (8, datetime(2024, 4, 1), "dashboard", "all_time", "Home", "India", "Lamp"),
            (9, datetime(2024, 4, 1), "dashboard", "this_year", None, "Nowhere", None),
        ],
        "request_id bigint, requested_at timestamp_ntz, endpoint string, date_range string, "
        "category string, country string, brand string",
    )
    got = {r.request_id: r for r in request_kpis(reqs, sales).collect()}
    assert (got[1].valid, got[1].rows, got[1].total_revenue, got[1].total_orders) == (True, 12, 51800.0, 10)
    assert (got[2].rows, got[2].total_revenue, got[2].total_customers) == (4, 400.0, 1)
    for bad in (3, 4):
        assert got[bad].valid is False and got[bad].rows is None and got[bad].avg_order_value is None
    # Office rows: E02 x2, E03 (Jan), E06-E08, and the unnumbered line in March.
    assert (got[5].rows, got[5].total_revenue, got[5].total_orders) == (4, 450.0, 3)
    assert (got[6].rows, got[6].total_revenue, got[6].total_customers) == (1, 500.0, 1)
    assert (got[7].rows, got[7].total_revenue, got[7].avg_order_value) == (0, 0.0, 0.0)
    assert (got[8].rows, got[8].total_revenue) == (1, 250.0)
    assert (got[9].valid, got[9].rows, got[9].total_orders) == (True, 0, 0)


def test_imputed_slice_keeps_every_row(sales):
    from datetime import datetime

    from ledgerline.operators.slicing import imputed_slice

    out = imputed_slice(sales, datetime(2025, 1, 31))
    assert out.count() == sales.count() == 13
    assert out.where("order_date IS NULL").count() == 0
