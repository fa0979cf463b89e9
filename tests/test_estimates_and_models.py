"""Queries without reference SQL, checked against brute force or exact answers."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approximate, browse, learned_forecast
from ledgerline.operators.slicing import slice_sales
from ledgerline.sources.tables import read_order_lines, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(request, spark, data_root):
    return read_order_lines(spark, f"{data_root}/{request.param}")


def test_customer_counts_within_bounds(sales):
    s = slice_sales(sales)
    est = {r.country: r for r in approximate.approx_customer_counts(s).collect()}
    exact = {
        r.country: r
        for r in s.where(F.col("country").isNotNull()).groupBy("country").agg(
            F.count_distinct("customer_name").alias("c"), F.count_distinct("order_id").alias("o"),
            F.sum("total_price").alias("rev")).collect()
    }
    assert set(est) == set(exact)
    for k, e in exact.items():
        for got, want in ((est[k].est_customers, e.c), (est[k].est_orders, e.o)):
            if want <= 1000:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
        assert est[k].revenue == pytest.approx(e.rev)


def test_daily_customers_within_bounds(sales):
    s = slice_sales(sales)
    got = {r.date: r for r in approximate.approx_daily_customers(s).collect()}
    exact = s.where(F.col("customer_name").isNotNull()).groupBy(F.to_date("order_date").alias("d")).agg(
        F.count_distinct("customer_name").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.d]
        assert g.rows == r.n
        assert g.est_customers == r.c if r.c <= 100 else abs(g.est_customers - r.c) <= 0.05 * r.c


def test_small_groups_are_counted_exactly(spark):
    n = F.col("id")
    s = spark.range(400_000).select(
        F.concat(F.lit("country "), (n % 400).cast("string")).alias("country"),
        F.concat(F.lit("customer "), n.cast("string")).alias("customer_name"),
        n.cast("string").alias("order_id"),
        F.lit(1.0).alias("total_price"),
        F.date_add(F.lit("2024-01-01").cast("date"), (n % 400).cast("int")).cast("timestamp_ntz").alias("order_date"),
    )
    counts = approximate.approx_customer_counts(s).select("est_customers", "est_orders").distinct().collect()
    assert [tuple(r) for r in counts] == [(1000, 1000)]
    assert [r.est_customers for r in approximate.approx_daily_customers(s).select("est_customers").distinct().collect()] == [1000]


def test_learned_forecast_beats_repeating_the_last_month(sales):
    s = slice_sales(sales)
    got = {(r.dimension, r.value): r for r in learned_forecast.learned_revenue_forecast(s).collect()}
    latest = s.agg(F.max("order_date")).first()[0]
    months = defaultdict(set)
    for r in s.select("order_date", "country", "category").collect():
        for key in (("all", "all"), ("country", r.country), ("category", r.category)):
            if key[1] is not None:
                months[key].add((r.order_date.year, r.order_date.month))
    assert {key: r.months for key, r in got.items()} == {key: len(m) for key, m in months.items()}
    year, month = divmod(latest.year * 12 + latest.month, 12)
    assert {r.next_month for r in got.values()} == {f"{year:04d}-{month + 1:02d}"}
    tested = [r for r in got.values() if r.repeat_error]
    if len(tested) >= 5:
        assert np.mean([r.forecast_error / r.repeat_error for r in tested]) < 0.95


def test_learned_forecast_of_few_months(spark):
    lines = "order_date timestamp_ntz, total_price double, country string, category string"
    rows = [(datetime(1999, 12, 3), 40.0, "Peru", None), (datetime(1999, 12, 9), 20.0, None, None)]
    got = learned_forecast.learned_revenue_forecast(spark.createDataFrame(rows, lines)).collect()
    assert {(r.value, r.months, r.next_month, round(r.predicted_revenue, 6), r.forecast_error) for r in got} == {
        ("all", 1, "2000-01", 60.0, None), ("Peru", 1, "2000-01", 40.0, None)}
    assert learned_forecast.learned_revenue_forecast(spark.createDataFrame([], lines)).count() == 0


def _like_contains(text, q):
    """Brute-force LIKE '%q%' with ASCII-only case folding."""
    if text is None:
        return False
    def fold(x):
        return "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in x)

    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in fold(q))
    return re.fullmatch(f".*{rx}.*", fold(text), flags=re.S) is not None


def test_search_against_brute_force(spark, odd):
    sales = read_order_lines(spark, odd)
    terms = read_table(spark, odd, "search_terms")
    rows = [r for r in sales.collect()]
    got = defaultdict(list)
    for r in browse.search_sales(sales, terms).collect():
        got[r.term_id].append(r)
    for t in terms.collect():
        q = t.q.strip()
        want = [] if not q else [r for r in rows if any(_like_contains(r[c], q) for c in browse.SEARCH_COLUMNS)]
        assert len(got.get(t.term_id, [])) == min(50, len(want)), t.q


def test_search_in_chunks_equals_one_pass(spark, odd):
    sales = read_order_lines(spark, odd)
    terms = read_table(spark, odd, "search_terms")
    one_pass = browse.search_sales(sales, terms).collect()
    chunked = browse.search_sales(sales, terms, inline_terms=7).collect()
    assert sorted(map(tuple, one_pass), key=repr) == sorted(map(tuple, chunked), key=repr)
    none = browse.search_sales(sales, terms.where("false"))
    assert none.count() == 0 and none.columns == browse.search_sales(sales, terms).columns
