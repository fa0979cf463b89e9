"""The sales store, snapshots and CSV export round trips."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from ledgerline.schema import SALES_COLUMNS, SALES_SCHEMA
from ledgerline.sources.tables import read_order_lines


def _multiset(df):
    return sorted((tuple(r) for r in df.select(*SALES_COLUMNS).collect()), key=repr)


def test_export_report_writes_four_datasets(spark, odd, scratch):
    from ledgerline.operators.slicing import slice_sales
    from ledgerline.plans import reports

    s = slice_sales(read_order_lines(spark, odd))
    out = {r.dataset: r.rows for r in reports.export_report(s, f"{scratch}/report").collect()}
    assert out["Summary"] == 6 and out["Sales Data"] == s.count()
    assert set(out) == set(reports.EXPORT_DATASETS)


def test_pages_cover_every_row_once(spark, odd):
    from ledgerline.operators.browse import browse_page, page_info

    sales = read_order_lines(spark, odd)
    info = page_info(sales, per_page=500).first()
    seen = []
    for page in range(1, info.total_pages + 2):
        rows = browse_page(sales, page, per_page=500).orderBy("position").collect()
        if page > info.total_pages:
            assert rows == []
        else:
            assert [r.position for r in rows] == list(range((page - 1) * 500 + 1, (page - 1) * 500 + 1 + len(rows)))
        seen.extend(tuple(r)[1:] for r in rows)
    assert sorted(seen, key=repr) == _multiset(sales)
    beyond = page_info(sales, page=info.total_pages + 1, per_page=500).first()
    assert beyond.first_row > beyond.last_row


@pytest.mark.parametrize("newest_lines", [1, 100])
def test_search_gives_the_same_lines_however_many_are_searched_first(spark, newest_lines):
    from ledgerline.operators.browse import search_sales

    lines = [(f"SO-{i}", None if i % 9 == 0 else datetime(2024, 1, 1 + i % 20), "Ana" if i % 50 else "Rare", "Lamp", None, 1.0, 1.0, 1.0, None, None) for i in range(300)]
    sales = spark.createDataFrame(lines, SALES_SCHEMA)
    terms = spark.createDataFrame([(1, "%"), (2, "rare"), (3, "so-29"), (4, " "), (5, "lamp")], "term_id long, q string")
    found = sorted((r.term_id, r.position, r.order_id) for r in search_sales(sales, terms, limit=5, newest_lines=newest_lines).collect())
    order = sorted(lines, key=lambda r: (r[1] is None, -r[1].day if r[1] else 0, r[0]))
    hits = {1: order, 2: [r for r in order if r[2] == "Rare"], 3: [r for r in order if "SO-29" in r[0]], 5: order}
    assert found == [(t, i + 1, r[0]) for t, rows in hits.items() for i, r in enumerate(rows[:5])]
