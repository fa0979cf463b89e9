"""Each part of a page bundle equals the operator it stands for."""

from __future__ import annotations

import json
import math

import pytest
from ledgerline.operators.slicing import slice_sales
from ledgerline.plans import reports
from ledgerline.sources.tables import read_order_lines


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(float(f"{v:.10g}") if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def sales(spark, odd):
    return read_order_lines(spark, odd)


def test_records_are_json_per_row(sales):
    s = slice_sales(sales)
    rec = reports.as_records(reports.product_analysis(s))
    rows = rec.collect()
    assert {r.section for r in rows} == {"total_products", "top_products", "category_summary", "geography"}
    top = [json.loads(r.record) for r in rows if r.section == "top_products"]
    assert sorted(t["rank"] for t in top) == list(range(1, len(top) + 1))
