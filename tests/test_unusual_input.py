"""Values and headers that uploads may hold but that the sample tables do not; all made up for the tests."""

from __future__ import annotations

import pytest

from ledgerline.functions import exact_sum

FILES = (
    "file_id bigint, file_name string, size_bytes bigint, uploaded_at timestamp_ntz, uploaded_by string, header array<string>"
)


def _aliases(spark):
    return spark.createDataFrame([("customer", "customer_name")], "alias string, canonical string")


def test_sums_take_any_number(spark):
    total = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0]
    assert total(0.1, 0.2, None) == 0.3
    assert total(1e15, 0.5) == 1e15 + 0.5
    assert total(1e300, 1.0, 1e300) == 2e300
    assert total(-1e15, 2.25, 1e15) == 2.25
    assert total(None) is None and total() is None
