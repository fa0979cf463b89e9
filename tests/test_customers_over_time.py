"""Baskets, name spellings and cohorts on small made-up sales."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from ledgerline.operators.baskets import products_bought_together


@pytest.mark.parametrize("block", [2, 7, 256])
def test_pairs_equal_a_count_by_hand(spark, block):
    rng = random.Random(2)
    baskets = {f"o{k}": {f"p{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 5]))} for k in range(60)} | {"large": {f"p{k}" for k in range(35)}}
    rows = [(o, p) for o, products in baskets.items() for p in products for _ in range(rng.randrange(1, 3))] + [(None, "p1"), (None, "p2"), ("alone", None)]
    got = products_bought_together(spark.createDataFrame(rows, "order_id string, product_name string"), block).collect()
    both = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    each = Counter(p for products in baskets.values() for p in products)
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b) for r in got} == {(a, b): (n, each[a], each[b]) for (a, b), n in both.items()}
    assert len(got) == len(both)
    assert all(r.lift == pytest.approx(r.orders_together * 62 / (r.orders_a * r.orders_b)) for r in got)
