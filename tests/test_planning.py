"""Baskets, returning customers, stock and the standing questions on small made-up tables."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from itertools import combinations

from possum import schemas
from possum.operators import planning
from possum.plans import jobs


def test_pairs_of_large_orders_are_formed_once(spark):
    orders = {1: range(40), 2: [3], 3: [5, 2, 9], 4: range(30, 45)}
    lines = spark.createDataFrame([(o, p, None) for o, ps in orders.items() for p in ps], schemas.ORDERLINE)
    want = Counter((o, *pair) for o, ps in orders.items() for pair in combinations(sorted(ps), 2))
    for block in (4, 500):
        assert Counter(map(tuple, planning.product_pairs(lines, block).collect())) == want


def _orders(spark, pos, rows):
    return replace(pos, order=spark.createDataFrame([(k, day, None, customer) for k, (customer, day) in enumerate(rows)], schemas.ORDER))


def test_retention_counts_calendar_months(spark, sf_small):
    rows = [(1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1)), (1, dt.date(2024, 2, 9)), (2, dt.date(2024, 1, 1)),
            (3, dt.date(2023, 12, 31)), (3, dt.date(2025, 1, 1)), (None, dt.date(2020, 1, 1)), (4, None)]
    found = planning.customer_retention(_orders(spark, jobs.pos_tables(spark, sf_small), rows)).collect()
    assert {tuple(r) for r in found} == {("2024-01", 0, 2, 2), ("2024-01", 1, 1, 2), ("2023-12", 0, 1, 1), ("2023-12", 13, 1, 1)}


def test_months_without_orders_count(spark, sf_small):
    pos = _orders(spark, jobs.pos_tables(spark, sf_small), [(1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1)), (1, dt.date(2024, 4, 9))])
    pos = replace(pos, product=spark.createDataFrame([(7, "a", None, 4), (8, "b", None, -1), (9, "c", None, None)], schemas.PRODUCT),
                  orderline=spark.createDataFrame([(0, 7, 100), (1, 7, 3), (2, 7, 3), (2, 9, 2)], schemas.ORDERLINE))
    found = {r.product_id: (r.units_ordered, r.shortfall) for r in planning.stock_shortfall(pos).collect()}
    assert found == {7: (6, 2), 8: (0, 1), 9: (2, None)}
