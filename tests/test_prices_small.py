"""Price history on hand-worked rows and its laws."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from rackline.plans import reports
from tests.builders import money, rows, shop, ts

T0 = "2025-01-01 10:00:00"


def _tables(spark, updates, products=None):
    products = products or [
        (1, "Tee", None, money(100), 1, 1, 2, 1),
        (2, "Cap", "d", money(10), 1, 1, 2, 3),
        (3, "Sock", "d", money(3), 1, 1, 2, 3),
    ]
    return shop(
        spark,
        brands=[(1, "B")],
        categories=[(1, "C")],
        products=products,
        price_updates=updates,
    )


UPDATES = [
    (10, 1, ts(T0), money(110)),
    (11, 1, ts(T0), money(110)),      # same instant, same price: no row
    (12, 1, ts(T0), money(95)),
    (12, 1, ts(T0), money(95)),       # redelivered copy
    (20, 2, ts("2025-01-02 00:00:00"), money(15)),
    (30, 99, ts(T0), money(1)),       # unknown product
]


def test_latest_changes_rank_rises_first(spark):
    t = _tables(spark, UPDATES)
    got = rows(reports.latest_price_changes(t))
    assert [(r[0], r[-1]) for r in got] == [(2, Decimal("5.00")), (1, Decimal("-15.00"))]
