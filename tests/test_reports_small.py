"""Reports on hand-worked rows: window edges, filters, floors and ties."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rackline.plans import reports
from tests.builders import money, rows, shop, ts

AS_OF = ts("2025-03-15 12:00:00")


@pytest.fixture(scope="module")
def tables(spark):
    return shop(
        spark,
        brands=[(1, "A&B"), (2, "Ñu"), (3, "a&b")],
        categories=[(1, "Shirt"), (2, "Coat"), (3, "Shirt ")],
        # Made-up names and receipts for the test.
        customers=[(1, "Ana", "Ruiz"), (2, "Ana", "Ruiz"), (3, "Luis", "Cruz"), (4, "Solo", None)],
        products=[
            (1, "Tee", None, money(100), 1, 1, 2, 1),
            (2, "Tee", "kids", money(10), 2, 1, 1, 3),
            (3, "Coat, long", "warm", money(300), 1, 2, 2, 2),
            (4, "Ghost", "unknown brand", money(5), 99, 1, 2, 1),
        ],
        inventory=[(10, 1, 7), (11, 2, 7), (12, 3, 0), (13, 4, 50)],
        receipts=[
            (1, 1, 1, ts("2024-03-15 12:00:00")),   # exactly on the cutoff
            (2, 2, None, ts("2025-04-01 00:00:00")),  # after as_of: still counted
            (3, 3, 3, ts("2024-03-15 11:59:59")),   # one second too old
            (4, 4, None, None),                      # no time: sold at load time
        ],
        receipt_lines=[
            (1, 1, 1, money(100), 2, None),
            (1, 1, 1, money(100), 2, None),          # redelivered copy
            (2, 1, 3, money(300), 1, money(1)),      # wrong sent amount: ignored
            (3, 2, 2, money(10), 5, money(50)),
            (4, 3, 1, money(100), 9, money(900)),
            (5, 4, 4, money(5), 1, None),            # product with an unknown brand
            (6, 4, 2, money(10), 0, None),           # quantity 0: not a sale
        ],
    )


def test_top_customers_window_and_dedupe(tables):
    got = rows(reports.top_customers(tables, as_of=AS_OF))
    assert got == [(1, "Ana", "Ruiz", Decimal("500.00")), (2, "Ana", "Ruiz", Decimal("50.00"))]


def test_top_customers_filter_and_inclusive_floor(tables):
    kept = rows(reports.top_customers(tables, as_of=AS_OF, category="Shirt", min_amount="200"))
    assert kept == [(1, "Ana", "Ruiz", Decimal("200.00"))]
    assert rows(reports.top_customers(tables, as_of=AS_OF, category="Shirt", min_amount="200.01")) == []


def test_filters_are_exact(tables):
    assert rows(reports.top_customers(tables, as_of=AS_OF, brand="a&b")) == []
    assert rows(reports.top_customers(tables, as_of=AS_OF, category="Shirt ")) == []
    assert rows(reports.top_customers(tables, as_of=AS_OF, brand="")) == rows(
        reports.top_customers(tables, as_of=AS_OF)
    )


def test_top_products_keeps_repeated_names_apart(tables):
    got = rows(reports.top_products(tables, as_of=AS_OF))
    assert got == [
        ("Coat, long", "Coat", "A&B", "Adult", 1, Decimal("300.00")),
        ("Tee", "Shirt", "A&B", "Adult", 2, Decimal("200.00")),
        ("Tee", "Shirt", "Ñu", "Child", 5, Decimal("50.00")),
    ]


def test_top_inventory_floor_and_ties(tables):
    got = [r[0] for r in rows(reports.top_inventory(tables))]
    assert got == [1, 2, 3]
    assert [r[0] for r in rows(reports.top_inventory(tables, min_price=100))] == [1, 3]


def test_frequent_customers_by_units(tables):
    got = rows(reports.frequent_customers(tables, as_of=AS_OF))
    assert got == [
        (2, "Ana", "Ruiz", Decimal("50.00"), 5),
        (1, "Ana", "Ruiz", Decimal("500.00"), 3),
    ]
    male = rows(reports.frequent_customers(tables, as_of=AS_OF, gender="Male"))
    assert male == [(1, "Ana", "Ruiz", Decimal("200.00"), 2)]


def test_chart_label_without_last_name(spark, tables):
    from rackline.functions.labels import person_label

    df = tables["customers"].where("customer_id = 4").select(person_label().alias("label"))
    assert rows(df) == [("Solo",)]
