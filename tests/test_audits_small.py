"""Planted defects are found, and legal oddities are not flagged."""

from __future__ import annotations

from rackline.operators import quality
from tests.builders import money, rows, shop, ts


def _shop(spark):
    return shop(
        spark,
        brands=[(1, "Nube"), (2, "NUBE")],
        categories=[(1, "Outlet"), (2, "Outlet ")],
        # Made-up people and addresses for the test.
        customers=[(1, "Ana", None), (2, "Luis", "Cruz"), (3, " Eva", "x" * 50 + "   ")],
        customer_addresses=[(1, 1, "Main St 1"), (2, 2, "Main St 1"), (3, 2, "y" * 51)],
        products=[
            (1, "n" * 55, None, money(0), 1, 1, 1, 1),
            (2, "n" * 56, "d", money(-1), 1, 1, 1, 1),
            (3, "ok", "d", money(10000), 9, 1, 1, 1),
        ],
        inventory=[(1, 1, 0), (2, 2, -1), (3, 2, 5), (4, 77, 1)],
        price_updates=[(1, 1, ts("2025-01-01 00:00:00"), money(5)), (1, 1, ts("2025-01-01 00:00:00"), money(5))],
        receipts=[(1, 1, 2, None), (2, 2, None, ts("2025-01-01 00:00:00")), (3, 99, 42, ts("2025-01-01 00:00:00"))],
        receipt_lines=[
            (1, 1, 1, money(0), 1, None),
            (2, 1, 5, money(10), 0, None),
            (3, 2, 1, money(9999.99), 1, None),
            (4, 2, 1, money(5000), 2, None),
        ],
    )


def _found(df):
    return set(rows(df))


def test_not_null(spark):
    found = _found(quality.audit_not_null(_shop(spark)))
    assert found == {("customers", "last_name", "not_null", 1), ("products", "description", "not_null", 1)}


def test_unique(spark):
    found = _found(quality.audit_unique(_shop(spark)))
    assert found == {
        ("inventory", "product_id", "unique", 2),
        ("inventory", "product_id", "unique", 3),
        ("price_updates", "seq", "unique", 1),
    }


def test_foreign_keys(spark):
    found = _found(quality.audit_foreign_keys(_shop(spark)))
    assert found == {
        ("products", "brand_id", "foreign_key", 3),
        ("inventory", "product_id", "foreign_key", 4),
        ("receipts", "customer_id", "foreign_key", 3),
        ("receipts", "address_id", "foreign_key", 3),
        ("receipt_lines", "product_id", "foreign_key", 2),
    }


def test_checks(spark):
    found = _found(quality.audit_checks(_shop(spark)))
    assert found == {
        ("products", "current_price", "check", 2),
        ("inventory", "stock", "check", 2),
        ("receipt_lines", "unit_price", "check", 1),
        ("receipt_lines", "quantity", "check", 2),
    }


def test_type_limits(spark):
    found = _found(quality.audit_type_limits(_shop(spark)))
    assert found == {
        ("customer_addresses", "address", "length", 3),
        ("products", "product_name", "length", 2),
        ("products", "current_price", "money_range", 3),
        ("receipt_lines", "amount", "money_range", 4),
    }


def test_all_is_the_union(spark):
    t = _shop(spark)
    parts = set()
    for audit in (quality.audit_not_null, quality.audit_unique, quality.audit_foreign_keys,
                  quality.audit_checks, quality.audit_type_limits):
        parts |= _found(audit(t))
    assert _found(quality.audit_all(t)) == parts
