"""Tables that jobs write on the way hold only the columns that later steps read."""

from __future__ import annotations

from rackline.operators import stock
from tests.builders import money, rows, shop, ts


def _sold(spark) -> dict:
    return shop(
        spark,
        products=[(1, "Tee", "d", money(5), 1, 1, 1, 1)],
        inventory=[(1, 1, 10)],
        receipts=[(1, 1, None, ts("2025-01-01 00:00:00"))],
        receipt_lines=[(1, 1, 1, money(4), 3, money(99)), (1, 1, 1, money(4), 3, money(99)), (2, 1, 1, money(5), 8, None)],
    )


def _written(monkeypatch, module) -> list:
    """The columns of each table that ``module`` writes on the way."""
    found, write = [], module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda df, *name: found.append(df.columns) or write(df, *name))
    return found


def test_admission_writes_no_prices_or_receipts(spark, monkeypatch):
    written = _written(monkeypatch, stock)
    assert rows(stock.admit_sales(_sold(spark)), ["line_id"]) == [(1, 1, 3, "accepted", 10, 7), (2, 1, 8, "insufficient", 7, 7)]
    assert written[0] == ["line_id", "product_id", "quantity", "valid", "start"]
