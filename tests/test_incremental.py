"""Runs that resume from state equal one full run, whatever the cuts."""

from __future__ import annotations

from rackline.operators import stock
from rackline.plans import incremental
from tests.builders import money, rows, shop, ts


def _price_shop(spark, updates):
    return shop(
        spark,
        products=[(1, "Tee", "d", money(100), 1, 1, 2, 1), (2, "Cap", "d", money(10), 1, 1, 2, 3)],
        price_updates=updates,
    )


def test_admission_batches_equal_one_run(spark, scratch_dir):
    lines = [(i, 1 if i % 3 else 2, 1 + i % 4) for i in range(1, 40)]
    t = shop(
        spark,
        products=[(1, "A", "d", money(5), 1, 1, 1, 1), (2, "B", "d", money(5), 1, 1, 1, 1)],
        inventory=[(1, 1, 30), (2, 2, 9)],
        receipts=[(1, 1, None, ts("2025-01-01 00:00:00"))],
        receipt_lines=[(lid, 1, p, money(3), q, None) for lid, p, q in lines],
    )
    state = f"{scratch_dir}/admission"
    feed = t["receipt_lines"]
    for low, high in [(1, 10), (11, 25), (11, 25), (26, 39)]:
        incremental.run_admission_batch(spark, t, feed.where(f"line_id between {low} and {high}"), state)
    got = rows(incremental.admission_outcomes(spark, state), ["line_id"])
    assert got == rows(stock.admit_sales(t), ["line_id"])
    closing = rows(incremental.closing_inventory_after_runs(spark, t["inventory"], state), ["inventory_id"])
    assert closing == [(r[0], r[1], r[4]) for r in rows(stock.closing_inventory(t), ["inventory_id"])]
