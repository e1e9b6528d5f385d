"""The nightly job posts each line once and reports on what it published."""

from __future__ import annotations

import os

from rackline.plans.nightly import nightly_close
from rackline.schemas import SHOP_TABLES
from rackline.sinks.tables import ADDED, committed_versions, read_published
from tests.builders import money, rows, shop, ts


def _write(spark, folder, lines, updates):
    tables = shop(
        spark, brands=[(1, "B")], categories=[(1, "C")], customers=[(1, "Made", "Up")],
        products=[(1, "Tee", None, money(10), 1, 1, 2, 1)], inventory=[(1, 1, 6)],
        receipts=[(1, 1, None, ts("2025-12-01 00:00:00"))],
        receipt_lines=[(i, 1, 1, money(10), q, None) for i, q in lines], price_updates=updates)
    for name in SHOP_TABLES:
        tables[name].write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_nights_continue_and_repeat_safely(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    first = [(1, 2), (2, 9)]
    update = (1, 1, ts("2025-12-02 00:00:00"), money(12))
    _write(spark, f"{scratch_dir}/one", first, [update])
    # The second night's feeds hold the first night's rows again.
    _write(spark, f"{scratch_dir}/two", [*first, (3, 1)], [update, (2, 1, ts("2025-12-03 00:00:00"), money(9))])
    seen = []
    for night in ("one", "one", "two", "two"):
        report = {(r["report"], r["label"]): r["value"] for r in nightly_close(spark, f"{scratch_dir}/{night}", out).collect()}
        stock = rows(read_published(spark, out, "inventory").select("stock"))
        ledger = rows(read_published(spark, out, "stock_history").select("stock_change_id", "old_stock"), ["stock_change_id"])
        prices = rows(read_published(spark, out, "price_history").select("price_change_id", "old_price"), ["price_change_id"])
        seen.append((report, stock, ledger, prices))
    assert seen[0] == seen[1] and seen[2] == seen[3]
    report, stock, ledger, prices = seen[0]
    assert report["top_products", "Tee"] == money(20) and report["top_inventory", "Tee"] == 4
    assert (stock, ledger, prices) == ([(4,)], [(1, 6)], [(1, money(10))])
    report, stock, ledger, prices = seen[2]
    assert report["top_products", "Tee"] == money(30) and report["latest_price_changes", "Tee"] == money(-3)
    assert (stock, ledger, prices) == ([(3,)], [(1, 6), (3, 4)], [(1, money(10)), (2, money(12))])
    # The third night, the first with new rows, wrote these alone.
    versions = committed_versions(spark, out)
    added = {name: [spark.read.parquet(f"{out}/{v}/{ADDED}/{name}").count() for v in versions]
             for name in ("receipt_lines", "line_outcomes", "stock_history", "price_history", "applied_updates")}
    assert added == {"receipt_lines": [1, 0, 1, 0], "line_outcomes": [2, 0, 1, 0], "stock_history": [1, 0, 1, 0],
                     "price_history": [1, 0, 1, 0], "applied_updates": [1, 0, 1, 0]}
