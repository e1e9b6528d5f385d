"""Stock rules on hand-worked rows, and the in-order fold against brute force."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackline.operators import stock
from tests.builders import money, rows, shop, ts


def _tables(spark, lines, inventory):
    products = [(p, f"P{p}", None, money(10), 1, 1, 1, 1) for p in (1, 2, 3, 4)]
    return shop(
        spark,
        brands=[(1, "B")],
        categories=[(1, "C")],
        customers=[(1, "A", "B")],
        products=products,
        inventory=inventory,
        receipts=[(1, 1, None, ts("2025-01-01 00:00:00"))],
        receipt_lines=[(lid, 1, p, money(5), q, None) for lid, p, q in lines],
    )


LINES = [(1, 1, 3), (2, 1, 2), (3, 1, 1), (4, 2, 1), (5, 3, 4), (6, 4, 1)]
INVENTORY = [(1, 1, 5), (2, 2, 0), (3, 3, 4)]


def test_snapshot_check(spark):
    t = _tables(spark, LINES, INVENTORY)
    got = {r[0]: r[4] for r in rows(stock.check_stock(t))}
    assert got == {1: "ok", 2: "ok", 3: "ok", 4: "zero_stock", 5: "insufficient", 6: "no_inventory"}


@pytest.mark.parametrize("rows_per_chunk", [1, 2, 1000])
def test_in_order_admission(spark, rows_per_chunk):
    t = _tables(spark, LINES, INVENTORY)
    got = {r[0]: r[3:] for r in rows(stock.admit_sales(t, rows_per_chunk=rows_per_chunk))}
    assert got == {
        1: ("accepted", 5, 2),
        2: ("insufficient", 2, 2),
        3: ("accepted", 2, 1),
        4: ("zero_stock", 0, 0),
        5: ("insufficient", 4, 4),
        6: ("no_inventory", None, None),
    }


def test_ledger_and_closing_stock(spark):
    t = _tables(spark, LINES, INVENTORY)
    ledger = rows(stock.stock_ledger(t, ts("2025-02-01 00:00:00")), ["stock_change_id"])
    assert [(r[0], r[1], r[2], r[4], r[5], r[6]) for r in ledger] == [
        (1, 1, 1, 5, 2, 3),
        (3, 1, 1, 2, 1, 1),
    ]
    closing = {r[0]: r[2:] for r in rows(stock.closing_inventory(t))}
    assert closing == {1: (5, 4, 1), 2: (0, 0, 0), 3: (4, 0, 4)}


def test_sellout_allows_the_last_unit(spark):
    t = _tables(spark, [(1, 1, 5)], [(1, 1, 5)])
    assert rows(stock.admit_sales(t))[0][3] == "insufficient"
    assert rows(stock.admit_sales(t, allow_sellout=True))[0][3:] == ("accepted", 5, 0)


def test_batch_posting_commits_or_reports(spark):
    ok = _tables(spark, [(1, 1, 3), (2, 1, 2)], [(1, 1, 6)])
    assert rows(stock.batch_violations(ok)) == []
    bad = _tables(spark, [(1, 1, 3), (2, 1, 2), (3, 1, 1)], [(1, 1, 5)])
    assert rows(stock.batch_violations(bad)) == [(None, 1, "oversold")]
    priced, closing, ledger = stock.batch_postings(ok, ts("2025-01-01 00:00:00"))
    assert rows(closing) == [(1, 1, 6, 5, 1)]
    assert [r[4:] for r in rows(ledger, ["stock_change_id"])] == [(6, 3, 3), (3, 1, 2)]


def _brute_force(lines, opening, allow_sellout=False):
    live = dict(opening)
    out = {}
    for line_id, product, qty in sorted(lines):
        s = live.get(product)
        if s is None:
            out[line_id] = ("no_inventory", None, None)
            continue
        refused = s == 0 or ((s < qty) if allow_sellout else (s <= qty))
        if refused:
            out[line_id] = ("zero_stock" if s == 0 else "insufficient", s, s)
        else:
            out[line_id] = ("accepted", s, s - qty)
            live[product] = s - qty
    return out


@settings(max_examples=15, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    sellout=st.booleans(),
    chunk=st.sampled_from([1, 3, 50]),
)
def test_fold_equals_brute_force_with_a_hot_product(spark, seed, sellout, chunk):
    rnd = random.Random(seed)
    lines = []
    for line_id in range(1, 60):
        product = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4])
        qty = rnd.choice([1, 1, 2, 3, 7, 15])
        lines.append((line_id * 100 + rnd.randint(0, 99), product, qty))
    opening = {1: rnd.randint(0, 60), 2: rnd.randint(0, 10), 3: 0}
    inventory = [(i, p, s) for i, (p, s) in enumerate(opening.items(), 1)]
    t = _tables(spark, lines, inventory)
    got = {r[0]: r[3:] for r in rows(stock.admit_sales(t, allow_sellout=sellout, rows_per_chunk=chunk))}
    assert got == _brute_force(lines, opening, sellout)


@pytest.mark.parametrize("sellout, chunk", [(False, 30), (True, 1000)])
def test_sums_agree_with_the_outcomes_of_single_lines(spark, sellout, chunk):
    rnd = random.Random(7)
    lines = [(i, rnd.choice([1, 1, 2, 3, 4, 9]), rnd.choice([-1, 1, 1, 2, 5, 9])) for i in range(1, 70)]
    opening = {1: 30, 2: 9, 3: 0}
    t = _tables(spark, lines, [(i, p, s) for i, (p, s) in enumerate(opening.items(), 1)])
    valid = [line for line in lines if line[2] > 0 and line[1] != 9]
    outcomes = _brute_force(valid, opening, sellout)
    refused, sold = {}, dict.fromkeys(opening, 0)
    for i, product, quantity in lines:
        status = outcomes.get(i, ("invalid",))[0]
        if status == "accepted":
            sold[product] += quantity
        else:
            n, units = refused.get((product, status), (0, 0))
            refused[product, status] = (n + 1, units + quantity)
    got = stock.refused_sales_by_product(t, sellout, chunk)
    assert {(r[0], r[1]): r[2:] for r in rows(got)} == refused
    assert {r[1]: r[3] for r in rows(stock.closing_inventory(t, sellout, chunk))} == sold
    assert rows(stock.stock_by_category(t, sellout, chunk)) == [
        ("C", 3, 39, sum(sold.values()), 39 - sum(sold.values()))]


def test_closing_stock_writes_lines_once(spark, monkeypatch):
    written, write = [], stock.cut_lineage
    monkeypatch.setattr(stock, "cut_lineage", lambda df, *name: written.append(df.columns) or write(df, *name))
    assert {r[0]: r[2:] for r in rows(stock.closing_inventory(_tables(spark, LINES, INVENTORY)))}[1] == (5, 4, 1)
    assert sum("valid" in columns for columns in written) == 1
