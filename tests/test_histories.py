"""Histories with two times, effects of price changes and stock levels on small rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from rackline.operators.price_versions import price_history_two_times
from rackline.plans import histories
from rackline.plans.histories import price_change_effect, stock_levels_by_month
from tests.builders import money, rows, shop, ts

DAY = datetime(2025, 1, 1)
PRODUCTS = [(i, f"P{i}", None, money(10), 1, 1, 1, 1) for i in (1, 2)]


@pytest.mark.parametrize("rows_per_chunk", [7, 1000])
@pytest.mark.parametrize("late_share", [0.1, 0.9])
def test_every_past_view_can_be_repeated(spark, rows_per_chunk, late_share):
    rng = random.Random(late_share)
    updates = []
    for seq in range(1, 61):
        day = seq // 3 - (rng.randint(0, 12) if rng.random() < late_share else 0)
        updates.append((seq * 100, rng.choice([1, 1, 1, 2, 9]), DAY + timedelta(days=day), money(rng.randint(1, 5))))
    history = rows(price_history_two_times(
        shop(spark, products=PRODUCTS, price_updates=updates + updates[:5]), rows_per_chunk))
    clock, known = datetime.min, []
    for update in updates:
        clock = max(clock, update[2])
        known.append((clock, *update))
    for day in range(-13, 23):
        moment = DAY + timedelta(days=day)
        for product in (1, 2):
            seen = sorted((at, seq, price) for k, seq, p, at, price in known if p == product and k <= moment)
            for other in range(-13, 23):
                time = DAY + timedelta(days=other)
                want = [(seq, price) for at, seq, price in seen if at <= time][-1:]
                got = [(seq, price) for seq, p, price, since, until, known_from, known_to in history
                       if p == product and since <= time and (until is None or time < until)
                       and known_from <= moment and (known_to is None or moment < known_to)]
                assert got == want
    assert len({(r[0], r[5]) for r in history}) == len(history)


def test_a_late_update_corrects_what_was_known(spark):
    updates = [(1, 1, ts("2025-01-01"), money(5)), (2, 1, ts("2025-01-10"), money(7)), (3, 2, ts("2025-01-20"), money(1)),
               (4, 1, ts("2025-01-05"), money(6))]
    got = rows(price_history_two_times(shop(spark, products=PRODUCTS, price_updates=updates)), ["seq", "known_from"])
    day = lambda d: d and datetime(2025, 1, d)
    assert [(r[0], *(x and x.day for x in r[3:])) for r in got] == [
        (1, 1, None, 1, 10), (1, 1, 10, 10, 20), (1, 1, 5, 20, None), (2, 10, None, 10, None), (3, 20, None, 20, None),
        (4, 5, 10, 20, None)]
    assert got[0][3] == day(1)


@pytest.mark.parametrize("rows_per_chunk", [2, 1000])
def test_price_change_effect_counts_each_edge_once(spark, rows_per_chunk):
    at = [ts(t) for t in ("2025-03-03 12:00:00", "2025-03-03 11:59:59", "2025-03-31 11:59:59", "2025-03-31 12:00:00",
                          "2025-04-28 11:59:59", "2025-04-28 12:00:00")]
    tables = shop(
        spark, products=PRODUCTS,
        price_updates=[(1, 1, ts("2025-03-31 12:00:00"), money(8)), (2, 2, ts("2025-03-31 12:00:00"), money(8)),
                       (3, 1, ts("2025-12-04 00:00:01"), money(9)), (4, 2, ts("2025-12-04"), money(9))],
        receipts=[(i, 1, None, t) for i, t in enumerate(at)] + [(9, 1, None, None)],
        receipt_lines=[(i, i, 1, money(2), 10**i, None) for i in range(6)] + [(3, 3, 1, money(2), 1000, None)]
        + [(7, 99, 1, money(2), 5, None), (8, 3, 1, money(0), 5, None), (9, 9, 2, money(3), 4, None)])
    got = rows(price_change_effect(tables, rows_per_chunk=rows_per_chunk), ["price_change_id"])
    assert [(r[0], *r[5:]) for r in got] == [
        (1, 101, money(202), 11000, money(22000)), (2, 0, 0, 0, 0), (4, 0, 0, 0, 0)]
    # A sale without a time happened at loading, the end of the period, which is excluded.
    later = rows(price_change_effect(tables, ts("2026-01-02"), 29, rows_per_chunk), ["price_change_id"])
    assert [(r[0], r[7]) for r in later][-1] == (4, 0)


@pytest.mark.parametrize("rows_per_chunk", [1, 1000])
def test_stock_levels(spark, rows_per_chunk):
    change = lambda i, product, at, new: (i, product, 1, ts(at), 0, new, 0)
    tables = shop(spark)
    tables["past_stock_changes"] = spark.createDataFrame(
        [change(1, 1, "2023-10-31 00:00:00", 4), change(3, 1, "2023-12-16 12:00:00", 1), change(2, 1, "2023-12-16 12:00:00", 9),
         change(4, 2, "2023-12-31 23:59:50", -2), change(5, 3, "2024-01-01 00:00:00", 7)],
        "stock_change_id long, product_id long, movement_type_id long, changed_at timestamp_ntz, old_stock int, new_stock int, "
        "stock_delta int")
    got = rows(stock_levels_by_month(tables, rows_per_chunk=rows_per_chunk), ["product_id", "month"])
    day = 86400
    assert got == [
        (1, date(2023, 10, 1), day, 0, 4.0), (1, date(2023, 11, 1), 30 * day, 0, 4.0),
        (1, date(2023, 12, 1), 31 * day, 15.5 * day, 2.5), (2, date(2023, 12, 1), 10, 10, -2.0)]
    sold_out = rows(stock_levels_by_month(tables, allow_sellout=True), ["product_id", "month"])
    assert [r[3] for r in sold_out] == [0, 0, 0, 10]


def test_sales_outside_every_period_are_not_put_in_order(spark, monkeypatch):
    ordered = []
    scan = histories.prefix_aggregate
    monkeypatch.setattr(histories, "prefix_aggregate", lambda df, *a, **k: (ordered.append(df), scan(df, *a, **k))[1])
    as_of = ts("2025-06-01")
    tables = shop(
        spark, products=PRODUCTS, price_updates=[(1, 1, ts("2025-05-04"), money(12))],
        receipts=[(1, 1, None, ts("2025-05-31")), (2, 1, None, None), (3, 1, None, as_of)],
        receipt_lines=[(i, i, 1, money(12), i, None) for i in (1, 2, 3)])
    assert [r[5:] for r in rows(price_change_effect(tables, as_of))] == [(0, money(0), 1, money(12))]
    assert ordered[0].where("is_sale = 1").count() == 1
