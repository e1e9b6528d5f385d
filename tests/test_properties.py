"""Chunked jobs equal plain sequential computations on random skewed rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from rackline.plans import feeds
from tests.builders import money, shop


def _brute_price_log(products: dict, updates: list) -> list:
    distinct = sorted(set(updates), key=lambda u: (u[1], u[2], u[0]))
    last = dict(products)
    out = []
    for seq, product, changed_at, new_price in distinct:
        if product not in last:
            continue
        if new_price != last[product]:
            out.append((seq, product, changed_at, last[product], new_price, new_price - last[product]))
        last[product] = new_price
    return sorted(out)


@settings(max_examples=10, deadline=None)
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([3, 40, 10_000]))
def test_late_receipts_equal_a_running_maximum(spark, seed, chunk):
    rnd = random.Random(seed)
    base = datetime(2025, 1, 1)
    receipts = []
    for i in range(1, 120):
        sold = None if rnd.random() < 0.05 else base + timedelta(minutes=30 * i - rnd.choice([0, 0, 0, 90, 600]))
        receipts.append((i * 100 + rnd.randint(0, 99), 1, None, sold))
    t = shop(spark, receipts=receipts)
    got = sorted(tuple(r) for r in feeds.late_receipts(t, lateness=3600, rows_per_chunk=chunk).collect())
    want, newest = [], None
    for receipt_id, _, _, sold in sorted(receipts):
        if sold is None:
            continue
        if newest is not None and sold < newest - timedelta(seconds=3600):
            want.append((receipt_id, sold, newest, int((newest - sold).total_seconds())))
        newest = sold if newest is None else max(newest, sold)
    assert got == sorted(want)


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), pieces=st.integers(1, 4))
def test_incremental_price_runs_equal_one_run_for_any_cuts(spark, seed, pieces):
    import tempfile

    from rackline.plans import incremental

    rnd = random.Random(seed)
    opening = {1: money(100), 2: money(10)}
    start = datetime(2025, 1, 1)
    updates = [
        (seq, rnd.choice([1, 1, 2, 5]), start + timedelta(hours=rnd.randint(0, 30)),
         money(rnd.choice([10, 20, 100])))
        for seq in range(1, 40)
    ]
    t = shop(
        spark,
        products=[(p, f"P{p}", "d", price, 1, 1, 1, 1) for p, price in opening.items()],
        price_updates=updates,
    )
    cuts = sorted(rnd.sample(range(2, 39), pieces - 1)) if pieces > 1 else []
    bounds = list(zip([1] + cuts, [c - 1 for c in cuts] + [39]))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for low, high in bounds + bounds[-1:]:          # the last delivery arrives twice
        delivery = t["price_updates"].where(f"seq between {low} and {high}")
        incremental.run_price_delivery(spark, t["products"], delivery, state)
    got = sorted(tuple(r) for r in incremental.current_price_history(spark, state).collect())
    assert got == _brute_price_log(opening, updates)
