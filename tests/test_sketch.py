"""The heavy-hitter sketch keeps its stated error on skewed made-up weights."""

from __future__ import annotations

import random

from rackline.operators.sketches import heavy_hitters


def test_estimates_and_membership_within_bounds(spark):
    rnd = random.Random(11)
    data = [(1, 5)] * 3000 + [(rnd.randint(2, 3000), rnd.randint(1, 3)) for _ in range(20000)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "key long, w long").repartition(6)
    error = 0.01
    truth = {}
    for k, w in data:
        truth[k] = truth.get(k, 0) + w
    total = sum(truth.values())
    tenth = sorted(truth.values(), reverse=True)[9]
    got = {r[0]: r[1] for r in heavy_hitters(df, "key", "w", 10, error).collect()}
    assert len(got) == 10
    for key, est in got.items():
        assert abs(truth[key] - est) <= error * total
        assert truth[key] >= tenth - 2 * error * total
    for key, value in truth.items():
        if value > tenth + 2 * error * total:
            assert key in got


def _check_guarantees(got: dict, truth: dict, error: float, n: int = 10):
    total = sum(truth.values())
    ranked = sorted(truth.values(), reverse=True)
    tenth = ranked[n - 1] if len(ranked) >= n else 0
    assert len(got) == min(n, len(truth))
    for key, est in got.items():
        assert abs(truth[key] - est) <= error * total
        assert truth[key] >= tenth - 2 * error * total
    for key, value in truth.items():
        if value > tenth + 2 * error * total:
            assert key in got
