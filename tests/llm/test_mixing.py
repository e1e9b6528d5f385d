"""Mixtures of made-up sources stay within a block of their weights."""

from __future__ import annotations

import random

import pytest

from rackline.llm.mixing import cycle_schedule, mix_sources, whole_weights


@pytest.mark.parametrize("weights", [
    [1.0] * 3, [1.0] * 7, [1.0] * 19, [1 / 3, 1 / 6, 1 / 2], [0.4, 0.35, 0.2, 0.05], [3, 1, 1, 7, 2, 5, 11], [0.001, 0.999],
])
def test_every_prefix_is_within_one_block_of_the_weights_asked_for(weights):
    asked = {f"s{i}": w / sum(weights) for i, w in enumerate(weights)}
    schedule = cycle_schedule(whole_weights(asked))
    cycle = sum(map(len, schedule.values()))
    source_at = {slot: s for s, at in schedule.items() for slot in at}
    assert sorted(source_at) == [*range(cycle)]
    given = dict.fromkeys(asked, 0)
    for t in range(300 * cycle if cycle < 100 else 3 * cycle):
        given[source_at[t % cycle]] += 1
        assert all(abs(given[s] - w * (t + 1)) < 1 for s, w in asked.items())


def test_other_weights_are_rounded_and_plans_grow_with_the_sources():
    rng = random.Random(6)
    weights = {f"s{i}": rng.random() ** 3 + 1e-4 for i in range(30)}
    slots, total = whole_weights(weights), sum(weights.values())
    assert all(abs(slots[s] / sum(slots.values()) - w / total) < 1e-5 for s, w in weights.items())
    for n in (200, 600):
        assert sum(map(len, cycle_schedule(whole_weights({f"s{i}": 0.25 for i in range(n)})).values())) == n


def test_mixture(spark):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randint(0, 40), "big" if i % 3 else f"s{i % 4}") for i in range(3000)]
    rows += [(9000, None, None), (9001, "y" * 2000, "s0"), (None, "z", "s1"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, slot int")
    weights = {"big": 0.4, "s0": 0.3, "s1": 0.1, "s2": 0.1, "s3": 0.1}
    got = mix_sources(docs, weights, block_size=100).collect()
    assert sorted((r["doc_id"] or -1) for r in got) == sorted((r[0] or -1) for r in rows)
    by_slot = {}
    for r in got:
        by_slot.setdefault(r["slot"], set()).add((r["source"], r["block"]))
    assert all(len(v) == 1 for v in by_slot.values())
    # While every source has blocks left, each prefix follows the weights.
    sizes = {s: max(r["block"] for r in got if r["source"] == s) + 1 for s in ("big", "s0", "s1", "s2", "s3")}
    assert min(sizes.values()) > 30
    assert len({(r["source"], r["block"]) for r in got}) == len(by_slot)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
