"""Near duplicates by fingerprint against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rackline.operators.components import connected_components
from rackline.llm.simhash import BYTES, byte_groups, near_duplicates, near_links


def slow_fingerprint(text: str, words: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    tokens = [t for t in lowered.split(" ") if t]
    if not tokens:
        return 0
    runs = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(bits: dict[int, int], distance: int) -> dict[int, int]:
    least = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i, x in bits.items():
            for j, y in bits.items():
                if (x ^ y).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


@pytest.mark.parametrize("list_limit", [4096, 3])
def test_equals_comparison_of_all_pairs(spark, list_limit):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Straße", "A\xa0B"]
    texts = [None, "", " \n", "one", "One", "one two", "a b c"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(40, 400))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, component_id int")
    got = near_duplicates(docs, list_limit=list_limit).collect()
    assert len(got) == len(rows) + 1
    bits = {i: slow_fingerprint(t or "") for i, t, _ in rows}
    expected = slow_components(bits, 3)
    assert len(set(expected.values())) < len(rows) - 10
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{bits[i]:016x}", expected[i]) for i in bits}


def test_fingerprints_a_few_bits_apart_are_linked(spark):
    rng = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = set()
    for _ in range(60):
        x = rng.getrandbits(64)
        values |= {x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))}
    bits = {i: x for i, x in enumerate(sorted(values))}
    for limit in (4096, 1):
        links = near_links(spark.createDataFrame([(signed(x),) for x in values], "bits long"), 3, limit)
        root = {r["node"]: r["root"] for r in connected_components(links).collect()}
        groups = {}
        for i, least in slow_components(bits, 3).items():
            groups.setdefault(least, set()).add(signed(bits[i]))
        assert all(len({root.get(b, b) for b in g}) == 1 for g in groups.values())
        assert len({root.get(signed(x), signed(x)) for x in values}) == len(groups)


def test_every_qualifying_set_of_bytes_holds_a_group():
    from itertools import combinations
    for shared in range(1, BYTES + 1):
        groups = byte_groups(shared)
        assert all(any(set(g) <= set(c) for g in groups) for c in combinations(range(BYTES), shared))
    assert len(byte_groups(5)) <= 20


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1050)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (3, None), (2, 1), (1, 2)], "x long, y long")
    got = connected_components(links)
    root = {r["node"]: r["root"] for r in got.collect()}
    assert got.count() == len(root)
    assert root == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(1000, 1050)]}, 1: 1, 2: 1}
    assert connected_components(links.where(F.lit(False))).count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
