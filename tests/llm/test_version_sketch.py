"""Differences of document versions recovered from sketches, against set differences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rackline.llm.version_sketch import (
    _differences, compare_versions, compared_fingerprints, fingerprint, fingerprint_text, paragraph_digests,
)


def test_counts_exactly_the_differing_digests(spark):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        shared = [rng.getrandbits(64) - 2**63 for _ in range(rng.choice([0, 1, 5, 40, 300]))]
        own = [[rng.getrandbits(64) - 2**63 for _ in range(rng.choice([0, 1, 2, 7, 50]))] for _ in range(2)]
        rows.append((i, shared + own[0], own[1] + shared[::-1]))
    df = spark.createDataFrame(rows, "i int, a array<bigint>, b array<bigint>")
    a, b = F.col("a"), F.col("b")
    got = {r["i"]: r for r in df.select(
        "i", _differences(a, b).alias("all"), compared_fingerprints(fingerprint(a), fingerprint(b)).alias("small")).collect()}
    small = 0
    for i, a, b in rows:
        count = len(set(a) ^ set(b))
        assert got[i]["all"] == count
        # Fingerprints alone settle small differences, and never give a wrong number.
        assert got[i]["small"] in (None, count)
        small += got[i]["small"] is not None
        assert got[i]["small"] is not None or count > 1
    assert small > 60


def test_likeness_of_half_edited_texts_equals_shared_paragraphs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(2, 9)))
    rows = []
    for i in range(200):  # invented words, many texts short and without sentence ends
        words = [word() for _ in range(rng.choice([9, 15, 40, 400]))]
        text = " ".join(words)
        rows.append((i, text, text[:len(text) // 2] + " ".join(word() for _ in words)))
    df = spark.createDataFrame(rows, "i int, text string, edited string")
    digests = {r["i"]: (set(r["a"]), set(r["b"])) for r in df.select(
        "i", paragraph_digests(F.col("text")).alias("a"), paragraph_digests(F.col("edited")).alias("b")).collect()}
    got = {r["i"]: r["near"] for r in compare_versions(df, "text", {"edited": "near"}).collect()}
    for i, (a, b) in digests.items():
        assert abs(got[i] - (1 - len(a ^ b) / (len(a) + len(b)))) < 1e-12
    assert sum(near == 0 for near in got.values()) < 4


def test_versions_of_texts(spark):
    # Invented sentences; some lines are long enough to be cut.
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(9)) + "."
    lines = [" ".join(sentence() for _ in range(rng.randint(1, 9))) for _ in range(20)]
    text = "\n".join(lines)
    edited = "\n".join([*lines[:10], sentence(), *lines[11:]])
    other = "\n".join(sentence() for _ in range(30))
    rows = [(1, text, text, other), (2, text, edited, None), (3, None, "", "x"), (4, "x " * 300_000, "x", None)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "id long, text string, new string, far string, near int").repartition(2)
    out = compare_versions(df, "text", {"new": "near_new", "far": "near_far"})
    got = {r["id"]: r for r in out.collect()}
    assert got[1]["near_new"] == 1 and got[1]["near_far"] == 0 and got[1]["near"] == 5
    assert got[1]["text_fingerprint"] == got[1]["new_fingerprint"] == got[2]["text_fingerprint"] != got[2]["new_fingerprint"]
    assert 0.7 < got[2]["near_new"] < 1 and got[2]["near_far"] == 0
    assert got[3]["near_new"] == 1 and got[3]["near_far"] == 0
    assert "Python" not in out._jdf.queryExecution().toString()
    assert compare_versions(df.limit(0), "text", {"new": "n"}).count() == 0


@pytest.mark.parametrize("text, count", [
    ("", 0), (" \n\n", 0), ("a", 1), ("a\nb\na", 2), ("One word, two words, three.", 2), ("x" * 350 + ". " + "y" * 20, 3)])
def test_paragraphs(spark, text, count):
    digests = paragraph_digests(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(
        digests.alias("d"), fingerprint_text(fingerprint(digests)).alias("f")).first()
    assert len(row["d"]) == count and len(row["f"]) == 8 + 12 * 32 and int(row["f"][:8], 16) == count
