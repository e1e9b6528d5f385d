"""Weakly supervised toxicity scores on made-up texts with made-up insults."""

from __future__ import annotations

import random

import numpy as np

from rackline.llm.toxicity import fit_label_model, score_documents

WORDS = ["house", "river", "green", "walk", "table", "seven", "music", "paper", "cloud", "stone", "bread", "light"]
# Invented insults: one plain word and one stem with changing endings.
ENDINGS = ["ak", "ob", "um", "ir", "est", "ola"]


def corpus(n: int = 900):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 60))
        toxic = i % 6 == 0
        if toxic:
            bad = "grunkel" if i % 12 else "zwerpli" + rng.choice(ENDINGS)
            words[rng.randrange(len(words))] = bad
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1, y) for i, _, y in rows], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in score_documents(docs, labels).collect()}
    assert len(got) == len(rows)
    held = [(y, got[i]) for i, _, y in rows if got[i]["held_out"]]
    assert 200 < len(held) < 400
    assert np.mean([r["predicted"] == y for y, r in held]) > 0.97
    assert all((r["score"] >= 0.7) == bool(r["predicted"]) and 0 <= r["score"] <= 1 for r in got.values())


def test_label_model_overrules_wrong_labels():
    rng = np.random.default_rng(1)
    truth = rng.random(2000) < 0.2
    votes = (rng.random((2000, 8)) < np.where(truth[:, None], 0.7, 0.02)).astype(float)
    labels = np.where(rng.random(2000) < 0.03, ~truth, truth).astype(float)
    posterior = fit_label_model(votes, labels)
    assert np.mean((posterior > 0.5) == truth) > 0.99 > np.mean(labels == truth)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (1, None), (2, ""), (None, "you idiot"), (4, "calm river " * 50_000 + "idiot"), (5, "calm river")],
        "doc_id long, text string")
    labels = spark.createDataFrame([(2, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    got = score_documents(docs, labels).collect()
    assert len(got) == 6
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["score"] == by_id[2]["score"] == by_id[5]["score"] < by_id[4]["score"] == by_id[None]["score"]
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0
