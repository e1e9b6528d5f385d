"""Whitening against numpy's eigenvectors of the exact covariance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rackline.llm.whitening import fixed_point, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def usable(vectors):
    return [(i, v) for i, v in enumerate(vectors)
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]


def check(rows, vectors, components, tolerance=1e-8):
    """Compare all columns with those from numpy; components may have either sign."""
    given = usable(vectors)
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in given])
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert len(rows) == len(x) * components
    got = {(r["vec_id"], r["component"]): r for r in rows}
    whitened = np.array([[got[i, k + 1]["whitened"] for k in range(components)] for i, _ in given])
    want = centred @ axes / np.sqrt(values)
    want *= np.sign((want * whitened).sum(axis=0))
    assert np.abs(whitened - want).max() < tolerance
    for k in range(components):
        assert abs(got[given[0][0], k + 1]["explained"] - values[k] / np.trace(centred.T @ centred / len(x))) < 1e-10
    for at, (i, _) in enumerate(given):
        total = [int(s) for s in x.sum(axis=0)]
        assert got[i, 1]["deviation"] == sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[at], total, strict=True))
        assert got[i, 1]["n"] == len(x)
    assert rows[0]["identity_error"] < 1e-9


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 30)) * np.linspace(1, 0.05, 30)).tolist()
    vectors += [None, [None] + [0.5] * 29, [float("nan")] * 30, [float("inf")] + [0.0] * 29, vectors[0], vectors[0]]
    rows = whiten(table(spark, vectors), fixed_point(F.col("embedding"))).collect()
    check(rows, vectors, 8)


def test_few_directions_and_few_rows(spark):
    rng = np.random.default_rng(6)
    flat = (rng.integers(-3, 4, (90, 2)) @ np.array([[1, 0, 1, 0, 2], [0, 1, 1, 0, -1]])).astype(float).tolist()
    check(whiten(table(spark, flat), fixed_point(F.col("embedding"))).collect(), flat, 2)
    assert whiten(table(spark, [[1.0, 2.0]] * 5), fixed_point(F.col("embedding"))).count() == 0
    assert whiten(table(spark, []), fixed_point(F.col("embedding"))).count() == 0
    assert whiten(table(spark, [None, []]), fixed_point(F.col("embedding"))).count() == 0


def test_repeated_eigenvalues(spark):
    # Corners of a cube: all directions vary alike, so any axes will do.
    corners = [[float(i >> k & 1) for k in range(6)] for i in range(64)]
    rows = whiten(table(spark, corners), fixed_point(F.col("embedding")), components=4).collect()
    assert len(rows) == 64 * 4 and rows[0]["identity_error"] < 1e-12
    assert all(abs(r["explained"] - 1 / 6) < 1e-12 for r in rows)


def test_vectors_of_another_length_are_left_out(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((50, 3)).tolist()
    rows = whiten(table(spark, [*vectors, [1.0, 2.0]]), fixed_point(F.col("embedding")), components=3).collect()
    check(rows, vectors, 3)
