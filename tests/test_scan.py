"""Chunked ordered scans equal a plain sequential scan, however the chunks fall."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rackline.operators.ids import assign_ids
from rackline.operators.scan import plan_chunks, prefix_aggregate, previous_row


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(3)
    data = []
    for i in range(2000):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        data.append((key, i * 10 + rnd.randint(0, 5), rnd.randint(-4, 9)))
    return data, spark.createDataFrame(data, "k long, o long, v long")


@pytest.mark.parametrize("chunk", [7, 300, 10**9])
def test_running_sum_max_and_previous(skewed, chunk):
    data, df = skewed
    want = pd.DataFrame(data, columns=["k", "o", "v"]).sort_values(["k", "o"])
    want["s"] = want.groupby("k").v.cumsum()
    want["m"] = want.groupby("k").v.transform(lambda x: x.cummax().shift(1))
    want["p"] = want.groupby("k").v.shift(1)
    got = prefix_aggregate(df, ["k"], ["o"], "v", "s", rows_per_chunk=chunk)
    got = prefix_aggregate(got, ["k"], ["o"], "v", "m", how="max", inclusive=False, rows_per_chunk=chunk)
    got = previous_row(got, ["k"], ["o"], ["v"], "p", rows_per_chunk=chunk).selectExpr("k", "o", "s", "m", "p.v as p")
    got = got.toPandas().sort_values(["k", "o"])
    assert got.s.tolist() == want.s.tolist()
    assert got.m.fillna(-99).tolist() == want.m.fillna(-99).tolist()
    assert got.p.fillna(-99).tolist() == want.p.fillna(-99).tolist()


def test_new_ids_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(o,) for o in (50, 10, 40, 30, 20)], "o long")
    got = sorted(tuple(r) for r in assign_ids(df, "id", ["o"], 100, rows_per_chunk=2).collect())
    assert got == [(10, 101), (20, 102), (30, 103), (40, 104), (50, 105)]


def test_only_keys_with_many_rows_are_cut(skewed):
    _, df = skewed
    chunking = plan_chunks(df, F.col("o"), 300, "k")
    assert chunking.large == (1,)
    cut = df.groupBy("k").agg(F.countDistinct(chunking.column(F.col("o"))).alias("chunks")).collect()
    assert {k: n for k, n in cut if n > 1} == {1: 3}
