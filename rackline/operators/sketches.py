"""Approximate heavy hitters in one bounded-memory pass.

A weighted Misra-Gries summary keeps at most ``k`` counters.  Each Arrow
batch of a partition is summed per key and merged into the partition's
summary; whenever it holds more than ``k`` keys, the ``(k+1)``-th largest
count is subtracted from the ``k`` largest counters, and the others are
dropped.  Keys that tie with the cut stay, with an estimate of zero, as long
as there is room.
Every estimate is then an undercount by at most ``W / (k+1)``, ``W`` being
the partition's total weight.  Summing the partitions' summaries (at most
``k`` rows each, so the merge is small whatever the data size) keeps each
estimate within ``total_weight / (k+1)`` of the truth.  With
``k + 1 >= 1 / e`` the top entries by estimate satisfy: every key whose true
weight exceeds the true ``n``-th largest by ``2eW`` is returned, and none
more than ``2eW`` below it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counters_for(error: float) -> int:
    """Counters needed for an undercount of at most ``error`` times the total."""
    return max(1, math.ceil(1.0 / error) - 1)


def _reduce(summary: pd.Series, k: int) -> pd.Series:
    if len(summary) <= k:
        return summary
    largest = summary.nlargest(k + 1)
    return largest.iloc[:k] - largest.iloc[k]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            sums = batch.groupby("key", sort=False)["weight"].sum()
            summary = summary.add(sums, fill_value=0).astype("int64")
            summary = _reduce(summary, k)
        yield pd.DataFrame({"key": summary.index.astype("int64"), "weight": summary.values.astype("int64")})

    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, n: int, error: float) -> DataFrame:
    """Top ``n`` keys by estimated total ``weight`` (a non-negative integer
    column), each estimate within ``error`` times the total weight.

    Returns ``key`` and ``est`` columns.
    """
    k = counters_for(error)
    pairs = df.select(F.col(key).cast("long").alias("key"), F.col(weight).cast("long").alias("weight"))
    summaries = pairs.mapInPandas(_summarise(k), "key long, weight long")
    merged = summaries.groupBy("key").agg(F.sum("weight").alias("est"))
    return (
        merged.orderBy(F.col("est").desc(), F.col("key").asc())
        .limit(n)
        .select(F.col("key").alias(key), "est")
    )
