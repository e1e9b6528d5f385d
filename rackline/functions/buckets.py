"""Buckets of about equal row counts along an ordered column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balanced_bounds(df: DataFrame, column: str | Column, buckets: int) -> list[int]:
    """Increasing lower bounds that cut the column's values into at most ``buckets`` parts.

    The bounds are quantiles of the rows, not of the range, so an outlying
    value doesn't leave all others in one bucket.  A value that is itself a
    large share of the rows stays in one bucket.
    """
    shares = [i / buckets for i in range(1, buckets)]
    if not shares:
        return []
    row = df.agg(F.percentile_approx(column, shares, 100 * buckets).alias("cuts")).first()
    return sorted(set(row["cuts"] or []))


def bucket_of(value: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` at or below ``value``, by binary search; null counts as below all."""
    if not bounds:
        return F.lit(0)
    cuts = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << i for i in range(len(bounds).bit_length() - 1, -1, -1)]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda low, step: F.when(
            (low + step <= len(bounds)) & (F.get(cuts, low + step - 1) <= value), low + step
        ).otherwise(low),
    )
