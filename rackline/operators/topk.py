"""Top-k selection.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps
its own best ``n`` rows and only those meet on one task, so the cost is a
scan plus a tiny merge, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a total order)."""
    if n < 0:
        raise ValueError("n must be zero or positive")
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group.

    ``row_number() <= k`` is planned with a window group limit on both sides
    of the shuffle, so each task forwards at most ``k`` rows per group and a
    hot group costs no more than a cold one after the map side.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
