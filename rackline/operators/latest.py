"""Newest row per key.

The newest row is picked with an aggregate.  Unlike a window, it combines on
the map side, so a key holding a third of the rows is reduced inside every
task before anything is shuffled.  With one ordering column each carried
column is a ``max_by``, which hashes fixed-width values and never sorts the
input; several ordering columns are compared as a struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: list[str], order: list[str], carry: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` must identify a row within its key so the choice is unique.
    Returns ``key + order + carry`` columns.
    """
    carry = [c for c in (carry or []) if c not in key and c not in order]
    if len(order) == 1:
        return df.groupBy(*key).agg(
            F.max(order[0]).alias(order[0]), *[F.max_by(c, order[0]).alias(c) for c in carry])
    packed = F.struct(*[F.col(c) for c in order + carry]).alias("_latest")
    picked = df.groupBy(*key).agg(F.max(packed).alias("_latest"))
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in order + carry])
