"""Stream state in packed form: many ids in one state row instead of a row for each.

Rows are grouped by ``id_group``, which puts neighbouring ids together and
spreads these runs of ids evenly.  A group's state holds its numbers as
compressed steps from one to the next, so consecutive ids cost next to
nothing, and ids without any order a few bytes each.

A group hands on its rows as one row of arrays, which ``unfolded`` takes apart
again: passing many rows out of a stateful call costs far more than the call.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

GROUPS = 1024
RUN_BITS = 12  # 4,096 neighbouring ids share a group

# Stands for a missing id, as pandas has no null in columns of whole numbers.
MISSING = -(2**63)


def id_group(ids: Column) -> Column:
    """The state group of an id."""
    return F.pmod(F.xxhash64(F.shiftright(ids, RUN_BITS)), F.lit(GROUPS)).cast("int")


def whole_ids(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(MISSING).cast("long"))


def pack(*columns) -> bytes:
    """Columns of whole numbers, of equal length, as bytes."""
    return zlib.compress(np.diff(np.array(columns, np.int64), axis=1, prepend=0).tobytes(), 1)


def unpack(packed: bytes, n_columns: int) -> np.ndarray:
    """The columns that were given to ``pack``, as the rows of an array."""
    return np.frombuffer(zlib.decompress(packed), np.int64).reshape(n_columns, -1).cumsum(axis=1)


def folded(rows: pd.DataFrame) -> pd.DataFrame:
    """All rows as one row that holds an array for each column."""
    return pd.DataFrame({c: [rows[c].to_numpy()] for c in rows})


def array_types(columns: dict[str, str]) -> str:
    """The schema of ``folded`` rows with these columns and types."""
    return ", ".join(f"{name} array<{kind}>" for name, kind in columns.items())


def unfolded(arrays: DataFrame) -> DataFrame:
    """The rows that were given to ``folded``."""
    return arrays.select(F.inline(F.arrays_zip(*arrays.columns)))


def _first_arrivals(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("_id")
    seen = unpack(state.get[0], 1)[0] if state.exists else np.empty(0, np.int64)
    if len(seen):
        at = np.searchsorted(seen, rows["_id"]).clip(max=len(seen) - 1)
        rows = rows[seen[at] != rows["_id"]]
    if len(rows):
        state.update((pack(np.sort(np.concatenate([seen, rows["_id"]]))),))
        yield folded(rows.drop(columns=["_id", "_group"]))


def first_arrivals(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """``columns`` of the streamed ``rows`` whose id has not come before.

    The columns hold whole numbers and no nulls.  All ids seen stay in the
    state, so a copy is recognised however late it comes.
    """
    keyed = rows.select(*columns, whole_ids(id_column).alias("_id"))
    return unfolded(keyed.withColumn("_group", id_group(F.col("_id"))).groupBy("_group").applyInPandasWithState(
        _first_arrivals, array_types(dict(rows.select(*columns).dtypes)), "seen binary", "append",
        GroupStateTimeout.NoTimeout,
    ))
