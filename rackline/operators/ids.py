"""New ids for appended rows without a single-partition window.

Appended rows get ascending ids after the current maximum, in a stated
order.  A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` gives gaps that change with partitioning;
instead the row number is a running count from the chunked ordered scan,
which spreads the work and is deterministic for a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.operators.scan import ROWS_PER_CHUNK, prefix_aggregate


def assign_ids(
    rows: DataFrame,
    id_column: str,
    order: list[str],
    start_after: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order``.

    ``order`` must be a total order over ``rows`` (append a unique column to
    break ties), so reruns give every row the same id.
    """
    counted = prefix_aggregate(
        rows.withColumn("_one", F.lit(1).cast("long")), [], order, "_one", "_n",
        rows_per_chunk=rows_per_chunk,
    )
    return counted.withColumn(id_column, F.col("_n") + F.lit(start_after)).drop("_one", "_n")


def max_id(existing: DataFrame, id_column: str) -> int:
    """Largest id in use (0 when the table is empty)."""
    row = existing.agg(F.max(id_column).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])
