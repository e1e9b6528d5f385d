"""Health of the incoming feeds: late receipts and redelivered rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.operators.joins import checked_broadcast
from rackline.operators.scan import ROWS_PER_CHUNK, prefix_aggregate


def late_receipts(tables, lateness: int = 3600, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Receipts whose sale time lies more than ``lateness`` seconds before the
    newest sale time already seen in arrival (receipt_id) order.

    The running maximum over all receipts is a chunked scan: each chunk of
    receipt ids is scanned on its own and inherits the maximum of the chunks
    before it, so no single task sees the whole feed.
    """
    timed = tables["receipts"].where(F.col("sold_at").isNotNull()).select("receipt_id", "sold_at")
    scanned = prefix_aggregate(
        timed, [], ["receipt_id"], "sold_at", "max_prior_sold_at",
        how="max", inclusive=False, rows_per_chunk=rows_per_chunk,
    )
    gap_us = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("max_prior_sold_at"))
    late = scanned.where(gap_us > F.lit(lateness * 1_000_000))
    return late.select(
        "receipt_id",
        "sold_at",
        "max_prior_sold_at",
        F.timestamp_diff("SECOND", F.col("sold_at"), F.col("max_prior_sold_at")).cast("long").alias("late_seconds"),
    )


def _repeated(df: DataFrame, table: str, key: str) -> DataFrame:
    # Keys are counted first, so that only the repeated rows are compared.
    # Their least and greatest row agree exactly when all copies are equal.
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(F.col(key).alias("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.join(checked_broadcast(repeated), same, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_id"),
        "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def repeated_deliveries(tables) -> DataFrame:
    """Keys of the line and price feeds delivered more than once."""
    parts = [
        _repeated(tables["receipt_lines"], "receipt_lines", "line_id"),
        _repeated(tables["price_updates"], "price_updates", "seq"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
