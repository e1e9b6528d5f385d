"""The sales fact: which receipt lines count, and what they are worth.

A line counts once per ``line_id`` (redelivered copies collapse), only with
a positive quantity and unit price, and is worth unit price times quantity;
the amount the till sent is ignored.  A line takes its time from its
receipt; a receipt without a time was sold at load time (``as_of``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.dates import ntz, sold_on_or_after
from rackline.functions.money import line_amount
from rackline.operators.dedupe import dedupe_receipt_lines, dedupe_within_receipts, lines_are_distinct


def line_amounts(receipt_lines: DataFrame) -> DataFrame:
    """Every distinct line repriced, with the till's amount and a flag.

    ``corrected`` is true when the till sent no amount or a different one.
    """
    lines = dedupe_receipt_lines(receipt_lines)
    amount = line_amount()
    sent = F.col("amount")
    return lines.select(
        "line_id",
        "unit_price",
        "quantity",
        amount.alias("amount"),
        sent.alias("sent_amount"),
        (~sent.eqNullSafe(amount)).alias("corrected"),
    )


def valid_lines(receipt_lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct lines with quantity > 0 and unit_price > 0, repriced.

    The validity filter runs before the dedupe so it reaches the Parquet
    scan; copies are identical, so filtering first changes nothing.  With
    ``distinct`` the lines are known to be distinct and are not shuffled.
    """
    kept = receipt_lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    if not distinct:
        kept = dedupe_within_receipts(kept)
    return kept.withColumn("amount", line_amount())


def receipts_in_window(
    receipts: DataFrame, as_of: datetime, cutoff: datetime | None = None
) -> DataFrame:
    """Receipts with ``sold_at`` defaulted to ``as_of``, optionally kept only
    from ``cutoff`` on (inclusive, no upper bound)."""
    if cutoff is not None:
        receipts = receipts.where(sold_on_or_after(F.col("sold_at"), as_of, cutoff))
    return receipts.withColumn("sold_at", F.coalesce(F.col("sold_at"), ntz(as_of)))


def lines_with_receipts(
    lines: DataFrame,
    receipts: DataFrame,
    as_of: datetime,
    cutoff: datetime | None = None,
    receipt_columns: tuple[str, ...] = ("customer_id", "address_id", "sold_at"),
) -> DataFrame:
    """Inner join of lines to their receipts (lines of unknown receipts drop)."""
    r = receipts_in_window(receipts, as_of, cutoff).select("receipt_id", *receipt_columns)
    return lines.join(r, "receipt_id")


def trailing_window_lines(
    tables, as_of: datetime, months: int = 12
) -> DataFrame:
    """Valid lines whose sale time is on or after ``as_of`` minus ``months``."""
    from rackline.functions.dates import month_cutoff

    cutoff = month_cutoff(as_of, months)
    lines = valid_lines(tables["receipt_lines"], lines_are_distinct(tables)).select(
        "line_id", "receipt_id", "product_id", "quantity", "amount"
    )
    joined = lines_with_receipts(
        lines, tables["receipts"], as_of, cutoff, ("customer_id", "sold_at")
    )
    return joined.select(
        "line_id", "receipt_id", "customer_id", "product_id", "sold_at", "quantity", "amount"
    )
