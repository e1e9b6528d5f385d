"""Collapse redelivered rows.

Feeds deliver some rows more than once; rows sharing a ``line_id`` (or a
price update's ``seq``) are identical copies.  ``dropDuplicates`` on the key
is planned as an aggregate with a map-side partial step, so copies collapse
inside each task before the shuffle: even a key whose copies were a third of
all rows sends at most one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` (rows sharing it are copies)."""
    return df.dropDuplicates([key])


def dedupe_receipt_lines(receipt_lines: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``, values as stored; nothing else changes."""
    return distinct_by_key(receipt_lines, "line_id")


def dedupe_within_receipts(receipt_lines: DataFrame) -> DataFrame:
    """The rows of ``dedupe_receipt_lines``, laid out by receipt.

    Copies of a line name the same receipt, so the shuffle that brings them
    together also serves what follows per receipt, such as the join to the
    receipts.  Lines are sorted there, which that join needs anyway, and a copy
    follows its original, so no task holds all its lines in a hash table.
    Lines without an id count as copies of one line.
    """
    unnumbered = dedupe_receipt_lines(receipt_lines.where(F.col("line_id").isNull()))
    lines = receipt_lines.where(F.col("line_id").isNotNull()).unionByName(unnumbered)
    return first_of_equals(lines.repartition("receipt_id"), "receipt_id", "line_id").drop("_previous")


def first_of_equals(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows whose ``value`` isn't that of the row before them, in order within ``group``.

    ``_previous`` is the value of the row before; the first row has none.
    """
    before = F.lag(value).over(Window.partitionBy(group).orderBy(value))
    return df.withColumn("_previous", before).where(F.coalesce(F.col("_previous") != F.col(value), F.lit(True)))


def lines_are_distinct(tables) -> bool:
    """Whether ``tables`` declares its receipt lines distinct already (the
    clean tables written by the loader do), so no dedupe shuffle is needed."""
    return bool(getattr(tables, "lines_distinct", False))


def distinct_lines(tables) -> DataFrame:
    """The receipt lines of ``tables``, once per ``line_id``."""
    lines = tables["receipt_lines"]
    return lines if lines_are_distinct(tables) else dedupe_receipt_lines(lines)


def dedupe_price_updates(price_updates: DataFrame) -> DataFrame:
    """One row per distinct ``seq``."""
    return distinct_by_key(price_updates, "seq")
