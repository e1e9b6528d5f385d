"""Copies of a line collapse in the shuffle that also brings a receipt's lines together."""

from __future__ import annotations

from decimal import Decimal

from rackline.operators.dedupe import dedupe_within_receipts
from rackline.operators.sales import valid_lines


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_copies_and_lines_without_an_id_collapse(spark):
    rows = [(1, 7), (1, 7), (2, 7), (3, None), (3, None), (None, 8), (None, 8)]
    lines = spark.createDataFrame(rows, "line_id long, receipt_id long")
    kept = [tuple(r) for r in dedupe_within_receipts(lines).collect()]
    assert sorted(kept, key=str) == sorted([(1, 7), (2, 7), (3, None), (None, 8)], key=str)


def test_work_per_receipt_needs_no_further_shuffle(spark):
    lines = spark.createDataFrame([(1, 7), (2, 7)], "line_id long, receipt_id long")
    kept = dedupe_within_receipts(lines)
    assert _shuffles(kept.groupBy("receipt_id").count()) == _shuffles(kept)


def test_valid_lines_join_their_receipts_without_another_shuffle(spark):
    lines = spark.createDataFrame(
        [(1, 7, 2, Decimal("3.50"))], "line_id long, receipt_id long, quantity int, unit_price decimal(12,2)")
    kept = valid_lines(lines)
    assert _shuffles(kept.groupBy("receipt_id").count()) == _shuffles(kept)


def test_copies_are_found_by_sorting_not_in_a_hash_table(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "line_id long, receipt_id long")
    plan = dedupe_within_receipts(lines)._jdf.queryExecution().executedPlan().toString()
    # Only lines without an id are grouped.
    assert "keys=[line_id" in plan and "keys=[receipt_id" not in plan
