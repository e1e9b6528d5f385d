"""Running sales totals kept up to date as receipt lines stream in.

Redelivered lines are dropped by their ``line_id`` (the seen ids are kept
packed, as a state row per line outgrows the executors on long feeds), then
lines are summed per customer or per product.  The aggregate combines inside
each task before its shuffle, so the best-selling product costs one row per
task and comes out exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.money import line_amount
from rackline.schemas import MONEY
from rackline.streaming.packed import first_arrivals


def _valid_stream_lines(lines: DataFrame) -> DataFrame:
    kept = lines.where(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0)
        & F.col("receipt_id").isNotNull() & F.col("product_id").isNotNull()
    ).withColumn("cents", (line_amount() * 100).cast("long"))
    new = first_arrivals(kept, "line_id", ["receipt_id", "product_id", "quantity", "cents"])
    return new.withColumn("amount", (F.col("cents") * F.lit(Decimal("0.01"))).cast(MONEY))


def customer_totals(lines: DataFrame, tables) -> DataFrame:
    """Per customer: spend and units on valid lines of known receipts,
    customers and products (static tables from ``tables``)."""
    valid = _valid_stream_lines(lines)
    valid = valid.join(tables["products"].select("product_id"), "product_id", "left_semi")
    receipts = tables["receipts"].select("receipt_id", "customer_id").join(
        tables["customers"].select("customer_id"), "customer_id", "left_semi"
    )
    fact = valid.join(receipts, "receipt_id")
    return fact.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_spent"),
        F.sum("quantity").cast("long").alias("units_bought"),
    )


def product_totals(lines: DataFrame, tables) -> DataFrame:
    """Per product: units and revenue on valid lines of known receipts and products."""
    valid = _valid_stream_lines(lines)
    valid = valid.join(tables["products"].select("product_id"), "product_id", "left_semi")
    fact = valid.join(tables["receipts"].select("receipt_id"), "receipt_id", "left_semi")
    return fact.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )
