"""What the price and stock histories say about sales and stock levels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.dates import DEFAULT_AS_OF, ntz
from rackline.operators.dedupe import lines_are_distinct
from rackline.operators.latest import latest_per_key
from rackline.operators.prices import price_change_log
from rackline.operators.sales import lines_with_receipts, valid_lines
from rackline.operators.scan import ROWS_PER_CHUNK, prefix_aggregate, previous_row, seconds_ordinal
from rackline.session import cut_lineage

WIDE_MONEY = "decimal(22,2)"


def price_change_effect(tables, as_of: datetime = DEFAULT_AS_OF, days: int = 28,
                        rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each of its price changes.

    Changes whose time after isn't complete at ``as_of`` are left out.  The
    sums are differences of running totals, read where each period starts and
    ends, so that neither a best-seller's lines nor many changes close
    together multiply.
    """
    changes = cut_lineage(
        price_change_log(tables, rows_per_chunk).where(F.col("changed_at") <= ntz(as_of - timedelta(days=days))),
        "price_changes")
    lines = valid_lines(tables["receipt_lines"], lines_are_distinct(tables)).select(
        "line_id", "receipt_id", "product_id", "quantity", "amount")
    # Every period ends by ``as_of``, so sales from then on, which include those without a time, count in none.
    sold = lines_with_receipts(lines, tables["receipts"], as_of, None, ("sold_at",)).where(F.col("sold_at") < ntz(as_of)).select(
        "product_id", F.col("sold_at").alias("at"), F.lit(1).alias("is_sale"),
        F.col("quantity").cast("long").alias("units"), F.col("amount").cast(WIDE_MONEY).alias("amount"))
    period = F.make_dt_interval(days=F.lit(days))
    edge = lambda name, at: F.struct(F.lit(name).alias("edge"), at.alias("at"))
    edges = changes.select("product_id", F.col("price_change_id").alias("id"), F.inline(F.array(
        edge("start", F.col("changed_at") - period), edge("change", F.col("changed_at")), edge("end", F.col("changed_at") + period))))
    # At one instant edges come before sales, which thus count from the edge on.
    timeline = cut_lineage(
        edges.withColumns({"is_sale": F.lit(0), "units": F.lit(0).cast("long"), "amount": F.lit(0).cast(WIDE_MONEY)})
        .unionByName(sold, allowMissingColumns=True), "sales_and_changes")
    # Only edges are read and they add nothing, so rows of one instant and kind may come in any order.
    totals = prefix_aggregate(
        timeline, ["product_id"], ["at", "is_sale"], ["units", "amount"], ["units_so_far", "amount_so_far"],
        ordinal=seconds_ordinal("at"), rows_per_chunk=rows_per_chunk)
    at = lambda name, value: F.max(F.when(F.col("edge") == name, F.col(f"{value}_so_far")))
    between = lambda start, end, value: at(end, value) - at(start, value)
    sums = totals.where("is_sale = 0").groupBy(F.col("id").alias("price_change_id")).agg(
        between("start", "change", "units").alias("units_before"),
        between("start", "change", "amount").cast(WIDE_MONEY).alias("revenue_before"),
        between("change", "end", "units").alias("units_after"),
        between("change", "end", "amount").cast(WIDE_MONEY).alias("revenue_after"))
    return changes.join(sums, "price_change_id").select(
        "price_change_id", "product_id", "changed_at", "old_price", "new_price",
        "units_before", "revenue_before", "units_after", "revenue_after")


def stock_levels_by_month(tables, until: datetime = datetime(2024, 1, 1), allow_sellout: bool = False,
                          rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Average stock and time sold out of every product and month, from its first stored change to ``until``.

    The shop keeps the last unit of a product, so one left is sold out, unless
    ``allow_sellout``.  Each change closes the span of the stock before it,
    and ``until`` closes the last one; spans are then cut at months.
    """
    changes = tables["past_stock_changes"].where(F.col("changed_at") < ntz(until))
    levels = latest_per_key(changes, ["product_id", "changed_at"], ["stock_change_id"], ["new_stock"]).drop("stock_change_id")
    last = levels.select("product_id").distinct().select(
        "product_id", ntz(until).alias("changed_at"), F.lit(None).cast("int").alias("new_stock"))
    closed = previous_row(
        cut_lineage(levels.unionByName(last), "stock_levels"), ["product_id"], ["changed_at"], ["changed_at", "new_stock"],
        "held", ordinal=seconds_ordinal("changed_at"), rows_per_chunk=rows_per_chunk,
    ).where("held is not null")
    first_day = lambda c: F.trunc(F.col(c).cast("date"), "month")
    months = closed.select(
        "product_id", F.col("held.new_stock").cast("long").alias("stock"), F.col("held.changed_at").alias("start"),
        F.col("changed_at").alias("end"),
        F.explode(F.sequence(first_day("held.changed_at"), first_day("changed_at"), F.expr("interval 1 month"))).alias("month"))
    opens = F.col("month").cast("timestamp_ntz")
    closes = F.add_months("month", 1).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.greatest("start", opens), F.least("end", closes))
    floor = 0 if allow_sellout else 1
    return months.withColumn("seconds", seconds).where("seconds > 0").groupBy("product_id", "month").agg(
        F.sum("seconds").alias("seconds_covered"),
        F.sum(F.when(F.col("stock") <= floor, F.col("seconds")).otherwise(0)).alias("seconds_sold_out"),
        (F.sum(F.col("stock") * F.col("seconds")) / F.sum("seconds")).alias("average_stock"))
