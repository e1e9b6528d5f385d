"""Takings per till, channel and day as receipts and their lines stream in.

Lines and receipts arrive in any order.  The sums of lines are kept until their
receipt is there, and the days of receipts for lines still to come; a receipt is
counted with its first valid line.  This state is packed, as a state row for every
line and receipt outgrows the executors.  What a micro-batch adds to each day, late
receipts to days long past included, is summed inside the tasks before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rackline.functions.dates import DEFAULT_AS_OF, ntz
from rackline.functions.money import line_amount
from rackline.streaming.packed import id_group, pack, unpack, whole_ids

KEYS = ["till_id", "channel", "day"]
TAKINGS = "till_id long, channel string, day date, receipts long, units_sold long, revenue decimal(22,2)"


def _match(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds up new lines per receipt and hands on those whose receipt is there."""
    rows = pd.concat(list(batches), ignore_index=True)
    packed = state.get if state.exists else (pack([]), pack([], [], []), pack([], [], []))
    seen = unpack(packed[0], 1)[0]
    waiting = pd.DataFrame(dict(zip(["receipt_id", "units_sold", "cents"], unpack(packed[1], 3))))
    dated = pd.DataFrame(dict(zip(["receipt_id", "day", "receipts"], unpack(packed[2], 3))))

    lines = rows[rows["is_line"]].drop_duplicates("line_id")
    lines = lines[~np.isin(lines["line_id"], seen)]
    arrived = rows.loc[~rows["is_line"], ["receipt_id", "day"]].assign(receipts=1)
    sums = pd.concat([waiting, lines[waiting.columns]]).groupby("receipt_id", as_index=False).sum()
    dated = pd.concat([dated, arrived]).astype("int64")

    found = sums.merge(dated, on="receipt_id")
    waiting = sums[~sums["receipt_id"].isin(dated["receipt_id"])]
    dated.loc[dated["receipt_id"].isin(found["receipt_id"]), "receipts"] = 0  # counted from now on
    dated = dated.sort_values("receipt_id")
    state.update((
        pack(np.sort(np.concatenate([seen, lines["line_id"]]))),
        pack(*(waiting[c] for c in waiting)), pack(*(dated[c] for c in dated)),
    ))
    yield found[["receipt_id", "day", "receipts", "units_sold", "cents"]]


def dated_sales(lines: DataFrame, receipts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per receipt with new lines ``receipt_id``, ``day`` and what to add: units, amount, and 1 receipt at its first line.

    No line or receipt is ever too late, so what has arrived stays in the state.
    """
    zero = F.lit(0).cast("long")
    valid = lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0) & F.col("receipt_id").isNotNull())
    sold = valid.select(
        "receipt_id", F.lit(True).alias("is_line"), whole_ids("line_id").alias("line_id"), zero.alias("day"),
        F.col("quantity").cast("long").alias("units_sold"), (line_amount() * 100).cast("long").alias("cents"))
    day = F.unix_date(F.to_date(F.coalesce("sold_at", ntz(as_of)))).cast("long")
    dated = receipts.where("receipt_id IS NOT NULL").select(
        "receipt_id", F.lit(False).alias("is_line"), zero.alias("line_id"), day.alias("day"),
        zero.alias("units_sold"), zero.alias("cents"))
    both = sold.unionByName(dated).withColumn("_group", id_group(F.col("receipt_id")))
    matched = both.groupBy("_group").applyInPandasWithState(
        _match, "receipt_id long, day long, receipts long, units_sold long, cents long",
        "seen binary, waiting binary, dated binary", "append", GroupStateTimeout.NoTimeout)
    return matched.select(
        "receipt_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "receipts", "units_sold",
        (F.col("cents") * F.lit(Decimal("0.01"))).cast("decimal(22,2)").alias("revenue"))


def summed(rows: DataFrame) -> DataFrame:
    """One row of ``TAKINGS`` per till, channel and day."""
    return rows.groupBy(*KEYS).agg(
        F.sum("receipts").alias("receipts"), F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def add_sales(takings: DataFrame, sales: DataFrame, tills: DataFrame) -> DataFrame:
    """``takings`` after newly arrived ``sales``; those of receipts without a till count under a null one."""
    per_receipt = sales.groupBy("receipt_id", "day").agg(*(F.sum(c).alias(c) for c in ("receipts", "units_sold", "revenue")))
    return summed(takings.unionByName(summed(per_receipt.join(tills, "receipt_id", "left"))))
