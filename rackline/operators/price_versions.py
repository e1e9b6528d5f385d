"""Price history with two times: when a price held, and when the shop knew it.

Updates arrive late, so what the history said on a past day differs from what
it says now.  Inserting the updates in order of arrival changes it little each
time: an update splits the span of the one before it and ends at the one after
it, so every update adds at most two rows.

An update that is the newest of its product on arrival follows the newest one
so far, which a chunked running maximum finds.  A late update lies between two
that came in order; its neighbours are these or other late ones of that gap,
so only the late updates of one gap need to be seen together.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.operators.joins import checked_broadcast
from rackline.operators.prices import usable_updates
from rackline.operators.scan import ROWS_PER_CHUNK, prefix_aggregate, seconds_ordinal
from rackline.session import cut_lineage

UPDATE = "struct<changed_at:timestamp_ntz,seq:bigint,price:decimal(12,2)>"


def nearest_earlier(updates: Iterable[dict], edge: dict | None) -> list[dict | None]:
    """For each update the nearest one before it in the list that arrived earlier, else ``edge``."""
    open_, found = [], []
    for update in updates:
        while open_ and open_[-1]["seq"] > update["seq"]:
            open_.pop()
        found.append(open_[-1] if open_ else edge)
        open_.append(update)
    return found


def _place_late(gap: pa.Table) -> pa.Table:
    """Neighbours, on their arrival, of the late updates between two that came in order."""
    rows = sorted(gap.to_pylist(), key=lambda r: (r["update"]["changed_at"], r["update"]["seq"]))
    updates = [r["update"] for r in rows]
    before = nearest_earlier(updates, rows[0]["before"])
    after = nearest_earlier(reversed(updates), rows[0]["after"])[::-1]
    placed = [r | {"before": b, "after": a} for r, b, a in zip(rows, before, after, strict=True)]
    return pa.Table.from_pylist(placed, schema=gap.schema)


def price_history_two_times(tables, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One row per update and each span that it was seen to hold.

    The shop's clock stands at the newest ``changed_at`` received so far, of
    whatever product; an update is known from that moment.  For any product,
    time and moment at most one row applies: the one with
    ``valid_from <= time < valid_to`` and ``known_from <= moment < known_to``,
    where a null end is open.
    """
    feed = prefix_aggregate(usable_updates(tables["price_updates"]), [], ["seq"], "changed_at", "known_at",
                            how="max", rows_per_chunk=rows_per_chunk)
    known = cut_lineage(
        feed.join(checked_broadcast(tables["products"].select("product_id")), "product_id", "left_semi").select(
            "product_id", "known_at", "seq",
            F.struct("changed_at", "seq", F.col("new_price").alias("price")).cast(UPDATE).alias("update")),
        "known_updates")
    arrived = prefix_aggregate(known, ["product_id"], ["seq"], "update", "before", how="max", inclusive=False,
                               rows_per_chunk=rows_per_chunk)
    is_newest = F.col("before").isNull() | (F.col("update.changed_at") >= F.col("before.changed_at"))
    arrived = cut_lineage(arrived.withColumn("newest", F.when(is_newest, F.col("update"))), "arrived_updates")

    columns = ["product_id", "known_at", "update", "before", "after"]
    in_order = arrived.where("newest is not null").withColumn("after", F.lit(None).cast(UPDATE)).select(columns)
    gaps = prefix_aggregate(
        arrived.drop("before"), ["product_id"], ["update"], "newest", "before", how="max",
        ordinal=seconds_ordinal("update.changed_at"), rows_per_chunk=rows_per_chunk,
    ).where("newest is null")
    ends = in_order.select(F.col("product_id").alias("_product"), F.col("before.seq").alias("_start"),
                           F.col("update").alias("after"))
    late = gaps.join(ends, (F.col("product_id") == F.col("_product")) & F.col("before.seq").eqNullSafe(F.col("_start")))
    placed_late = (
        late.select(columns).withColumn("gap", F.col("after.seq")).groupBy("gap")
        .applyInArrow(_place_late, in_order.withColumn("gap", F.col("after.seq")).schema).drop("gap")
    )

    span = lambda held, end: F.struct(F.col(held).alias("held"), F.col(f"{end}.changed_at").alias("valid_to"))
    spans = in_order.unionByName(placed_late).select(
        "product_id", F.col("known_at").alias("known_from"), F.col("update.seq").alias("_by"),
        F.inline(F.array(span("update", "after"), span("before", "update"))),
    ).where("held is not null")
    replaced = F.lead("known_from").over(Window.partitionBy("held.seq").orderBy("_by"))
    return spans.withColumn("known_to", replaced).select(
        "held.seq", "product_id", "held.price", F.col("held.changed_at").alias("valid_from"), "valid_to",
        "known_from", "known_to",
    ).where("(valid_to is null or valid_from < valid_to) and (known_to is null or known_from < known_to)")
