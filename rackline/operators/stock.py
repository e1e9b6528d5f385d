"""Stock checks, in-order admission of sale lines, ledger and closing stock.

The shop's rule for one sale line against live stock ``s``: refuse when
``s == 0`` (``zero_stock``) or ``s <= quantity`` (``insufficient``; with
``allow_sellout`` only ``s < quantity``), otherwise accept and lower ``s`` by
the quantity.  A refused line consumes nothing, so a later, smaller line can
still be accepted: admission is a fold over each product's lines in
``line_id`` order, not a running sum.

The fold is computed without ever gathering a product's lines in one place:

* Round 1 takes a running sum of quantities per product (a skew-safe chunked
  scan).  Every line before the first one that would break the rule is
  accepted; call that first line ``k`` and the stock it saw ``r``.
* After ``k`` stock never exceeds ``r``, so a later line with
  ``quantity >= r`` (``> r`` with sellout) is refused whatever happens; the
  others form the next round, starting from stock ``r``.
* ``r`` strictly falls from round to round (it is at most the refused line's
  quantity, which was below the previous ``r``), so few rounds are needed;
  each round only sees the shrinking tail.

The rounds leave per product a short list of breakpoints ``(k, r)``.  A line
is accepted unless it is a breakpoint, or lies after breakpoint ``i`` with a
quantity too large for ``r_i``.  The stock each line saw is then the opening
stock minus an exclusive running sum of accepted quantities.

Only the first round runs over every line.  Of the lines after a product's
first refusal (stock ``r``), at most ``(r - 1) // q`` of quantity ``q`` can
ever be accepted, and they are the earliest ones, so the later rounds fold a
set of at most about ``r * ln(r)`` lines per product however long its tail.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.functions.dates import ntz
from rackline.functions.money import line_amount
from rackline.operators.dedupe import dedupe_within_receipts, distinct_lines, lines_are_distinct
from rackline.operators.joins import checked_broadcast
from rackline.operators.latest import latest_per_key
from rackline.operators.scan import ROWS_PER_CHUNK, Chunking, plan_chunks, prefix_aggregate
from rackline.schemas import SALE_MOVEMENT
from rackline.session import cut_lineage

ACCEPTED = "accepted"
INVALID = "invalid"
NO_INVENTORY = "no_inventory"
ZERO_STOCK = "zero_stock"
INSUFFICIENT = "insufficient"
OK = "ok"


def opening_stock(inventory: DataFrame) -> DataFrame:
    """Stock per product from its inventory row with the greatest inventory_id."""
    return latest_per_key(inventory, ["product_id"], ["inventory_id"], ["stock"])


def _snapshot_status(stock, quantity, allow_sellout: bool):
    refused = (stock < quantity) if allow_sellout else (stock <= quantity)
    return (
        F.when(stock.isNull(), F.lit(NO_INVENTORY))
        .when(stock == 0, F.lit(ZERO_STOCK))
        .when(refused, F.lit(INSUFFICIENT))
        .otherwise(F.lit(OK))
    )


def line_stock_lookup(tables) -> DataFrame:
    """Every distinct line with the opening stock of its product (or null)."""
    lines = distinct_lines(tables).select("line_id", "product_id", "quantity")
    stock = checked_broadcast(opening_stock(tables["inventory"]).select("product_id", "stock"))
    return lines.join(stock, "product_id", "left").select(
        "line_id", "product_id", "quantity", "stock"
    )


def check_stock(tables, allow_sellout: bool = False) -> DataFrame:
    """Label every line against the opening snapshot, each line on its own."""
    looked_up = line_stock_lookup(tables)
    return looked_up.select(
        "line_id",
        "product_id",
        "quantity",
        "stock",
        _snapshot_status(F.col("stock"), F.col("quantity"), allow_sellout).alias("status"),
    )


def classified_lines(tables, sold_since: Column | None = None) -> DataFrame:
    """Distinct lines with validity and opening stock.

    Columns: line_id, receipt_id, product_id, unit_price, quantity, valid,
    start (opening stock of a known product, null without an inventory row).
    A line is valid with a positive quantity and unit price whose receipt and
    product exist; one with a null quantity or price is not.  With
    ``sold_since``, a condition on receipts, ``recent`` says whether the
    line's receipt meets it.
    """
    lines = tables["receipt_lines"].withColumn("_positive", has_positive_values())
    lines = (lines if lines_are_distinct(tables) else dedupe_within_receipts(lines)).select(
        "line_id", "receipt_id", "product_id", "unit_price", "quantity", "_positive"
    )
    marks = {"_has_receipt": F.lit(True)} | ({} if sold_since is None else {"recent": sold_since})
    receipts = checked_broadcast(
        tables["receipts"].select("receipt_id", *[mark.alias(name) for name, mark in marks.items()])
    )
    # One small table says all about a product, so lines are joined by product once.
    stock = opening_stock(tables["inventory"]).select("product_id", F.col("stock").alias("start"))
    products = checked_broadcast(
        tables["products"].select("product_id", F.lit(True).alias("_has_product")).join(stock, "product_id", "left")
    )
    joined = lines.join(receipts, "receipt_id", "left").join(products, "product_id", "left")
    valid = F.col("_positive") & F.col("_has_receipt").isNotNull() & F.col("_has_product").isNotNull()
    return joined.select(
        "line_id", "receipt_id", "product_id", "unit_price", "quantity", valid.alias("valid"), "start",
        *(name for name in marks if name == "recent"),
    )


def has_positive_values() -> Column:
    """True for a positive quantity and unit price, false for anything else, nulls included."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


def is_valid_line() -> Column:
    """True for a positive quantity and price of a known receipt and product, false for anything else."""
    return has_positive_values() & F.col("_has_receipt").isNotNull() & F.col("_has_product").isNotNull()


def admission_breakpoints(
    candidates: DataFrame,
    allow_sellout: bool = False,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Per product, the sorted breakpoints ``[(round, k, r)]`` of the fold.

    ``candidates``: product_id, line_id, quantity (> 0), start (stock before
    the product's first candidate).  Products never refusing are absent.
    Every round's lines are a subset of the candidates, so one chunking of
    the line ids serves all rounds.
    """
    pending = candidates.select("product_id", "line_id", "quantity", "start")
    if chunking is None:
        chunking = plan_chunks(pending, F.col("line_id"), rows_per_chunk, "product_id")
    found: list[DataFrame] = []
    round_no = 0
    while True:
        round_no += 1
        scanned = prefix_aggregate(
            pending, ["product_id"], ["line_id"], "quantity", "_cum", chunking=chunking,
        )
        left = F.col("start") - F.col("_cum")
        scanned = cut_lineage(
            scanned.withColumn("_ok", (left >= 0) if allow_sellout else (left > 0))
        )
        first_bad = scanned.where(~F.col("_ok")).groupBy("product_id").agg(
            F.min(F.struct("line_id", "_cum", "quantity", "start")).alias("_v")
        )
        # One row per product that refused a line: small, and cheap to
        # recompute from the written scan.
        points = first_bad.select(
            "product_id",
            F.lit(round_no).alias("round"),
            F.col("_v.line_id").alias("k"),
            (F.col("_v.start") - F.col("_v._cum") + F.col("_v.quantity")).alias("r"),
        )
        found.append(points)
        fits_later = (F.col("quantity") <= F.col("r")) if allow_sellout else (
            F.col("quantity") < F.col("r")
        )
        nxt = (
            scanned.join(checked_broadcast(points), "product_id")
            .where((F.col("line_id") > F.col("k")) & fits_later)
            .select("product_id", "line_id", "quantity", F.col("r").alias("start"))
        )
        if nxt.isEmpty():
            break
        pending = nxt
    union = found[0]
    for extra in found[1:]:
        union = union.unionByName(extra)
    return union.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("round", "k", "r"))).alias("breakpoints")
    )


def _accepted_by_breakpoints(allow_sellout: bool):
    """Acceptance of a line from its product's breakpoints (see module notes)."""
    bp = F.col("breakpoints")
    line = F.col("line_id")
    qty = F.col("quantity")
    passed = F.size(F.filter(bp, lambda b: b["k"] < line))
    is_break = F.exists(bp, lambda b: b["k"] == line)
    last_r = F.element_at(bp, F.greatest(passed, F.lit(1)))["r"]
    fits = (qty <= last_r) if allow_sellout else (qty < last_r)
    return F.when(bp.isNull(), F.lit(True)).otherwise((~is_break) & ((passed == 0) | fits))


def _tail_candidates(tail: DataFrame, allow_sellout: bool, chunking: Chunking) -> DataFrame:
    """Lines after each product's first refusal that could still be accepted.

    With stock ``r`` left at the first refusal, stock never exceeds ``r``
    again, so of the later lines of quantity ``q`` only the first
    ``(r - 1) // q`` (``r // q`` with sellout) can be accepted: each one
    accepted takes ``q`` and the next one of that quantity is refused once
    stock is down to ``q``.  Lines are counted in chunks, so a hot product's
    tail never meets in one task.
    """
    room = F.col("r") if allow_sellout else F.col("r") - 1
    fitting = tail.where(F.col("quantity") <= room).select(
        "product_id", "line_id", "quantity", "r", F.lit(1).cast("long").alias("_one"))
    ranked = prefix_aggregate(fitting, ["product_id", "quantity"], ["line_id"], "_one", "_rank", chunking=chunking)
    return ranked.where(F.col("_rank") <= F.floor(room / F.col("quantity"))).select(
        "product_id", "line_id", "quantity", F.col("r").alias("start"))


@dataclass(frozen=True)
class Admission:
    """What the in-order check decided, before it is spelled out line by line.

    ``lines`` holds every line; its ``start`` is the stock that the line would
    see if no line before it were refused.  From a product's first refusal on
    that is too little for any line, so lines that fit were all accepted, and
    of the others (``short``) only those of ``late`` were.  ``points`` holds
    each refusing product's first refused line ``k`` and the stock ``r`` left then.
    """

    lines: DataFrame
    short: DataFrame
    points: DataFrame
    late: DataFrame
    chunking: Chunking
    allow_sellout: bool

    def fitting(self) -> DataFrame:
        """Lines accepted before their product's first refusal."""
        return self.lines.where(_stocked() & ~_too_little(self.allow_sellout))

def _stocked() -> Column:
    """Whether a line is valid and of a product with an inventory row."""
    return F.col("valid") & F.col("start").isNotNull()


def _too_little(allow_sellout: bool) -> Column:
    stock, quantity = F.col("start"), F.col("quantity")
    return (stock < quantity) if allow_sellout else (stock <= quantity)


def _position() -> Column:
    """Where a line stands in its product's order; one without id comes first."""
    return F.coalesce("line_id", F.lit(-2**63))


def settle_lines(lines: DataFrame, chunking: Chunking, allow_sellout: bool = False,
                 rows_per_chunk: int = ROWS_PER_CHUNK) -> Admission:
    """Fold lines, as ``classified_lines`` gives them, in line_id order per product.

    One running sum over every line settles everything up to each product's
    first refusal.  The few later lines that could still be accepted are
    folded in rounds on their own.  Columns beyond those needed are kept.
    """
    if chunking.bounds:
        lines = cut_lineage(lines, "classified")  # a scan in chunks reads its rows twice
    asked = F.when(F.col("valid"), F.col("quantity")).otherwise(0)
    scanned = prefix_aggregate(
        lines.withColumn("_asked", asked), ["product_id"], ["line_id"], "_asked", "_asked_before",
        inclusive=False, chunking=chunking,
    )
    scanned = cut_lineage(
        scanned.withColumn("start", F.col("start") - F.col("_asked_before")).select(*lines.columns), "admission")
    short = scanned.where(_stocked() & _too_little(allow_sellout))
    at = _position()
    points = cut_lineage(
        short.groupBy("product_id").agg(F.min(at).alias("k"), F.min_by("start", at).alias("r")), "admission_points")

    tail = short.select("product_id", "line_id", "quantity").join(checked_broadcast(points), "product_id")
    hopeful = cut_lineage(
        _tail_candidates(tail.where(F.col("line_id") > F.col("k")), allow_sellout, chunking), "admission_tail")
    late = hopeful.limit(0)
    if not hopeful.isEmpty():
        breakpoints = admission_breakpoints(hopeful, allow_sellout, rows_per_chunk)
        judged = hopeful.join(checked_broadcast(breakpoints), "product_id", "left")
        late = cut_lineage(judged.where(_accepted_by_breakpoints(allow_sellout)).select(*hopeful.columns), "admission_late")
    return Admission(scanned, short, points, late.select("product_id", "line_id", "quantity"), chunking, allow_sellout)


def settle_sales(tables, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK,
                 carry: tuple[str, ...] = (), sold_since: Column | None = None) -> Admission:
    """Admit every distinct line of ``tables``; ``carry`` names further columns of ``classified_lines`` to keep."""
    lines = classified_lines(tables, sold_since).select("line_id", "product_id", "quantity", "valid", "start", *carry)
    # Counted with their copies, so that the lines needn't be written first.
    chunking = plan_chunks(tables["receipt_lines"], F.col("line_id"), rows_per_chunk, "product_id")
    return settle_lines(lines, chunking, allow_sellout, rows_per_chunk)


def line_outcomes(admission: Admission) -> DataFrame:
    """Status of every line, and the stock before and after it.

    Only lines from a product's first refusal on need another running sum.
    """
    own = [c for c in admission.lines.columns if c not in ("valid", "start")]
    late = admission.late.select("line_id", F.lit(True).alias("_late"))
    tail = admission.short.join(checked_broadcast(admission.points), "product_id").join(
        checked_broadcast(late), "line_id", "left").withColumn("_accepted", F.col("_late").isNotNull())
    tail = prefix_aggregate(
        tail.withColumn("_used", F.when(F.col("_accepted"), F.col("quantity")).otherwise(F.lit(0))),
        ["product_id"], ["line_id"], "_used", "_used_before", inclusive=False, chunking=admission.chunking,
    ).withColumn("_before", F.col("r") - F.col("_used_before"))
    head = admission.fitting().withColumns({"_accepted": F.lit(True), "_before": F.col("start")})

    accepted, before = F.col("_accepted"), F.col("stock_before")
    seen = [*own, "_accepted", F.col("_before").cast("int").alias("stock_before")]
    admitted = head.select(*seen).unionByName(tail.select(*seen)).withColumns({
        "status": F.when(accepted, F.lit(ACCEPTED)).when(before == 0, F.lit(ZERO_STOCK)).otherwise(F.lit(INSUFFICIENT)),
        "stock_after": F.when(accepted, before - F.col("quantity")).otherwise(before).cast("int"),
    })
    others = admission.lines.where(~_stocked()).withColumns({
        "status": _unstocked_status(), "stock_before": F.lit(None).cast("int"), "stock_after": F.lit(None).cast("int")})
    cols = ["line_id", "product_id", "quantity", "status", "stock_before", "stock_after"]
    cols += [c for c in own if c not in cols]
    return admitted.select(*cols).unionByName(others.select(*cols))


def _unstocked_status() -> Column:
    return F.when(~F.col("valid"), F.lit(INVALID)).otherwise(F.lit(NO_INVENTORY))


def units_sold(admission: Admission) -> DataFrame:
    """Accepted units per product (``_sold``), without spelling out the lines."""
    accepted = admission.fitting().select("product_id", "quantity").unionByName(
        admission.late.select("product_id", "quantity"))
    return accepted.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("_sold"))


def admit_sales(
    tables, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Outcome of every distinct line admitted in line_id order against live stock.

    Columns: line_id, product_id, quantity, status, stock_before, stock_after.
    """
    return line_outcomes(settle_sales(tables, allow_sellout, rows_per_chunk))


def sale_movement_id(movement_types: DataFrame) -> int | None:
    """The id of the movement type labelled exactly 'SALE'.

    Labels are unique, so this is one scalar read from a tiny table.
    """
    row = (
        movement_types.where(F.col("movement_type") == F.lit(SALE_MOVEMENT))
        .agg(F.min("movement_type_id").alias("id"))
        .first()
    )
    return None if row is None else row["id"]


def ledger_rows(admitted: DataFrame, movement_types: DataFrame, as_of: datetime) -> DataFrame:
    """One SALE ledger row per accepted line."""
    sale = F.lit(sale_movement_id(movement_types)).cast("long")
    accepted = admitted.where(F.col("status") == ACCEPTED)
    return accepted.select(
        F.col("line_id").alias("stock_change_id"),
        "product_id",
        sale.alias("movement_type_id"),
        ntz(as_of).alias("changed_at"),
        F.col("stock_before").alias("old_stock"),
        F.col("stock_after").alias("new_stock"),
        F.col("quantity").alias("stock_delta"),
    )


def stock_ledger(
    tables, as_of: datetime, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Before/after stock records for the lines admitted in order."""
    admitted = admit_sales(tables, allow_sellout, rows_per_chunk)
    return ledger_rows(admitted, tables["movement_types"], as_of)


def closing_from_outcomes(inventory: DataFrame, admitted: DataFrame) -> DataFrame:
    """Inventory rows lowered by accepted quantities.

    Only the row that supplied a product's opening stock (greatest
    inventory_id) is lowered; other rows of the product keep their stock.
    """
    sold = (
        admitted.where(F.col("status") == ACCEPTED)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("_sold"))
    )
    return closing_from_units(inventory, sold)


def closing_from_units(inventory: DataFrame, sold: DataFrame) -> DataFrame:
    """Inventory rows lowered by the units sold per product (``_sold``)."""
    used_row = opening_stock(inventory).select("product_id", F.col("inventory_id").alias("_used_id"))
    sold = cut_lineage(sold.join(used_row, "product_id"), "units_sold")
    inv = inventory.select("inventory_id", "product_id", F.col("stock").alias("opening_stock"))
    joined = inv.join(checked_broadcast(sold), "product_id", "left")
    sold_units = F.when(
        F.col("inventory_id") == F.col("_used_id"), F.col("_sold")
    ).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "inventory_id",
        "product_id",
        "opening_stock",
        sold_units.alias("sold_units"),
        (F.col("opening_stock") - sold_units).cast("int").alias("stock"),
    )


def closing_inventory(
    tables, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Inventory after admitting all lines in order (one row per inventory row)."""
    admission = settle_sales(tables, allow_sellout, rows_per_chunk)
    return closing_from_units(tables["inventory"], units_sold(admission))


def refused_sales_by_product(
    tables, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Per product and refusal reason: number of lines and units refused.

    A product is out of stock from its first refusal on if nothing was left
    then, else after the later line that took the rest, if one did.  All other
    lines that came too late for the stock were refused as insufficient,
    except those accepted, which are taken off again.
    """
    admission = settle_sales(tables, allow_sellout, rows_per_chunk)
    last = admission.late.groupBy("product_id").agg(
        F.sum("quantity").alias("_taken"), F.max("line_id").alias("_last"))
    emptied = admission.points.join(last, "product_id", "left").select(
        "product_id",
        F.when(F.col("r") == 0, F.col("k")).when(F.col("r") == F.col("_taken"), F.col("_last") + 1).alias("_empty_from"),
    ).where(F.col("_empty_from").isNotNull())
    is_empty = F.coalesce(_position() >= F.col("_empty_from"), F.lit(False))
    one, quantity = F.lit(1).alias("lines"), F.col("quantity").cast("long").alias("units")
    refused = admission.short.join(checked_broadcast(emptied), "product_id", "left").select(
        "product_id", F.when(is_empty, F.lit(ZERO_STOCK)).otherwise(F.lit(INSUFFICIENT)).alias("status"), one, quantity)
    accepted_after_all = admission.late.select(
        "product_id", F.lit(INSUFFICIENT).alias("status"), F.lit(-1).alias("lines"), (-quantity).alias("units"))
    others = admission.lines.where(~_stocked()).select("product_id", _unstocked_status().alias("status"), one, quantity)
    return (
        refused.unionByName(accepted_after_all).unionByName(others)
        .groupBy("product_id", "status")
        .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
        .where(F.col("lines") > 0)
    )


def oversold_products(tables) -> DataFrame:
    """Products whose valid requested units exceed their opening stock."""
    lines = classified_lines(tables).where(F.col("valid") & F.col("start").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.first("start").alias("opening_stock"),
        F.sum("quantity").cast("long").alias("units_requested"),
        F.count(F.lit(1)).alias("lines"),
        F.max("quantity").alias("max_quantity"),
    )
    return per_product.where(F.col("units_requested") > F.col("opening_stock")).select(
        "product_id", "opening_stock", "units_requested", "lines", "max_quantity"
    )


def batch_violations(tables, allow_sellout: bool = False) -> DataFrame:
    """Why an all-or-nothing posting of every line would fail (empty: it commits).

    Line rows carry the first reason that applies, checked against opening
    stock; product rows (null line_id) flag products whose lines without a
    line violation together exceed opening stock.
    """
    lines = cut_lineage(classified_lines(tables))
    stock = F.col("start")
    qty = F.col("quantity")
    refused = (stock < qty) if allow_sellout else (stock <= qty)
    reason = (
        F.when(~F.col("valid"), F.lit(INVALID))
        .when(stock.isNull(), F.lit(NO_INVENTORY))
        .when(stock == 0, F.lit(ZERO_STOCK))
        .when(refused, F.lit(INSUFFICIENT))
    )
    judged = lines.withColumn("reason", reason)
    line_rows = judged.where(F.col("reason").isNotNull()).select(
        "line_id", "product_id", "reason"
    )
    product_rows = (
        judged.where(F.col("reason").isNull())
        .groupBy("product_id")
        .agg(F.sum(qty).alias("_total"), F.first("start").alias("_start"))
        .where(F.col("_total") > F.col("_start"))
        .select(F.lit(None).cast("long").alias("line_id"), "product_id", F.lit("oversold").alias("reason"))
    )
    return line_rows.unionByName(product_rows)


def batch_postings(
    tables, as_of: datetime, rows_per_chunk: int = ROWS_PER_CHUNK
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Priced lines, closing inventory and ledger of a committed batch.

    Every line is applied against opening stock; the ledger chains per
    product in line_id order.  Only meaningful when ``batch_violations`` is
    empty.
    """
    lines = classified_lines(tables)
    priced = lines.select(
        "line_id", "receipt_id", "product_id", "unit_price", "quantity",
        line_amount().alias("amount"),
    )
    summed = prefix_aggregate(
        lines.select("product_id", "line_id", "quantity", "start"),
        ["product_id"], ["line_id"], "quantity", "_before",
        inclusive=False, rows_per_chunk=rows_per_chunk,
    )
    sale = F.lit(sale_movement_id(tables["movement_types"])).cast("long")
    before = (F.col("start") - F.col("_before")).cast("int")
    ledger = summed.select(
        F.col("line_id").alias("stock_change_id"),
        "product_id",
        sale.alias("movement_type_id"),
        ntz(as_of).alias("changed_at"),
        before.alias("old_stock"),
        (before - F.col("quantity")).cast("int").alias("new_stock"),
        F.col("quantity").alias("stock_delta"),
    )
    outcomes = lines.select("product_id", "quantity", F.lit(ACCEPTED).alias("status"))
    closing = closing_from_outcomes(tables["inventory"], outcomes)
    return priced, closing, ledger


def stock_by_category(
    tables, allow_sellout: bool = False, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Per category: products with stock, opening stock, units admitted in
    order and closing stock (from each product's stock row)."""
    sold = units_sold(settle_sales(tables, allow_sellout, rows_per_chunk))
    opening = opening_stock(tables["inventory"]).select("product_id", F.col("stock").alias("_open"))
    categories = tables["products"].select("product_id", "category_id").join(
        checked_broadcast(tables["categories"].select("category_id", "category")), "category_id"
    )
    per_product = opening.join(categories, "product_id").join(sold, "product_id", "left")
    sold_units = F.coalesce(F.col("_sold"), F.lit(0))
    return per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("_open").cast("long").alias("opening_stock"),
        F.sum(sold_units).cast("long").alias("units_sold"),
        F.sum(F.col("_open") - sold_units).cast("long").alias("closing_stock"),
    )
