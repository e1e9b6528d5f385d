"""Incremental runs that resume from persisted state.

Both jobs keep append-only logs under a state folder: every attempt at a
run writes into its own fresh folder ``run=<n>/attempt-<id>``, and the run
counts only once that attempt's ``_committed`` marker is written last.  An
attempt that dies half-way is ignored and the run is simply redone in a new
attempt folder; nothing is overwritten or deleted.

Price history (``run_price_delivery``)
    State: the applied updates and a history log.  A delivery's updates that
    were already applied (same ``seq``) are skipped, so rerunning a delivery
    changes nothing.  A late update (sorting before updates already applied
    to its product) changes the old price of everything after it, so each
    touched product's history is recomputed from its earliest new update on
    and those rows are restated (new versions, or deletion markers for rows
    that no longer exist).  The current history is the newest version of each
    row, a map-side-combined aggregate.

Batch admission (``run_admission_batch``)
    State: per-product stock after the last run, the last line_id done and
    the outcome log.  A batch's lines at or below the last line_id done are
    skipped; the rest are admitted in order starting from the carried stock.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.operators import stock as stock_ops
from rackline.operators.joins import checked_broadcast
from rackline.operators.latest import latest_per_key
from rackline.operators.prices import HISTORY_COLUMNS, history_rows, usable_updates
from rackline.operators.scan import ROWS_PER_CHUNK, plan_chunks, previous_row, seconds_ordinal
from rackline.schemas import MONEY

COMMITTED = "_committed"

APPLIED_SCHEMA = "seq long, product_id long, changed_at timestamp_ntz, new_price decimal(12,2), run long"
HISTORY_LOG_SCHEMA = (
    "price_change_id long, product_id long, changed_at timestamp_ntz, old_price decimal(12,2), "
    "new_price decimal(12,2), price_delta decimal(12,2), run long, deleted boolean"
)


# Run bookkeeping --------------------------------------------------------------

def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, state_root: str) -> list[tuple[int, str]]:
    """``(run, attempt)`` of every committed run, ascending by run."""
    root, fs = _hadoop(spark, state_root)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("run="):
            continue
        done = sorted(
            attempt.getPath().getName()
            for attempt in fs.listStatus(status.getPath())
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), f"{COMMITTED}/_SUCCESS"))
        )
        if done:
            runs.append((int(name[4:]), done[0]))
    return sorted(runs)


def _new_attempt(state_root: str, run: int) -> str:
    return f"{state_root.rstrip('/')}/run={run:09d}/attempt-{uuid.uuid4().hex[:12]}"


def _next_run(spark: SparkSession, state_root: str) -> int:
    runs = committed_runs(spark, state_root)
    return (runs[-1][0] + 1) if runs else 1


def _commit(spark: SparkSession, attempt_dir: str, run: int) -> None:
    marker = spark.createDataFrame([(run,)], "run long")
    marker.coalesce(1).write.json(f"{attempt_dir}/{COMMITTED}")


def _read_log(spark: SparkSession, state_root: str, name: str, schema: str) -> DataFrame:
    runs = committed_runs(spark, state_root)
    if not runs:
        return spark.createDataFrame([], schema)
    base = state_root.rstrip("/")
    paths = [f"{base}/run={run:09d}/{attempt}/{name}" for run, attempt in runs]
    return spark.read.schema(schema).parquet(*paths)


# Price history ------------------------------------------------------------------

def applied_updates(spark: SparkSession, state_root: str) -> DataFrame:
    return _read_log(spark, state_root, "applied", APPLIED_SCHEMA)


def current_price_history(spark: SparkSession, state_root: str) -> DataFrame:
    """The history as of the last committed run."""
    log = _read_log(spark, state_root, "history", HISTORY_LOG_SCHEMA)
    newest = latest_per_key(
        log, ["price_change_id"], ["run"],
        ["product_id", "changed_at", "old_price", "new_price", "price_delta", "deleted"],
    )
    return newest.where(~F.col("deleted")).select(*HISTORY_COLUMNS)


def run_price_delivery(
    spark: SparkSession,
    products: DataFrame,
    delivery: DataFrame,
    state_root: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> int | None:
    """Apply one delivery of the price feed; returns the run number, or
    ``None`` when the delivery brought nothing new."""
    run = _next_run(spark, state_root)
    applied = applied_updates(spark, state_root)
    current = checked_broadcast(products.select("product_id", "current_price"))

    fresh = (
        usable_updates(delivery)
        .join(current.select("product_id"), "product_id", "left_semi")
        .join(applied.select("seq"), "seq", "left_anti")
        .select("seq", "product_id", "changed_at", "new_price")
    )
    run_dir = _new_attempt(state_root, run)
    fresh.withColumn("run", F.lit(run).cast("long")).write.parquet(f"{run_dir}/applied")
    fresh = spark.read.parquet(f"{run_dir}/applied").drop("run")
    if fresh.isEmpty():
        return None

    # Earliest new update of every touched product: history from there on
    # is recomputed; the price just before it comes from older updates.
    starts = fresh.groupBy("product_id").agg(
        F.min(F.struct("changed_at", "seq")).alias("_from")
    )
    starts = checked_broadcast(starts)
    after_from = F.struct("changed_at", "seq") >= F.col("_from")
    old_touched = applied.drop("run").join(starts, "product_id")
    redo_old = old_touched.where(after_from).drop("_from")
    anchor = latest_per_key(
        old_touched.where(~after_from), ["product_id"], ["changed_at", "seq"], ["new_price"]
    ).select("product_id", F.col("new_price").alias("_anchor"))

    redo = redo_old.unionByName(fresh).join(current, "product_id")
    with_prev = previous_row(
        redo, ["product_id"], ["changed_at", "seq"], ["new_price"], "_prev",
        ordinal=seconds_ordinal("changed_at"), rows_per_chunk=rows_per_chunk,
    ).join(anchor, "product_id", "left")
    old_price = (
        F.when(F.col("_prev").isNotNull(), F.col("_prev.new_price"))
        .when(F.col("_anchor").isNotNull(), F.col("_anchor"))
        .otherwise(F.col("current_price"))
    )
    restated = history_rows(with_prev.withColumn("old_price", old_price))

    # Rows of touched products from the restart point on that vanish now.
    history = current_price_history(spark, state_root)
    displaced = (
        history.join(starts, "product_id")
        .where(F.struct("changed_at", F.col("price_change_id").alias("seq")) >= F.col("_from"))
        .join(restated.select("price_change_id"), "price_change_id", "left_anti")
        .select(*HISTORY_COLUMNS)
    )
    log = restated.withColumn("deleted", F.lit(False)).unionByName(
        displaced.withColumn("deleted", F.lit(True))
    )
    log.withColumn("run", F.lit(run).cast("long")).select(
        "price_change_id", "product_id", "changed_at", "old_price", "new_price",
        F.col("price_delta").cast(MONEY).alias("price_delta"), "run", "deleted",
    ).write.parquet(f"{run_dir}/history")
    _commit(spark, run_dir, run)
    return run


# Batch admission ------------------------------------------------------------------

OUTCOME_SCHEMA = (
    "line_id long, product_id long, quantity int, status string, stock_before int, "
    "stock_after int, run long"
)
STOCK_SCHEMA = "product_id long, stock int, run long"
PROGRESS_SCHEMA = "last_line_id long, run long"


def admission_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    return _read_log(spark, state_root, "outcomes", OUTCOME_SCHEMA).drop("run")


def carried_stock(spark: SparkSession, state_root: str) -> DataFrame:
    log = _read_log(spark, state_root, "stock", STOCK_SCHEMA)
    return latest_per_key(log, ["product_id"], ["run"], ["stock"]).select("product_id", "stock")


def last_line_done(spark: SparkSession, state_root: str) -> int | None:
    row = _read_log(spark, state_root, "progress", PROGRESS_SCHEMA).agg(
        F.max("last_line_id").alias("m")
    ).first()
    return None if row is None else row["m"]


def run_admission_batch(
    spark: SparkSession,
    tables,
    batch: DataFrame,
    state_root: str,
    allow_sellout: bool = False,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> int | None:
    """Admit one batch of receipt lines against the stock left by earlier runs."""
    run = _next_run(spark, state_root)
    done = last_line_done(spark, state_root)
    lines = batch if done is None else batch.where(F.col("line_id") > F.lit(done))
    if lines.isEmpty():
        return None

    view = {name: tables[name] for name in ("receipts", "products", "inventory")}
    view["receipt_lines"] = lines
    classified = stock_ops.classified_lines(view)
    carried = carried_stock(spark, state_root).withColumnRenamed("stock", "_carried")
    classified = classified.join(checked_broadcast(carried), "product_id", "left").withColumn(
        "start", F.coalesce(F.col("_carried"), F.col("start"))
    ).drop("_carried")
    chunking = plan_chunks(lines, F.col("line_id"), rows_per_chunk, "product_id")
    outcomes = stock_ops.line_outcomes(stock_ops.settle_lines(
        classified.select("line_id", "product_id", "quantity", "valid", "start"), chunking, allow_sellout, rows_per_chunk))
    run_dir = _new_attempt(state_root, run)
    outcomes.withColumn("run", F.lit(run).cast("long")).write.parquet(f"{run_dir}/outcomes")
    outcomes = spark.read.parquet(f"{run_dir}/outcomes")
    closing = latest_per_key(
        outcomes.where(F.col("stock_after").isNotNull()), ["product_id"], ["line_id"], ["stock_after"]
    ).select("product_id", F.col("stock_after").alias("stock"))
    closing.withColumn("run", F.lit(run).cast("long")).write.parquet(f"{run_dir}/stock")
    progress = outcomes.agg(F.max("line_id").alias("last_line_id"))
    progress.withColumn("run", F.lit(run).cast("long")).write.parquet(f"{run_dir}/progress")
    _commit(spark, run_dir, run)
    return run


def closing_inventory_after_runs(spark: SparkSession, inventory: DataFrame, state_root: str) -> DataFrame:
    """Inventory rows with the stock carried by the last run (one row per
    inventory row; only the row with the greatest inventory_id per product
    is the one that sales lower)."""
    carried = carried_stock(spark, state_root).withColumnRenamed("stock", "_carried")
    used = stock_ops.opening_stock(inventory).select("product_id", F.col("inventory_id").alias("_used_id"))
    joined = inventory.join(checked_broadcast(used), "product_id", "left").join(
        checked_broadcast(carried), "product_id", "left"
    )
    new_stock = F.when(
        (F.col("inventory_id") == F.col("_used_id")) & F.col("_carried").isNotNull(), F.col("_carried")
    ).otherwise(F.col("stock"))
    return joined.select("inventory_id", "product_id", new_stock.cast("int").alias("stock"))
