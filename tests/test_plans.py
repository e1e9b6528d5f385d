"""Physical plans: filters reach the scan, top-k never sorts globally, and the
ordered scans never run a window over a whole key."""

from __future__ import annotations


from rackline.operators.stock import classified_lines
from rackline.operators.scan import prefix_aggregate
from rackline.plans import reports
from rackline.sources.tables import ShopTables


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_predicate_is_pushed_to_the_receipt_scan(spark, small_root):
    plan = _plan(reports.top_customers(ShopTables(spark, small_root)))
    assert "TakeOrderedAndProject" in plan
    assert "Or(GreaterThanOrEqual(sold_at,2025-01-01T00:00),IsNull(sold_at))" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(reports.top_customers(ShopTables(spark, small_root)))
    assert "ReadSchema: struct<line_id:bigint,receipt_id:bigint,product_id:bigint,unit_price:decimal(12,2),quantity:int>" in plan


def test_sums_combine_before_the_shuffle(spark, small_root):
    plan = _plan(reports.top_customers(ShopTables(spark, small_root)))
    assert "partial_sum" in plan


def test_ordered_scan_windows_include_the_chunk(spark, small_root):
    lines = classified_lines(ShopTables(spark, small_root)).select("product_id", "line_id", "quantity")
    scanned = prefix_aggregate(lines, ["product_id"], ["line_id"], "quantity", "cum", rows_per_chunk=500)
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    fact_windows = [w for w in windows if "sum(quantity" in w]
    assert all("_scan_chunk" in w.split("windowspecdefinition(")[1].split(",")[1] for w in fact_windows)
