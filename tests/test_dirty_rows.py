"""Rows with nulls, ties and outliers are reported or set aside, never lost."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rackline.functions.buckets import balanced_bounds, bucket_of
from rackline.operators import stock
from rackline.operators.ids import assign_ids
from rackline.operators.joins import checked_broadcast
from rackline.operators.latest import latest_per_key
from rackline.operators.scan import plan_chunks
from rackline.operators.sketches import heavy_hitters
from rackline.schemas import SHOP_TABLES
from rackline.sinks.export import export_csv, read_lines
from rackline.sinks.tables import append_new, insert_select, publish
from rackline.sources.tables import SchemaMismatch, ShopTables, load_table
from tests.builders import money, rows, shop, ts


def _stock_tables(spark, lines):
    return shop(
        spark,
        products=[(1, "P", None, money(10), 1, 1, 1, 1)],
        inventory=[(1, 1, 5)],
        receipts=[(1, 1, None, ts("2025-01-01 00:00:00"))],
        receipt_lines=[(i, 1, 1, price, quantity, None) for i, price, quantity in lines],
    )


def test_lines_without_quantity_or_price_are_invalid(spark):
    tables = _stock_tables(spark, [(1, money(5), None), (2, None, 1), (3, money(5), 2)])
    got = {r[0]: r[3] for r in rows(stock.admit_sales(tables))}
    assert got == {1: "invalid", 2: "invalid", 3: "accepted"}
    assert {(r[0], r[2]) for r in rows(stock.batch_violations(tables))} == {(1, "invalid"), (2, "invalid")}


def test_new_ids_reach_rows_without_ordering_value(spark):
    df = spark.createDataFrame([(None,), (3,), (1,), (2,)], "o long")
    assert sorted(map(str, rows(assign_ids(df, "id", ["o"], 0, rows_per_chunk=2)))) == [
        "(1, 2)", "(2, 3)", "(3, 4)", "(None, 1)"]


def test_an_outlier_leaves_chunks_balanced(spark):
    df = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    chunking = plan_chunks(df, F.col("id"), 1000)
    sizes = [r["count"] for r in df.groupBy(chunking.column(F.col("id"))).count().collect()]
    assert max(sizes) <= 2000 and sum(sizes) == 20_001


def test_buckets_are_numbered_by_their_bounds(spark):
    df = spark.createDataFrame([(x,) for x in (None, -5, 0, 3, 4, 10)], "x long")
    assert [r[0] for r in df.select(bucket_of(F.col("x"), [0, 4, 9])).collect()] == [0, 0, 1, 1, 2, 3]
    assert balanced_bounds(df, "x", 1) == []


def test_tied_keys_fill_the_approximate_top(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), F.lit(3).alias("w"))
    assert heavy_hitters(df, "k", "w", 10, 0.001).count() == 10


def test_a_grown_table_is_counted_again(spark, scratch_dir):
    path = f"{scratch_dir}/dims"
    spark.range(10).write.parquet(path)
    assert "ResolvedHint" in checked_broadcast(spark.read.parquet(path), 20)._jdf.queryExecution().analyzed().toString()
    spark.range(100).write.mode("append").parquet(path)
    assert "ResolvedHint" not in checked_broadcast(spark.read.parquet(path), 20)._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("place", ["0", "5", "9"])
@pytest.mark.parametrize("wrong", [
    {"brand_id": pa.array([2], pa.int32()), "brand": ["b"]},  # another type
    {"brand_id": [2]},  # a column missing
    {"brand_id": [2], "brand": ["b"], "colour": ["red"]},  # one too many
])
def test_every_file_of_a_table_is_checked(spark, scratch_dir, place, wrong):
    path = f"{scratch_dir}/brands.parquet"
    os.makedirs(path)
    for name in "2468":
        pq.write_table(pa.table({"brand_id": [int(name)], "brand": [None]}, pa.schema({"brand_id": pa.int64(), "brand": pa.string()})),
                       f"{path}/{name}.parquet")
    assert load_table(spark, scratch_dir, "brands").count() == 4
    pq.write_table(pa.table(wrong), f"{path}/{place}.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, scratch_dir, "brands")


def test_repeated_appends_add_nothing(spark, scratch_dir):
    rows_ = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    append_new(rows_.limit(1), f"{scratch_dir}/t", "id")
    for _ in range(2):
        append_new(rows_, f"{scratch_dir}/t", "id")
    assert sorted(rows(spark.read.parquet(f"{scratch_dir}/t"))) == [(1, "a"), (2, "b")]


def test_an_unreadable_table_is_no_empty_one(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/receipts")
    with open(f"{scratch_dir}/receipts/part-0.parquet", "w") as file:
        file.write("not a table")
    source = spark.createDataFrame([(1, 8)], "k long, c long")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        insert_select(source, {"customer_id": F.col("c")}, "receipts", f"{scratch_dir}/receipts", ["k"])


def test_published_tables_feed_the_next_run(spark, scratch_dir):
    tables = _stock_tables(spark, [(1, money(5), 2)])
    for name in SHOP_TABLES:
        tables[name].write.parquet(os.path.join(scratch_dir, "raw", f"{name}.parquet"))
    closing = stock.closing_inventory(tables).select("inventory_id", "product_id", "stock")
    publish({"inventory": closing}, f"{scratch_dir}/published")
    following = ShopTables(spark, f"{scratch_dir}/raw", published=f"{scratch_dir}/published")
    assert rows(stock.admit_sales(following).select("stock_before", "stock_after")) == [(3, 1)]


def test_empty_text_is_an_empty_csv_field(spark, scratch_dir):
    report = spark.createDataFrame([("", None, 'say "hi", all', " x ")], "a string, b string, c string, d string")
    path = export_csv(report, scratch_dir, "report", ts("2025-01-01 00:00:00"))
    assert [r["text"] for r in read_lines(spark, path).collect()] == ["a,b,c,d", ',,"say ""hi"", all", x ']


def test_newest_row_needs_no_sort(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, None), (2, 9, 7)], "k long, o long, v int")
    newest = latest_per_key(df, ["k"], ["o"], ["v"])
    assert sorted(rows(newest)) == [(1, 2, None), (2, 9, 7)]
    assert "SortAggregate" not in newest._jdf.queryExecution().executedPlan().toString()
