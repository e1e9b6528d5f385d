"""Typed scans, appends, inserts and report exports round-trip exactly."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rackline.sinks.export import export_csv, export_file_name, export_json_lines, read_json_lines, read_lines
from rackline.sinks.tables import bulk_append, insert_select, publish, read_published
from rackline.sources.tables import SchemaMismatch, load_table
from tests.builders import money


def test_scan_rejects_a_widened_column(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "brand_id int, brand string")
    bad.write.parquet(os.path.join(scratch_dir, "brands.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, scratch_dir, "brands")


def test_bulk_append_casts_and_fills_missing_columns(spark, scratch_dir):
    target = os.path.join(scratch_dir, "lines")
    literal = spark.createDataFrame([("7", "1", "2", "19.90", "3")], "a string, b string, c string, d string, e string")
    bulk_append(literal, ["line_id", "receipt_id", "product_id", "unit_price", "quantity"], "receipt_lines", target)
    got = spark.read.parquet(target).collect()
    assert [tuple(r) for r in got] == [(7, 1, 2, Decimal("19.90"), 3, None)]
    assert spark.read.parquet(target).schema["unit_price"].dataType.simpleString() == "decimal(12,2)"


def test_insert_select_numbers_after_the_largest_id(spark, scratch_dir):
    target = os.path.join(scratch_dir, "receipts")
    spark.createDataFrame([(5, 1, None, None)], "receipt_id long, customer_id long, address_id long, sold_at timestamp_ntz").write.parquet(target)
    source = spark.createDataFrame([(3, 9), (1, 8)], "k long, c long")
    insert_select(source, {"customer_id": F.col("c")}, "receipts", target, new_ids_in_order=["k"])
    got = sorted(tuple(r)[:2] for r in spark.read.parquet(target).collect())
    assert got == [(5, 1), (6, 8), (7, 9)]


def test_publish_switches_all_outputs_together(spark, scratch_dir):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "y int")
    publish({"a": a, "b": b}, scratch_dir)
    publish({"a": b.toDF("x"), "b": a.toDF("y")}, scratch_dir)
    assert read_published(spark, scratch_dir, "a").collect()[0][0] == 2
    assert read_published(spark, scratch_dir, "b").collect()[0][0] == 1


def test_csv_export_quotes_and_keeps_spaces(spark, scratch_dir):
    # Made-up names for the test: a comma, a quote, padding and a null.
    report = spark.createDataFrame(
        [(1, " Ana", "Ruiz, Jr", money(10)), (2, 'Jo "J"', None, money(2.5))],
        "customer_id long, first_name string, last_name string, total_spent decimal(22,2)",
    ).orderBy("customer_id")
    when = datetime(2026, 1, 1)
    path = export_csv(report, scratch_dir, "top_customers", when)
    assert path.endswith("top_customers-2026-01-01T00-00-00-000Z.csv")
    assert export_file_name("t", datetime(2025, 3, 4, 5, 6, 7, 891000)) == "t-2025-03-04T05-06-07-891Z.csv"
    lines = [r[1] for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [
        "customer_id,first_name,last_name,total_spent",
        '1, Ana,"Ruiz, Jr",10.00',
        '2,"Jo ""J""",,2.50',
    ]
    assert [f for f in os.listdir(scratch_dir) if f.endswith(".csv")] == [os.path.basename(path)]


def test_empty_report_writes_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([], "customer_id long")
    assert export_csv(empty, scratch_dir, "none", datetime(2026, 1, 1)) is None
    assert os.listdir(scratch_dir) == []


def test_json_lines_round_trip(spark, scratch_dir):
    report = spark.createDataFrame(
        [(1, "Ñandú", None, money(1234.5))],
        "customer_id long, first_name string, last_name string, total_spent decimal(22,2)",
    )
    folder = os.path.join(scratch_dir, "json")
    export_json_lines(report, folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert '"last_name":null' in text and '"total_spent":1234.50' in text
    assert read_json_lines(spark, folder, report).collect() == report.collect()


def test_upsert_replaces_matching_keys_and_adds_new_ones(spark):
    from rackline.sinks.tables import upsert

    base = spark.createDataFrame([(1, 5), (2, 7)], "inventory_id long, stock int")
    changes = spark.createDataFrame([(2, 3), (9, 1)], "inventory_id long, stock int")
    assert sorted(tuple(r) for r in upsert(base, changes, ["inventory_id"]).collect()) == [(1, 5), (2, 3), (9, 1)]
