"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from rackline.__main__ import available_jobs, main, parse_option
from rackline.plans import jobs, reports
from rackline.sources.tables import ShopTables


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_customers" in listed and "audit_all" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_into_a_folder(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "inventory")
    assert main(["top_inventory", small_root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


@pytest.mark.parametrize("option, value", [("category", "Coats & Jackets"), ("brand", "Nube"), ("months", 3), ("min_amount", 500)])
def test_reports_take_their_filters(spark, small_root, scratch_dir, option, value):
    out = os.path.join(scratch_dir, "report")
    assert main(["top_products", small_root, "--output", out, "--set", f"{option}={value}"]) == 0
    expected = reports.top_products(ShopTables(spark, small_root), **{option: value})
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))


def test_price_changes_of_one_age_range(spark, small_root):
    def ranges(**filters):
        return {r["age_range"] for r in jobs.latest_price_changes(spark, small_root, n=500, **filters).collect()}
    assert ranges(age_range="Child") == {"Child"} < ranges()


def test_options_are_read_by_kind():
    assert parse_option("months=3") == ("months", 3)
    assert parse_option("min_price=9.50") == ("min_price", Decimal("9.50"))
    assert parse_option("allow_sellout=true") == ("allow_sellout", True)
    assert parse_option("category=Outlet ") == ("category", "Outlet ")


def test_price_changes_from_the_stored_history(spark, small_root, scratch_dir):
    for _ in range(2):
        history = jobs.price_change_log(spark, small_root, output=f"{scratch_dir}/history")
    assert history.count() == history.select("price_change_id").distinct().count()
    stored = jobs.latest_price_changes(spark, small_root, history=f"{scratch_dir}/history")
    assert stored.collect() == jobs.latest_price_changes(spark, small_root).collect()
