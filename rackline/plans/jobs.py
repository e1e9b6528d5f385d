"""Runnable jobs: one function per named job, taking ``(spark, root)``.

``root`` is the folder holding the shop tables (``<root>/<table>.parquet``).
The reports take their filters by name (``months``, ``category``, ``brand``,
``gender``, ``age_range``, floors and ``n``, see ``rackline.plans.reports``),
and the stock jobs take ``allow_sellout``.  Jobs that also write tables put them under ``output`` or, when
none is given, under a fresh folder in the cluster's shared checkpoint
directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.functions.dates import DEFAULT_AS_OF
from rackline.operators import catalog, contacts, prices, quality, stock
from rackline.operators.dedupe import dedupe_receipt_lines as _dedupe_lines
from rackline.operators.price_versions import price_history_two_times as _price_history_two_times
from rackline.operators.sales import line_amounts as _line_amounts
from rackline.operators.sales import trailing_window_lines as _trailing_window_lines
from rackline.plans import feeds, histories, insights, reports, sales
from rackline.plans.nightly import nightly_close as _nightly_close
from rackline.session import scratch_path
from rackline.sinks.export import export_csv, export_json_lines, read_json_lines, read_lines
from rackline.sinks.tables import Publication, append_new, new_version, publish
from rackline.sources.tables import ShopTables
from rackline.sources.tables import scan_receipt_lines as _scan_receipt_lines


def _tables(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables(spark, root)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output if output is not None else scratch_path(spark, name)


# Reports -------------------------------------------------------------------

def top_customers(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Top 10 customers by spend over the last 12 months."""
    return reports.top_customers(_tables(spark, root), **filters)


def top_products(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Top 10 products by revenue over the last 12 months."""
    return reports.top_products(_tables(spark, root), **filters)


def top_inventory(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Top 10 products by stock on hand."""
    return reports.top_inventory(_tables(spark, root), **filters)


def frequent_customers(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Top 10 customers by units bought over the last 12 months."""
    return reports.frequent_customers(_tables(spark, root), **filters)


def latest_price_changes(spark: SparkSession, root: str, history: str | None = None, **filters) -> DataFrame:
    """Top 20 products by their newest signed price change, from the feed or
    from the history table that ``price_change_log`` keeps at ``history``."""
    stored = None if history is None else spark.read.parquet(history)
    return reports.latest_price_changes(_tables(spark, root), history=stored, **filters)


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_categories(_tables(spark, root))


def list_brands(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_brands(_tables(spark, root))


def list_genders(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_genders(_tables(spark, root))


def list_age_ranges(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_age_ranges(_tables(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_options(_tables(spark, root))


def chart_series_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.chart_series_top_customers(_tables(spark, root))


def chart_series_top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.chart_series_top_products(_tables(spark, root))


def dashboard_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The five default reports as chart rows, each also written as a table of a new version."""
    folder = f"{_out(spark, output, 'dashboard').rstrip('/')}/{new_version()}"
    return reports.dashboard_refresh(_tables(spark, root), output_dir=folder)


# Sales ----------------------------------------------------------------------

def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_sales(_tables(spark, root))


def customer_units(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_units(_tables(spark, root))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_spend(_tables(spark, root))


def customers_min_spend(spark: SparkSession, root: str) -> DataFrame:
    return sales.customers_min_spend(_tables(spark, root))


def enriched_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.enriched_sale_lines(_tables(spark, root))


def trailing_window_lines(spark: SparkSession, root: str) -> DataFrame:
    return _trailing_window_lines(_tables(spark, root), DEFAULT_AS_OF, 12)


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_by_category(_tables(spark, root))


def pickup_vs_delivery_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.pickup_vs_delivery_revenue(_tables(spark, root))


def sales_by_labels(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_labels(_tables(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_per_category(_tables(spark, root))


def approx_top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_top_products_by_units(_tables(spark, root))


def approx_top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_top_customers_by_spend(_tables(spark, root))


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_recency(_tables(spark, root))


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return _line_amounts(_tables(spark, root)["receipt_lines"])


# Catalog --------------------------------------------------------------------

def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_catalog(_tables(spark, root))


def filter_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.filter_catalog(_tables(spark, root))


def products_min_price(spark: SparkSession, root: str) -> DataFrame:
    return catalog.products_min_price(_tables(spark, root))


def catalog_with_stock(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_with_stock(_tables(spark, root))


# Prices ---------------------------------------------------------------------

def price_change_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The price history; changes that the history table doesn't hold yet are appended to it."""
    history = prices.price_change_log(_tables(spark, root))
    target = _out(spark, output, "price_history")
    append_new(history, target, "price_change_id")
    return spark.read.parquet(target)


def apply_price_updates(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Products with their last fed price, published as the new product table."""
    updated = prices.apply_price_updates(_tables(spark, root))
    target = _out(spark, output, "products")
    version = publish({"products": updated}, target)
    return spark.read.parquet(f"{target}/{version}/products")


def latest_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    return prices.latest_price_per_product(_tables(spark, root))


def price_history_as_of(spark: SparkSession, root: str,
                        when: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """Every product's list price at mid-2025 (or ``when``)."""
    return prices.price_history_as_of(_tables(spark, root), when)


def price_drift_by_product(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_drift_by_product(_tables(spark, root))


# Stock ----------------------------------------------------------------------

def line_stock_lookup(spark: SparkSession, root: str) -> DataFrame:
    return stock.line_stock_lookup(_tables(spark, root))


def check_stock(spark: SparkSession, root: str, allow_sellout: bool = False) -> DataFrame:
    return stock.check_stock(_tables(spark, root), allow_sellout)


def admit_sales(spark: SparkSession, root: str, output: str | None = None,
                as_of: datetime = DEFAULT_AS_OF, allow_sellout: bool = False) -> DataFrame:
    """In-order admission; publishes line outcomes and closing inventory, and
    adds new SALE rows to the ledger, all together."""
    tables = _tables(spark, root)
    publication = Publication(spark, _out(spark, output, "admission"))
    outcomes = publication.write("line_outcomes", stock.admit_sales(tables, allow_sellout))
    publication.write(
        "inventory",
        stock.closing_from_outcomes(tables["inventory"], outcomes).select(
            "inventory_id", "product_id", "stock"
        ),
    )
    publication.add("stock_history", stock.ledger_rows(outcomes, tables["movement_types"], as_of), "stock_change_id")
    publication.commit()
    return outcomes


def stock_ledger(spark: SparkSession, root: str, output: str | None = None,
                 allow_sellout: bool = False) -> DataFrame:
    """SALE ledger rows of the lines admitted in order; new ones are appended to the history."""
    ledger = stock.stock_ledger(_tables(spark, root), DEFAULT_AS_OF, allow_sellout)
    target = _out(spark, output, "stock_history")
    append_new(ledger, target, "stock_change_id")
    return spark.read.parquet(target)


def closing_inventory(spark: SparkSession, root: str, output: str | None = None,
                      allow_sellout: bool = False) -> DataFrame:
    """Closing stock after in-order admission; published as the inventory table,
    with the units that each row lost beside it."""
    publication = Publication(spark, _out(spark, output, "inventory"))
    closing = publication.write("stock_movement", stock.closing_inventory(_tables(spark, root), allow_sellout))
    publication.write("inventory", closing.select("inventory_id", "product_id", "stock"))
    publication.commit()
    return closing


def stock_by_category(spark: SparkSession, root: str, allow_sellout: bool = False) -> DataFrame:
    return stock.stock_by_category(_tables(spark, root), allow_sellout)


def refused_sales_by_product(spark: SparkSession, root: str, allow_sellout: bool = False) -> DataFrame:
    return stock.refused_sales_by_product(_tables(spark, root), allow_sellout)


def oversold_products(spark: SparkSession, root: str) -> DataFrame:
    return stock.oversold_products(_tables(spark, root))


def post_sales_batch(spark: SparkSession, root: str, output: str | None = None,
                     as_of: datetime = DEFAULT_AS_OF, allow_sellout: bool = False) -> DataFrame:
    """All-or-nothing posting: returns the violations; publishes priced lines,
    closing inventory and ledger together only when there are none."""
    tables = _tables(spark, root)
    publication = Publication(spark, _out(spark, output, "batch_posting"))
    violations = publication.write("violations", stock.batch_violations(tables, allow_sellout))
    if violations.isEmpty():
        priced, closing, ledger = stock.batch_postings(tables, as_of)
        publication.write("receipt_lines", priced)
        publication.write("inventory", closing.select("inventory_id", "product_id", "stock"))
        publication.write("stock_history", ledger)
        publication.commit()
    return violations


# Quality --------------------------------------------------------------------

def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_not_null(_tables(spark, root))


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_unique(_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_foreign_keys(_tables(spark, root))


def audit_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_checks(_tables(spark, root))


def audit_type_limits(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_type_limits(_tables(spark, root))


def audit_all(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every violation, published as the violation table."""
    publication = Publication(spark, _out(spark, output, "audits"))
    found = publication.write("violations", quality.audit_all(_tables(spark, root)))
    publication.commit()
    return found


# Insights -------------------------------------------------------------------

def till_takings(spark: SparkSession, root: str) -> DataFrame:
    """Daily takings of every till, with its sales channel."""
    return insights.till_takings(_tables(spark, root))


def till_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late each till's receipts arrive, and how long to wait for them."""
    return insights.till_lateness(_tables(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers won in a month come back in later ones, and what they spend."""
    return insights.customer_retention(_tables(spark, root))


def markdowns_given(spark: SparkSession, root: str) -> DataFrame:
    """Sales at list price against what was charged, per product."""
    return insights.markdowns_given(_tables(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that share receipts more often than chance."""
    return insights.products_bought_together(_tables(spark, root))


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Products whose recent demand exceeds the stock left."""
    return insights.restock_plan(_tables(spark, root))


def audit_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Phones and emails that break the shop's rules."""
    return insights.audit_contacts(_tables(spark, root))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers registered more than once, and the one to keep for each person."""
    return contacts.merge_duplicate_customers(_tables(spark, root))


def audit_histories(spark: SparkSession, root: str) -> DataFrame:
    """Stored price and stock changes that don't add up or don't lead to today's values."""
    return insights.audit_histories(_tables(spark, root))


def price_history_two_times(spark: SparkSession, root: str) -> DataFrame:
    """When each price held, and when the shop knew it."""
    return _price_history_two_times(_tables(spark, root))


def price_change_effect(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """A product's sales in the four weeks before and after each price change."""
    return histories.price_change_effect(_tables(spark, root), as_of, days)


def stock_levels_by_month(spark: SparkSession, root: str, until: datetime = datetime(2024, 1, 1),
                          allow_sellout: bool = False) -> DataFrame:
    """Average stock and time sold out, per product and month."""
    return histories.stock_levels_by_month(_tables(spark, root), until, allow_sellout)


def nightly_close(spark: SparkSession, root: str, output: str | None = None,
                  as_of: datetime = DEFAULT_AS_OF, allow_sellout: bool = False) -> DataFrame:
    """Post new sales and prices, publish the tables, and run the reports on them."""
    return _nightly_close(spark, root, _out(spark, output, "nightly"), as_of, allow_sellout)


# Feeds and raw files ------------------------------------------------------------

def late_receipts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_receipts(_tables(spark, root))


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return feeds.repeated_deliveries(_tables(spark, root))


def scan_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    return _scan_receipt_lines(spark, root)


def dedupe_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe_lines(_tables(spark, root)["receipt_lines"])


def fill_receipt_defaults(spark: SparkSession, root: str) -> DataFrame:
    from rackline.operators.sales import receipts_in_window

    receipts = _tables(spark, root)["receipts"]
    return receipts_in_window(receipts, DEFAULT_AS_OF).select(
        "receipt_id", "customer_id", "address_id", F.col("sold_at")
    )


# Exports --------------------------------------------------------------------

def export_report_csv(spark: SparkSession, root: str, output: str | None = None,
                      as_of: datetime = DEFAULT_AS_OF, title: str = "top_customers") -> DataFrame:
    """The default top-customers report as one CSV file; returns its lines."""
    report = reports.top_customers(_tables(spark, root), as_of=as_of)
    path = export_csv(report, _out(spark, output, "exports"), title, as_of)
    if path is None:
        return spark.createDataFrame([], "line_no int, text string")
    return read_lines(spark, path)


def export_report_json(spark: SparkSession, root: str, output: str | None = None,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The default top-customers report as JSON Lines; returns the parsed rows."""
    report = reports.top_customers(_tables(spark, root), as_of=as_of)
    folder = _out(spark, output, "export_json")
    export_json_lines(report, folder)
    return read_json_lines(spark, folder, report)


# Loading --------------------------------------------------------------------

def ingest_shop_tables(spark: SparkSession, root: str, output: str | None = None,
                       as_of: datetime = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    """Load the raw tables into clean tables and a quarantine; counts per table."""
    from rackline.plans.ingest import ingest_shop_tables as _ingest

    return _ingest(spark, root, _out(spark, output, "ingest"), as_of, strict)
