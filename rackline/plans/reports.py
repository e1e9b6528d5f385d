"""The dashboard's ranking reports, filter listings and chart series.

Each report filters sale lines (by a trailing window and exact labels),
aggregates them, and returns the top rows by one measure with the entity id
as a tie-breaker.  Plans follow one pattern:

* label filters shrink the (broadcast) catalog, then a broadcast semi-join
  drops non-matching lines before any shuffle;
* the time window is a literal predicate on ``receipts.sold_at`` that the
  Parquet scan evaluates;
* sums are partial-aggregated per task before the shuffle, so a house
  account or best-selling product costs one row per task;
* customer names and product labels are joined after aggregation, to one
  row per entity rather than per line;
* the top rows come from ``TakeOrderedAndProject``, never a full sort.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.dates import DEFAULT_AS_OF, month_cutoff
from rackline.functions.labels import person_label
from rackline.operators.catalog import ALL_DIMENSIONS, DIMENSIONS, with_labels
from rackline.operators.dedupe import lines_are_distinct
from rackline.operators.joins import checked_broadcast
from rackline.operators.prices import latest_changes, price_change_log
from rackline.operators.sales import lines_with_receipts, valid_lines
from rackline.operators.scan import ROWS_PER_CHUNK
from rackline.operators.topk import top_k
from rackline.session import cut_lineage


def matching_products(tables, dims, filters=None, columns=("product_id",)) -> DataFrame:
    """Products whose ``dims`` label ids exist and whose labels pass ``filters``."""
    products = tables["products"]
    id_cols = [DIMENSIONS[d][1] for d in dims]
    own = [c for c in columns if c in products.columns]
    base = products.select(*dict.fromkeys([*own, *id_cols]))
    return with_labels(tables, base, dims, filters).select(*columns)


def window_lines(tables, as_of: datetime, months: int | None) -> DataFrame:
    """Valid lines sold in the trailing window, with their receipt's customer.

    Columns: receipt_id, customer_id, product_id, quantity, amount.  Several
    reports over the same window can share one materialised copy of this,
    so the line table is deduplicated and shuffled once.
    """
    lines = valid_lines(tables["receipt_lines"], lines_are_distinct(tables)).select(
        "receipt_id", "product_id", "quantity", "amount"
    )
    cutoff = None if months is None else month_cutoff(as_of, months)
    return lines_with_receipts(lines, tables["receipts"], as_of, cutoff, ("customer_id",))


def window_fact(
    tables,
    as_of: datetime,
    months: int | None,
    dims,
    filters=None,
    receipt_columns=("customer_id",),
    shared: DataFrame | None = None,
) -> DataFrame:
    """Valid lines in the window whose product has the ``dims`` labels and
    passes ``filters``, joined to their receipts.

    ``shared`` is an already computed ``window_lines`` for the same window.
    """
    products = checked_broadcast(matching_products(tables, dims, filters))
    if shared is not None:
        return shared.join(products, "product_id", "left_semi")
    lines = valid_lines(tables["receipt_lines"], lines_are_distinct(tables)).select(
        "receipt_id", "product_id", "quantity", "amount"
    )
    lines = lines.join(products, "product_id", "left_semi")
    cutoff = None if months is None else month_cutoff(as_of, months)
    return lines_with_receipts(lines, tables["receipts"], as_of, cutoff, receipt_columns)


def _floor(value) -> F.Column:
    return F.lit(Decimal(str(value)))


def top_customers(
    tables,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
    category: str | None = None,
    brand: str | None = None,
    min_amount=None,
    n: int = 10,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Customers by spend in the trailing window, with an optional spend floor."""
    fact = window_fact(
        tables, as_of, months, ("category", "brand"), {"category": category, "brand": brand},
        shared=shared,
    )
    spend = fact.groupBy("customer_id").agg(F.sum("amount").alias("total_spent"))
    if min_amount is not None and min_amount != "":
        spend = spend.where(F.col("total_spent") >= _floor(min_amount))
    named = spend.join(tables["customers"].select("customer_id", "first_name", "last_name"), "customer_id")
    ranked = top_k(named, [F.col("total_spent").desc(), F.col("customer_id").asc()], n)
    return ranked.select("customer_id", "first_name", "last_name", "total_spent")


def top_products_ranked(
    tables,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
    category: str | None = None,
    brand: str | None = None,
    min_amount=None,
    n: int = 10,
    shared: DataFrame | None = None,
) -> DataFrame:
    """``top_products`` with its product_id kept (for charts and ties)."""
    dims = ("category", "brand", "age_range")
    fact = window_fact(
        tables, as_of, months, dims, {"category": category, "brand": brand}, receipt_columns=(),
        shared=shared,
    )
    sold = fact.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"), F.sum("amount").alias("revenue")
    )
    if min_amount is not None and min_amount != "":
        sold = sold.where(F.col("revenue") >= _floor(min_amount))
    labels = matching_products(
        tables, dims, None, ("product_id", "product_name", "category", "brand", "age_range")
    )
    named = sold.join(checked_broadcast(labels), "product_id")
    ranked = top_k(named, [F.col("revenue").desc(), F.col("product_id").asc()], n)
    return ranked.select(
        "product_id", "product_name", "category", "brand", "age_range", "units_sold", "revenue"
    )


def top_products(tables, **params) -> DataFrame:
    """Products by revenue in the trailing window, with units sold."""
    return top_products_ranked(tables, **params).drop("product_id")


def top_inventory(
    tables,
    category: str | None = None,
    brand: str | None = None,
    gender: str | None = None,
    min_price=0,
    n: int = 10,
) -> DataFrame:
    """Products with the most stock on hand (one candidate per inventory row)."""
    catalog = matching_products(
        tables,
        ALL_DIMENSIONS,
        {"category": category, "brand": brand, "gender": gender},
        ("product_id", "product_name", "current_price", "category", "brand", "gender", "age_range"),
    )
    if min_price is None or min_price == "":
        min_price = 0
    catalog = catalog.where(F.col("current_price") >= _floor(min_price))
    stock = tables["inventory"].select("inventory_id", "product_id", "stock")
    joined = stock.join(checked_broadcast(catalog), "product_id")
    ranked = top_k(
        joined,
        [F.col("stock").desc(), F.col("product_id").asc(), F.col("inventory_id").asc()],
        n,
    )
    return ranked.select(
        "product_id", "product_name", "current_price", "category", "brand", "gender",
        "age_range", "stock",
    )


def frequent_customers(
    tables,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
    brand: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    n: int = 10,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Customers by units bought in the trailing window, with their spend."""
    fact = window_fact(
        tables, as_of, months, ("brand", "category", "gender"),
        {"brand": brand, "category": category, "gender": gender},
        shared=shared,
    )
    bought = fact.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"), F.sum("quantity").cast("long").alias("units_bought")
    )
    named = bought.join(
        tables["customers"].select("customer_id", "first_name", "last_name"), "customer_id"
    )
    ranked = top_k(named, [F.col("units_bought").desc(), F.col("customer_id").asc()], n)
    return ranked.select("customer_id", "first_name", "last_name", "total_spent", "units_bought")


def latest_price_changes(
    tables,
    age_range: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    n: int = 20,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    history: DataFrame | None = None,
) -> DataFrame:
    """Each product's newest price change, rises first, cuts last.

    ``history`` is the stored price history; without it the history is worked
    out from the price feed.
    """
    newest = latest_changes(price_change_log(tables, rows_per_chunk) if history is None else history)
    catalog = matching_products(
        tables,
        ALL_DIMENSIONS,
        {"age_range": age_range, "brand": brand, "category": category, "gender": gender},
        ("product_id", "product_name", "category", "brand", "age_range", "gender"),
    )
    joined = newest.join(checked_broadcast(catalog), "product_id")
    ranked = top_k(joined, [F.col("price_delta").desc(), F.col("product_id").asc()], n)
    return ranked.select(
        "product_id", "product_name", "category", "brand", "age_range", "gender",
        "old_price", "new_price", "price_delta",
    )


# Listings behind the dashboard's filter drop-downs.

def list_categories(tables) -> DataFrame:
    return tables["categories"].select("category")


def list_brands(tables) -> DataFrame:
    return tables["brands"].select("brand")


def list_genders(tables) -> DataFrame:
    return tables["genders"].select("gender")


def list_age_ranges(tables) -> DataFrame:
    return tables["age_ranges"].select("age_range")


def filter_options(tables) -> DataFrame:
    """Every label of the four filter lists, tagged with its list."""
    parts = [
        tables["categories"].select(F.lit("category").alias("filter"), F.col("category").alias("value")),
        tables["age_ranges"].select(F.lit("age_range").alias("filter"), F.col("age_range").alias("value")),
        tables["brands"].select(F.lit("brand").alias("filter"), F.col("brand").alias("value")),
        tables["genders"].select(F.lit("gender").alias("filter"), F.col("gender").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Chart series: the bar chart plots one label and the report's last column.

def chart_series(report: DataFrame, label, value: str, order: list) -> DataFrame:
    """``(position, label, value)`` rows in report order.

    The report is at most a top-k result, so numbering it with a window over
    its few rows is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return report.select(
        F.row_number().over(w).cast("int").alias("position"),
        label.alias("label"),
        F.col(value).cast("decimal(22,2)").alias("value"),
    )


def chart_series_top_customers(tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    report = top_customers(tables, as_of=as_of)
    return chart_series(
        report, person_label(), "total_spent",
        [F.col("total_spent").desc(), F.col("customer_id").asc()],
    )


def chart_series_top_products(tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    report = top_products_ranked(tables, as_of=as_of)
    return chart_series(
        report, F.col("product_name"), "revenue",
        [F.col("revenue").desc(), F.col("product_id").asc()],
    )


def dashboard_series(tables, as_of: datetime = DEFAULT_AS_OF, history: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five default reports as chart series, keyed by report name.

    The three reports over the 12-month window share one written copy of the
    window's lines.  ``history`` is the stored price history, if there is one.
    """
    shared = cut_lineage(window_lines(tables, as_of, 12), "dashboard_window")
    return {
        "top_customers": chart_series(
            top_customers(tables, as_of=as_of, shared=shared), person_label(), "total_spent",
            [F.col("total_spent").desc(), F.col("customer_id").asc()],
        ),
        "top_products": chart_series(
            top_products_ranked(tables, as_of=as_of, shared=shared), F.col("product_name"), "revenue",
            [F.col("revenue").desc(), F.col("product_id").asc()],
        ),
        "top_inventory": chart_series(
            top_inventory(tables), F.col("product_name"), "stock",
            [F.col("stock").desc(), F.col("product_id").asc()],
        ),
        "frequent_customers": chart_series(
            frequent_customers(tables, as_of=as_of, shared=shared), person_label(), "units_bought",
            [F.col("units_bought").desc(), F.col("customer_id").asc()],
        ),
        "latest_price_changes": chart_series(
            latest_price_changes(tables, history=history), F.col("product_name"), "price_delta",
            [F.col("price_delta").desc(), F.col("product_id").asc()],
        ),
    }


def dashboard_refresh(
    tables, as_of: datetime = DEFAULT_AS_OF, output_dir: str | None = None, history: DataFrame | None = None
) -> DataFrame:
    """All five default reports as one chart table.

    With ``output_dir`` each report's chart rows are also written as their
    own Parquet table under it.
    """
    series = dashboard_series(tables, as_of, history)

    def tagged(item):
        name, df = item
        rows = df.select(F.lit(name).alias("report"), "position", "label", "value")
        if output_dir is None:
            return rows
        path = f"{output_dir.rstrip('/')}/{name}"
        rows.write.parquet(path)
        return rows.sparkSession.read.parquet(path)

    # The five reports are independent jobs; writing them side by side lets
    # the small ones overlap instead of queueing.
    with ThreadPoolExecutor(max_workers=len(series)) as pool:
        parts = list(pool.map(tagged, series.items()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
