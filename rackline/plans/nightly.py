"""The shop's nightly job: post the day's sales and prices, then refresh the reports.

Everything that a night changes is published together as one version: the
inventory and products, and what the night adds to the accepted lines, the
stock ledger, the price history and the lists of what has been dealt with.
The next night starts from there and takes only lines and price updates that
aren't known yet, so a repeated run posts nothing twice, and no night writes
the rows of earlier ones again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.functions.dates import DEFAULT_AS_OF
from rackline.functions.money import line_amount
from rackline.operators import prices, stock
from rackline.plans.reports import dashboard_refresh
from rackline.schemas import SHOP_TABLES
from rackline.sinks.tables import Publication, read_added
from rackline.sources.tables import ShopTables


class _Ledgered(dict):
    """Tables whose receipt lines are one per line_id."""

    lines_distinct = True


def nightly_close(spark: SparkSession, root: str, output: str, as_of: datetime = DEFAULT_AS_OF,
                  allow_sellout: bool = False) -> DataFrame:
    """The five default reports over what this run published under ``output``.

    Each report is also written as a table of its own in the new version.
    """
    def new(feed: DataFrame, name: str, key: str) -> DataFrame:
        known = read_added(spark, output, name)
        return feed.join(known.select(key), key, "left_anti").select(*feed.columns) if known else feed

    current = ShopTables(spark, root, published=output)
    raw = ShopTables(spark, root)
    tables = _Ledgered({t: current[t] for t in SHOP_TABLES if t not in ("receipt_lines", "price_updates")})
    tables["receipt_lines"] = new(raw["receipt_lines"], "line_outcomes", "line_id")
    tables["price_updates"] = new(raw["price_updates"], "applied_updates", "seq")

    night = Publication(spark, output)
    # Receipts and prices travel with the outcomes, so the feed isn't read and joined again for the sales.
    admission = stock.settle_sales(dict(tables), allow_sellout, carry=("receipt_id", "unit_price"))
    outcomes = night.write("_outcomes", stock.line_outcomes(admission))
    priced = outcomes.where(F.col("status") == stock.ACCEPTED).select(
        "line_id", "receipt_id", "product_id", "unit_price", "quantity", line_amount().alias("amount"))
    closing = stock.closing_from_outcomes(tables["inventory"], outcomes).select("inventory_id", "product_id", "stock")
    night.add("line_outcomes", outcomes.drop("receipt_id", "unit_price"))
    night.add("stock_history", stock.ledger_rows(outcomes, tables["movement_types"], as_of))
    night.add("applied_updates", tables["price_updates"].select("seq").distinct())
    history = night.add("price_history", prices.price_change_log(tables))
    view = _Ledgered({
        **tables, "receipt_lines": night.add("receipt_lines", priced), "inventory": night.write("inventory", closing),
        "products": night.write("products", prices.apply_price_updates(tables))})
    report = dashboard_refresh(view, as_of, night.path("reports"), history)
    night.commit()
    return report
