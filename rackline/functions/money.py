"""Money expressions.  Money is always decimal, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackline.schemas import MONEY, NARROW_MONEY_MAX


def money(column: Column) -> Column:
    """Cast to the stored money type ``decimal(12,2)``."""
    return column.cast(MONEY)


def line_amount(unit_price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """The amount of a sale line: unit price times quantity, exactly."""
    price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return money(price * qty)


def outside_narrow_money(column: Column) -> Column:
    """True where a non-null value would not fit ``numeric(6,2)``."""
    return F.abs(column) > F.lit(NARROW_MONEY_MAX)
