"""Small shop tables built from Python rows for hand-worked tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from rackline.schemas import SCHEMAS, SHOP_TABLES

LABELS = {
    "genders": [(1, "Male"), (2, "Female"), (3, "Unisex")],
    "age_ranges": [(1, "Child"), (2, "Adult")],
    "movement_types": [(1, "SALE"), (2, "ADJUSTMENT")],
}


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def shop(spark, **rows) -> dict:
    """A dict of typed DataFrames; tables not given are empty (labels default)."""
    tables = {}
    for name in SHOP_TABLES:
        data = rows.get(name, LABELS.get(name, []))
        tables[name] = spark.createDataFrame(data, SCHEMAS[name])
    return tables


def rows(df, order=None) -> list[tuple]:
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]
