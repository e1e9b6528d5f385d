"""The shop's data model: declared schemas and the rules each table obeys.

Twelve tables make up the model.  The five label tables are small and fixed;
the rest grow with the business.  Keys are ``long``; money is
``decimal(12,2)`` when stored and must fit the shop's narrow money type
(at most 9,999.99 in absolute value) to be accepted by its ledger.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)
# Largest absolute value the shop's narrow money type, numeric(6,2), holds.
NARROW_MONEY_MAX = Decimal("9999.99")


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "brands": _struct(("brand_id", LongType()), ("brand", StringType())),
    "categories": _struct(("category_id", LongType()), ("category", StringType())),
    "genders": _struct(("gender_id", LongType()), ("gender", StringType())),
    "age_ranges": _struct(("age_range_id", LongType()), ("age_range", StringType())),
    "movement_types": _struct(
        ("movement_type_id", LongType()), ("movement_type", StringType())
    ),
    "customers": _struct(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
    ),
    "customer_addresses": _struct(
        ("address_id", LongType()),
        ("customer_id", LongType()),
        ("address", StringType()),
    ),
    "products": _struct(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("description", StringType()),
        ("current_price", MONEY),
        ("brand_id", LongType()),
        ("category_id", LongType()),
        ("age_range_id", LongType()),
        ("gender_id", LongType()),
    ),
    "inventory": _struct(
        ("inventory_id", LongType()),
        ("product_id", LongType()),
        ("stock", IntegerType()),
    ),
    "price_updates": _struct(
        ("seq", LongType()),
        ("product_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("new_price", MONEY),
    ),
    "receipts": _struct(
        ("receipt_id", LongType()),
        ("customer_id", LongType()),
        ("address_id", LongType()),
        ("sold_at", TimestampNTZType()),
    ),
    "receipt_lines": _struct(
        ("line_id", LongType()),
        ("receipt_id", LongType()),
        ("product_id", LongType()),
        ("unit_price", MONEY),
        ("quantity", IntegerType()),
        ("amount", MONEY),
    ),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables beside the shop's own twelve: the tills behind the receipts, how to
# reach customers, and the histories of earlier years.
SCHEMAS |= {
    "past_price_changes": _struct(
        ("price_change_id", LongType()),
        ("product_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("old_price", MONEY),
        ("new_price", MONEY),
        ("price_delta", MONEY),
    ),
    "past_stock_changes": _struct(
        ("stock_change_id", LongType()),
        ("product_id", LongType()),
        ("movement_type_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("old_stock", IntegerType()),
        ("new_stock", IntegerType()),
        ("stock_delta", IntegerType()),
    ),
    "receipt_tills": _struct(("receipt_id", LongType()), ("till_id", LongType()), ("channel", StringType())),
    "customer_contacts": _struct(
        ("contact_id", LongType()),
        ("customer_id", LongType()),
        ("kind", StringType()),
        ("contact", StringType()),
    ),
}

# The five label tables: (table, id column, label column).
LABEL_TABLES: dict[str, tuple[str, str]] = {
    "brands": ("brand_id", "brand"),
    "categories": ("category_id", "category"),
    "genders": ("gender_id", "gender"),
    "age_ranges": ("age_range_id", "age_range"),
    "movement_types": ("movement_type_id", "movement_type"),
}

# Columns that may be null: a pickup receipt has no address, the till may omit
# the sale time (loading fills it) and the line amount is recomputed anyway.
NULLABLE: dict[str, frozenset[str]] = {
    "receipts": frozenset({"address_id", "sold_at"}),
    "receipt_lines": frozenset({"amount"}),
}


def first_column(table: str) -> str:
    """The column that identifies a row of ``table``."""
    return SCHEMAS[table].fields[0].name


def mandatory_columns(table: str) -> list[str]:
    skip = NULLABLE.get(table, frozenset())
    return [f.name for f in SCHEMAS[table].fields if f.name not in skip]


# Unique keys besides each table's first column.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "brands": ("brand",),
    "categories": ("category",),
    "genders": ("gender",),
    "age_ranges": ("age_range",),
    "movement_types": ("movement_type",),
    "inventory": ("product_id",),
}

# (table, column, referenced table, referenced column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "gender_id", "genders", "gender_id"),
    ("products", "age_range_id", "age_ranges", "age_range_id"),
    ("customer_addresses", "customer_id", "customers", "customer_id"),
    ("receipts", "customer_id", "customers", "customer_id"),
    ("receipts", "address_id", "customer_addresses", "address_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("price_updates", "product_id", "products", "product_id"),
    ("receipt_lines", "product_id", "products", "product_id"),
    ("receipt_lines", "receipt_id", "receipts", "receipt_id"),
)

# Value checks: (table, column, operator, bound).  A null passes a check.
CHECKS: tuple[tuple[str, str, str, int], ...] = (
    ("products", "current_price", ">=", 0),
    ("price_updates", "new_price", ">=", 0),
    ("inventory", "stock", ">=", 0),
    ("receipt_lines", "unit_price", ">", 0),
    ("receipt_lines", "quantity", ">", 0),
)

# Declared text lengths, in characters after dropping trailing spaces.
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("brands", "brand", 50),
    ("categories", "category", 50),
    ("genders", "gender", 50),
    ("age_ranges", "age_range", 50),
    ("movement_types", "movement_type", 50),
    ("customers", "first_name", 50),
    ("customers", "last_name", 50),
    ("customer_addresses", "address", 50),
    ("products", "product_name", 55),
    ("products", "description", 100),
)

# Money columns that must fit the narrow money type.  ``amount`` of a line is
# checked as computed (unit price times quantity), not as the till sent it.
MONEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("products", "current_price"),
    ("price_updates", "new_price"),
    ("receipt_lines", "unit_price"),
    ("receipt_lines", "amount"),
)

# Label of the movement type recorded for a sale in the stock ledger.
SALE_MOVEMENT = "SALE"
