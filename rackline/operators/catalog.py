"""The product catalog: products with their label names.

Label tables are tiny, so each is broadcast (after a size check) and joined
to products without shuffling them.  The joins are inner: a product whose
label id is unknown is not part of the catalog.  A label filter is applied
to the label table itself, before the join, so it costs nothing per
product and unmatched products drop out of the same join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.filters import apply_filter, label_filter, optional
from rackline.operators.joins import checked_broadcast

# label column -> (label table, id column in products)
DIMENSIONS: dict[str, tuple[str, str]] = {
    "brand": ("brands", "brand_id"),
    "category": ("categories", "category_id"),
    "gender": ("genders", "gender_id"),
    "age_range": ("age_ranges", "age_range_id"),
}
ALL_DIMENSIONS = ("brand", "category", "gender", "age_range")


def with_labels(
    tables,
    products: DataFrame,
    dims: Iterable[str] = ALL_DIMENSIONS,
    filters: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Attach the requested label columns to ``products`` (inner joins).

    ``filters`` maps a label column to an exact value; unset values
    constrain nothing.  Filtering a label not in ``dims`` adds its join.
    """
    filters = {k: optional(v) for k, v in (filters or {}).items()}
    wanted = list(dims) + [d for d, v in filters.items() if v is not None and d not in dims]
    out = products
    for dim in wanted:
        table, id_col = DIMENSIONS[dim]
        labels = apply_filter(
            tables[table].select(id_col, dim), label_filter(**{dim: filters.get(dim)})
        )
        out = out.join(checked_broadcast(labels), id_col)
    return out


def product_catalog(tables) -> DataFrame:
    """Products whose four label ids all exist, with the labels attached."""
    full = with_labels(tables, tables["products"])
    return full.select(
        "product_id", "product_name", "description", "current_price",
        "brand", "category", "gender", "age_range",
    )


def filter_catalog(
    tables,
    category: str | None = None,
    brand: str | None = None,
    gender: str | None = None,
    age_range: str | None = None,
) -> DataFrame:
    """Catalog products matching every set label filter exactly."""
    filters = {"category": category, "brand": brand, "gender": gender, "age_range": age_range}
    cat = with_labels(tables, tables["products"], ALL_DIMENSIONS, filters)
    return cat.select("product_id", "category", "brand", "gender", "age_range")


def products_min_price(tables, min_price=0) -> DataFrame:
    """Products with ``current_price >= min_price`` (inclusive floor)."""
    from decimal import Decimal

    floor = F.lit(Decimal(str(min_price)))
    return tables["products"].where(F.col("current_price") >= floor).select(
        "product_id", "product_name", "current_price"
    )


def catalog_with_stock(tables) -> DataFrame:
    """One row per inventory row whose product is in the catalog."""
    cat = product_catalog(tables).drop("description")
    inv = tables["inventory"].select("inventory_id", "product_id", "stock")
    return inv.join(cat, "product_id").select(
        "inventory_id", "product_id", "product_name", "current_price",
        "brand", "category", "gender", "age_range", "stock",
    )
