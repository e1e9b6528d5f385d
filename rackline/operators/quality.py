"""Data-quality audits: the shop's declared constraints as violation reports.

Parquet accepts anything, so each constraint family becomes a job that
returns its violations as ``(table_name, column_name, rule, row_id)`` rows,
``row_id`` being the offending row's first-column value.  Each audit reads
a table once per rule family; duplicate keys are found with partially
aggregated counts, dangling references with anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions.money import outside_narrow_money
from rackline.operators.joins import checked_broadcast
from rackline.schemas import (
    CHECKS,
    FOREIGN_KEYS,
    MONEY_COLUMNS,
    SHOP_TABLES,
    TEXT_LIMITS,
    UNIQUE_KEYS,
    first_column,
    mandatory_columns,
)

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "row_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _violations(df: DataFrame, table: str, column, rule: str, row_id: str) -> DataFrame:
    column_expr = F.lit(column) if isinstance(column, str) else column
    return df.select(
        F.lit(table).alias("table_name"),
        column_expr.alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col(row_id).cast("long").alias("row_id"),
    )


def _row_rules(table: str, families: tuple[str, ...]) -> list:
    """(column_name, rule, failing condition) for the rules that look at one
    row at a time: nulls, value checks, text lengths and the money range."""
    rules = []
    if "not_null" in families:
        rules += [(c, "not_null", F.col(c).isNull()) for c in mandatory_columns(table)]
    if "check" in families:  # a null passes a check
        rules += [
            (column, "check", ~_OPS[op](F.col(column), F.lit(bound)))
            for t, column, op, bound in CHECKS if t == table
        ]
    if "length" in families:
        rules += [
            (column, "length", F.length(F.rtrim(F.col(column))) > limit)
            for t, column, limit in TEXT_LIMITS if t == table
        ]
    if "money_range" in families:
        for t, column in MONEY_COLUMNS:
            if t != table:
                continue
            if (t, column) == ("receipt_lines", "amount"):
                # The computed amount, checked at full precision before any cast.
                value = F.col("unit_price") * F.col("quantity")
            else:
                value = F.col(column)
            rules.append((column, "money_range", outside_narrow_money(value)))
    return rules


def _row_audit(tables, families: tuple[str, ...]) -> DataFrame:
    """Row-local violations of ``families``: one scan per table, each row
    exploding into the (column, rule) pairs it breaks."""
    parts = []
    for table in SHOP_TABLES:
        rules = _row_rules(table, families)
        if not rules:
            continue
        key = first_column(table)
        hits = F.array_compact(
            F.array(
                *[
                    F.when(F.coalesce(failing, F.lit(False)), F.struct(F.lit(c).alias("c"), F.lit(r).alias("r")))
                    for c, r, failing in rules
                ]
            )
        )
        exploded = tables[table].select(F.col(key).alias("_row"), F.explode(hits).alias("_hit"))
        parts.append(
            exploded.select(
                F.lit(table).alias("table_name"),
                F.col("_hit.c").alias("column_name"),
                F.col("_hit.r").alias("rule"),
                F.col("_row").cast("long").alias("row_id"),
            )
        )
    return _union(parts)


def audit_not_null(tables) -> DataFrame:
    """Nulls in mandatory columns: one row per (table, column, row)."""
    return _row_audit(tables, ("not_null",)).distinct()


def audit_unique(tables) -> DataFrame:
    """Rows sharing a key value with another row of their table."""
    parts = []
    for table in SHOP_TABLES:
        df = tables[table]
        key = first_column(table)
        # Repeated first-column values: the key value is itself the row id.
        repeated = (
            df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
        )
        parts.append(_violations(repeated, table, key, "unique", key))
        for column in UNIQUE_KEYS.get(table, ()):
            dup = (
                df.where(F.col(column).isNotNull())
                .groupBy(column).count().where(F.col("count") > 1)
                .select(column)
            )
            breaking = df.join(dup, column, "left_semi")
            parts.append(_violations(breaking, table, column, "unique", key))
    return _union(parts).distinct()


def audit_foreign_keys(tables) -> DataFrame:
    """Non-null references to rows that do not exist."""
    parts = []
    for table, column, parent, parent_key in FOREIGN_KEYS:
        child = tables[table]
        key = first_column(table)
        # Products too, as long as they are few enough: a best-seller's lines
        # then stay where they are.
        parent_keys = checked_broadcast(
            tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()))
        dangling = child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
        parts.append(_violations(dangling, table, column, "foreign_key", key))
    return _union(parts).distinct()


_OPS = {
    ">=": lambda c, b: c >= b,
    ">": lambda c, b: c > b,
}


def audit_checks(tables) -> DataFrame:
    """Values failing the shop's checks; a null passes."""
    return _row_audit(tables, ("check",)).distinct()


def audit_type_limits(tables) -> DataFrame:
    """Text over its declared length and money outside the narrow type."""
    return _row_audit(tables, ("length", "money_range")).distinct()


def audit_all(tables) -> DataFrame:
    """Every violation of every family, once per (table, column, rule, row).

    The row-local families share one scan per table; keys and references
    add their aggregates and anti-joins.
    """
    return _union(
        [
            _row_audit(tables, ("not_null", "check", "length", "money_range")),
            audit_unique(tables),
            audit_foreign_keys(tables),
        ]
    ).distinct()
