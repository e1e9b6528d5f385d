"""Optional exact-match filters, combined with AND.

Dashboard filters are optional: an unset (``None``) or empty value
constrains nothing.  A set value must equal the stored label exactly; case,
accents and trailing spaces all count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def optional(value: str | None) -> str | None:
    """Normalise an optional filter value: empty means unset."""
    if value is None or value == "":
        return None
    return value


def label_filter(**filters: str | None) -> Column | None:
    """AND of ``column == value`` for every set filter; ``None`` if none set."""
    predicates = [
        F.col(column) == F.lit(value)
        for column, value in filters.items()
        if optional(value) is not None
    ]
    if not predicates:
        return None
    return reduce(lambda a, b: a & b, predicates)


def apply_filter(df: DataFrame, predicate: Column | None) -> DataFrame:
    return df if predicate is None else df.where(predicate)
