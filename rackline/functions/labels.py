"""Display labels for chart series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_label(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space; the first name alone when
    the last name is missing.  Stored padding and capitals are kept."""
    return F.concat_ws(" ", F.col(first), F.col(last))
