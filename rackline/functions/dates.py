"""Date arithmetic for the trailing report windows.

The shop's dashboard computes "N months ago" by moving the calendar month
back and keeping the day number, letting a missing day roll forward into
the next month: 2025-03-31 minus one month is 2025-03-03, not 2025-02-28 as
Spark's ``add_months`` would give.  The cutoff is one scalar per request,
so it is computed once on the driver and enters the plan as a literal,
where Catalyst can push the comparison into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The load time used when a job is not given one.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)


def month_cutoff(as_of: datetime, months: int) -> datetime:
    """``as_of`` minus ``months`` calendar months, rolling missing days forward.

    Go to day 1 of the target month, then add ``day - 1`` days; the time of
    day is kept.  ``months == 0`` gives ``as_of`` itself.
    """
    if months < 0:
        raise ValueError("months must be zero or positive")
    index = as_of.year * 12 + (as_of.month - 1) - months
    first = as_of.replace(year=index // 12, month=index % 12 + 1, day=1)
    return first + timedelta(days=as_of.day - 1)


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def sold_on_or_after(sold_at: Column, as_of: datetime, cutoff: datetime) -> Column:
    """Keep sales at or after ``cutoff``; a missing time counts as ``as_of``.

    Written as ``sold_at >= cutoff OR sold_at IS NULL`` (valid because the
    cutoff never lies after ``as_of``) so the predicate reaches the scan.
    """
    if cutoff > as_of:
        return F.coalesce(sold_at, ntz(as_of)) >= ntz(cutoff)
    return (sold_at >= ntz(cutoff)) | sold_at.isNull()
