"""Skew-safe ordered scans: running totals and previous-row values per key.

A window partitioned by a key sends all of that key's rows to one task.  When
one product carries a third of all sale lines, that task carries a third of
the job.  These scans instead cut the rows of keys with more than
``rows_per_chunk`` rows into chunks of about that size (by quantiles of an
ordinal that grows with the sort order) and work in two levels:

1. within each (key, chunk) a normal window computes the local result, which
   is final for all keys that aren't cut;
2. one summary row per (cut key, chunk) is aggregated with a map-side combine,
   and a window over the summaries gives what every chunk inherits from the
   chunks before it;
3. a broadcast join on (key, chunk) adds the inheritance back.

No window group holds more than about one chunk of rows, whatever the skew.
Few keys can have that many rows, so the summaries are small and the rows
themselves are shuffled only once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from rackline.functions.buckets import balanced_bounds, bucket_of
from rackline.operators.joins import checked_broadcast

# Default chunk size in rows.  Each (key, chunk) window group, and so each
# task's share of a hot key, stays near this size.
ROWS_PER_CHUNK = 2_000_000

_CHUNK = "_scan_chunk"


def seconds_ordinal(ts: str) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz`` column.

    Built from date and time-of-day fields, so it does not depend on the
    session time zone and grows with the timestamp.
    """
    col = F.col(ts)
    days = F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return (
        days * F.lit(86400)
        + F.hour(col).cast("long") * 3600
        + F.minute(col).cast("long") * 60
        + F.second(col).cast("long")
    )


@dataclass(frozen=True)
class Chunking:
    """How to cut an ordering axis into chunks: the lower bounds of all but the first.

    With a ``key``, only rows whose key is one of ``large`` are cut.
    """

    bounds: tuple[int, ...] = ()
    key: str | None = None
    large: tuple = ()

    def cuts(self) -> Column:
        """Whether a row belongs to a key that is cut."""
        if self.key is None:
            return F.lit(True)
        among = F.col(self.key).isin([v for v in self.large if v is not None])
        if None in self.large:
            among = F.col(self.key).isNull() | among
        return F.coalesce(among, F.lit(False))

    def column(self, ordinal: Column) -> Column:
        return F.when(self.cuts(), bucket_of(ordinal, list(self.bounds))).otherwise(0)


def plan_chunks(
    df: DataFrame, ordinal: Column, rows_per_chunk: int = ROWS_PER_CHUNK, key: str | None = None
) -> Chunking:
    """Pick chunk boundaries so that chunks hold about ``rows_per_chunk`` rows.

    With a ``key``, only keys of more rows than that are cut.  Boundaries are
    quantiles of the rows, so neither an outlying id nor a time of dense
    activity makes a chunk larger.  Only the large keys, their counts and the
    boundaries reach the driver.
    """
    most, large = max(1, rows_per_chunk), ()
    if key is None:
        rows = df.count()
    else:
        counts = df.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most).collect()
        rows, large = sum(r["_rows"] for r in counts), tuple(r[key] for r in counts)
        df = df.where(Chunking((), key, large).cuts())
    chunks = math.ceil(rows / most)
    if chunks <= 1:
        return Chunking()
    return Chunking(tuple(balanced_bounds(df, ordinal, chunks)), key, large)


def _inherit(local: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Add a summary's columns to the rows of its key and chunk; null keys match each other."""
    named = summary.withColumnsRenamed({c: f"_of{c}" for c in [*keys, _CHUNK]})
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in keys]
    joined = local.join(checked_broadcast(named), [F.col(_CHUNK) == F.col(f"_of{_CHUNK}"), *same], "left")
    return joined.drop(*(f"_of{c}" for c in [*keys, _CHUNK]))


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str | list[str],
    out: str | list[str],
    how: str = "sum",
    inclusive: bool = True,
    ordinal: Column | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per ``keys``.

    Several values may be given with as many names for ``out``.
    Rows are taken in ``order`` (which must be a total order within a key);
    ``inclusive`` includes the current row.  An exclusive running sum with no
    earlier rows is 0; an exclusive running max with none is null.
    ``ordinal`` must never decrease along ``order``; it defaults to the first
    ordering column, and nulls come first.  A ``chunking`` planned on a superset of the rows (same
    ordinal, and one of the ``keys``) may be passed to skip planning.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    outs = {out: value} if isinstance(out, str) else dict(zip(out, value, strict=True))
    ordinal = F.col(order[0]) if ordinal is None else ordinal
    if chunking is None:
        chunking = plan_chunks(df, ordinal, rows_per_chunk, keys[0] if keys else None)
    chunked = df.withColumn(_CHUNK, chunking.column(ordinal))

    end = Window.currentRow if inclusive else -1
    local_w = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, end)
    )
    scanned = chunked.withColumns({f"_local_{o}": agg(F.col(v)).over(local_w) for o, v in outs.items()})
    if chunking.bounds:
        totals = chunked.where(chunking.cuts()).groupBy(*keys, _CHUNK).agg(
            *[agg(F.col(v)).alias(f"_total_{o}") for o, v in outs.items()])
        before_w = (
            Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        )
        before = totals.select(
            *keys, _CHUNK, *[agg(F.col(f"_total_{o}")).over(before_w).alias(f"_prior_{o}") for o in outs])
        scanned = _inherit(scanned, before, keys)
    else:
        scanned = scanned.withColumns({
            f"_prior_{o}": F.lit(None).cast(scanned.schema[f"_local_{o}"].dataType) for o in outs})

    def combined(o: str) -> Column:
        local, prior = F.col(f"_local_{o}"), F.col(f"_prior_{o}")
        if how == "sum":
            return F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
        return F.greatest(local, prior)

    return scanned.withColumns({o: combined(o) for o in outs}).drop(
        *(f"{part}_{o}" for part in ("_local", "_prior") for o in outs), _CHUNK)


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    out: str,
    ordinal: Column | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row of the key.

    ``out`` is null for a key's first row, so a previous row whose values are
    null is still told apart from no previous row.
    """
    ordinal = F.col(order[0]) if ordinal is None else ordinal
    chunking = plan_chunks(df, ordinal, rows_per_chunk, keys[0] if keys else None)
    chunked = df.withColumn(_CHUNK, chunking.column(ordinal))
    packed = F.struct(*[F.col(v) for v in values])

    local_w = Window.partitionBy(*keys, _CHUNK).orderBy(*[F.col(c) for c in order])
    if not chunking.bounds:
        return chunked.withColumn(out, F.lag(packed).over(local_w)).drop(_CHUNK)
    local = chunked.withColumn("_scan_prev_local", F.lag(packed).over(local_w))

    # Last row of every chunk: max over a struct led by the ordering columns.
    last = chunked.where(chunking.cuts()).groupBy(*keys, _CHUNK).agg(
        F.max(F.struct(*[F.col(c) for c in order], packed.alias("_v"))).alias("_scan_last")
    )
    carry_w = Window.partitionBy(*keys).orderBy(_CHUNK)
    carried = last.select(
        *keys, _CHUNK, F.lag(F.col("_scan_last._v")).over(carry_w).alias("_scan_prev_chunk")
    )
    joined = _inherit(local, carried, keys)
    return joined.withColumn(
        out, F.coalesce(F.col("_scan_prev_local"), F.col("_scan_prev_chunk"))
    ).drop("_scan_prev_local", "_scan_prev_chunk", _CHUNK)
