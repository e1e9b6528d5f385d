"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents form blocks of equal size.  Training consumes one
block at a time, and after ``t`` blocks a source with weight ``w`` should
have given ``w * t`` of them.  Its block ``i`` is released when that share
reaches ``i`` and due before it reaches ``i + 1``; taking the released block
with the earliest deadline keeps every source within less than one block of
its share at every moment.

Weights are whole numbers of slots in a cycle, after which every source has
had exactly its share, so the schedule of one cycle is all that has to be made;
where any block goes follows from it by division.  A source that runs out
leaves its slots empty, and the rest continue in their order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rackline.operators.joins import checked_broadcast
from rackline.session import cut_lineage

# Slots of the longest cycle, and the largest denominator of an exact weight.
LONGEST_CYCLE = 1_000_000
DENOMINATOR = 10_000
# Documents of a source that are summed in one window, about.
ROWS_PER_PIECE = 500_000


def whole_weights(weights: Mapping[str, float], longest: int = LONGEST_CYCLE) -> dict[str, int]:
    """Weights as slots of a cycle, in exactly the given proportion.

    Weights that are no common fractions, or whose cycle would be too long,
    are rounded to slots of the longest cycle, at least one each.
    """
    total = math.fsum(weights.values())
    near = {s: Fraction(w).limit_denominator(DENOMINATOR) for s, w in weights.items()}
    if all(math.isclose(near[s], w, rel_tol=1e-12) for s, w in weights.items()):
        whole = math.lcm(*(f.denominator for f in near.values()))
        slots = {s: int(f * whole) for s, f in near.items()}
        common = math.gcd(*slots.values())
        if sum(slots.values()) // common <= max(longest, len(slots)):
            return {s: n // common for s, n in slots.items()}
    return {s: max(1, round(w / total * longest)) for s, w in weights.items()}


def cycle_schedule(slots: Mapping[str, int]) -> dict[str, list[int]]:
    """For each source, the slots of one cycle at which its blocks run, by earliest deadline first."""
    cycle = sum(slots.values())
    releases = sorted((i * cycle // n, -(-(i + 1) * cycle // n), s) for s, n in slots.items() for i in range(n))
    schedule: dict[str, list[int]] = {s: [] for s in slots}
    ready: list[tuple[int, str]] = []
    at = 0
    for slot in range(cycle):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        schedule[heapq.heappop(ready)[1]].append(slot)
    return schedule


def _running_size(docs: DataFrame, size: Column, pieces: int) -> DataFrame:
    """``_before``: the total size of a source's documents that come before each one.

    A source's documents are dealt over pieces by hash and summed within
    them; totals of the earlier pieces are added.  No window holds more than
    one piece of a source.
    """
    dealt = docs.withColumn("_size", size).withColumn("_piece", F.pmod("_order", F.lit(pieces)))
    totals = dealt.groupBy("_source", "_piece").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy("_source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_source", "_piece").orderBy("_order", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    return summed.join(starts, ["_source", "_piece"]).withColumn("_before", F.col("_start") + F.col("_within"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_size: int = 1_000_000,
                seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text") -> DataFrame:
    """``slot`` (when its block is due) and ``place`` (order within the block) of every row.

    ``block_size`` is in characters; a document belongs to the block in which
    it begins, so one longer than a block leaves the next ones empty.
    After any number of slots each source has given its share of them, to
    within less than one block, as long as it has any left.  Sources without a
    weight, a null source among them, have the smallest weight each; without
    ``weights`` all sources weigh the same.  Documents of a source are taken
    in a random order that ``seed`` determines.  Only the names of the sources
    are gathered.
    Nothing is dropped or repeated; a null or empty text has size one.
    Sorting by slot and place gives the mixture.
    """
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    size = F.greatest(F.coalesce(F.length(text_column), F.lit(0)), F.lit(1)).cast("long")
    narrow = cut_lineage(docs.select(
        F.col(id_column), source.alias("_source"), size.alias("_chars"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("_order"), F.xxhash64(text_column).alias("_tie")), "sizes")
    placed = cut_lineage(
        _running_size(narrow, F.col("_chars"), 128 + narrow.count() // ROWS_PER_PIECE)
        .select(id_column, "_source", "_chars", "_before", F.expr(f"_before div {int(block_size)}").alias("block")), "blocks")
    found = [r["_source"] for r in placed.select("_source").distinct().collect()]
    weights = {s: w for s, w in (weights or {}).items() if w > 0}
    least = min(weights.values(), default=1.0)
    plan = cycle_schedule(whole_weights({s: weights.get(s, least) for s in found})) if found else {}
    schedule = docs.sparkSession.createDataFrame([*plan.items()], "_source string, _slots array<int>")
    turns = F.size("_slots").cast("long")
    return placed.join(checked_broadcast(schedule), "_source").select(
        id_column, F.col("_source").alias("source"), "block",
        (F.floor(F.col("block") / turns) * sum(map(len, plan.values()))
         + F.get("_slots", (F.col("block") % turns).cast("int"))).cast("long").alias("slot"),
        (F.col("_before") % block_size).alias("place"), F.col("_chars").alias("n_chars"),
    )
