"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.session import cut_lineage


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Links (a > b), with each node's larger neighbours tied to its least one (or to itself)."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        .distinct()
    )


def _to_least_below(links: DataFrame) -> DataFrame:
    """Links (a > b), with each node and its smaller neighbours tied to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return moved.union(least.toDF("a", "b")).distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root`` (the least node that it reaches) for every node with a link.

    ``links`` has two columns of one orderable type; direction, repeated rows,
    links of a node to itself and nulls don't matter.  Each round ties nodes
    to the least node nearby, which shortens every path by about half, and is
    written to the shared checkpoint folder.  No node's links are gathered in
    one task: rounds consist of minima and joins only.
    """
    a, b = links.columns
    current = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    state = None
    for _ in range(max_rounds):
        current = cut_lineage(_to_least_below(_to_least_neighbour(current)), "links")
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            roots = current.select("b").distinct()
            return current.toDF("node", "root").union(roots.select("b", "b"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
