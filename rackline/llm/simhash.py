"""Near-duplicate documents by SimHash and an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their eight bytes, position for position.  An inverted index
lists the fingerprints under their bytes; pairs that meet there have their
shared bytes counted, those below the guaranteed number are dropped, and the
bits of the rest are compared.  Lists under a single byte would hold a
256th of the corpus each, so the index lists fingerprints under several
bytes at once, chosen so that every qualifying pair still meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackline.operators.components import connected_components
from rackline.session import cut_lineage

BYTES = 8
# Fingerprints of one list that a task compares with each other; longer lists
# are linked through shared neighbours instead, at a cost in proportion to
# their length.
LIST_LIMIT = 4096


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """The SimHash of a text in UTF-8 over its runs of ``words`` words, as a signed 64-bit number.

    Letters A-Z are lower-cased.  A text of fewer words is one run; a text
    without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) >= words else [b" ".join(tokens)]
    count = max(1, len(tokens) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, seed) for r in runs), ">u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 50_000):
        bits = np.unpackbits(hashes[i:i + 50_000].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``bits``, the fingerprint of every row's whole text, beside its id; a null text is an empty one."""
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("bits", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or b"", words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=schema.names)

    return docs.select(id_column, F.col(text_column).cast("binary")).mapInArrow(run, schema)


def byte_groups(shared: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``shared`` positions contain a whole group.

    Groups have one position less than ``shared``, at most four: lists are
    then short, and still few.
    """
    size = max(1, min(4, shared - 1))
    unmet = {frozenset(c) for c in combinations(range(BYTES), shared)}
    groups = []
    while unmet:
        best = max(combinations(range(BYTES), size), key=lambda g: sum(u.issuperset(g) for u in unmet))
        groups.append(best)
        unmet = {u for u in unmet if not u.issuperset(best)}
    return groups


def _spanning_links(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``distance`` bits, one less than the members of each part."""
    rest, start, end = bits[1:], [], []
    queue = [bits[0]]
    while len(rest) or queue:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
            continue
        one = queue.pop()
        differing = rest ^ one
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        near = shared >= BYTES - distance
        near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= distance
        start.append(np.full(near.sum(), one))
        end.append(rest[near])
        queue.extend(rest[near])
        rest = rest[~near]
    return np.concatenate([*start, bits[:0]]), np.concatenate([*end, bits[:0]])


def _flips(bits: int) -> list[int]:
    """Numbers with at most ``bits`` of 64 bits set, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _neighbourhood(fingerprint: Column, bits: int) -> Column:
    """Every value within ``bits`` bits of a fingerprint, one row each."""
    masks = F.split(F.lit(",".join(map(str, _flips(bits)))), ",").cast("array<bigint>")
    return F.explode(F.transform(masks, lambda m: fingerprint.bitwiseXOR(m)))


def _links_by_neighbours(crowd: DataFrame, distance: int) -> DataFrame:
    """Links among the ``bits`` of a crowd, without comparing its members.

    Two fingerprints within ``distance`` have a value between them that is
    within half the distance of one and the other half of the other.  The
    least fingerprint near each such value stands for it, and everything on
    the far side is linked to it.
    """
    near, far = distance // 2, distance - distance // 2
    centres = (
        crowd.select("bits", _neighbourhood(F.col("bits"), near).alias("between"))
        .groupBy("between").agg(F.min("bits").alias("a"))
    )
    return (
        crowd.select(F.col("bits").alias("b"), _neighbourhood(F.col("bits"), far).alias("between"))
        .join(centres, "between").where("a <> b").select("a", "b").distinct()
    )


def near_links(distinct: DataFrame, distance: int, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Links (a, b) that connect all ``bits`` within ``distance`` bits of each other.

    Not every pair is listed: a path of links within the distance connects
    each pair that is.
    """
    if not 0 <= distance < BYTES:
        raise ValueError(f"distance must be 0 to {BYTES - 1} bits, for shared bytes to be guaranteed")
    groups = byte_groups(BYTES - distance)
    keys = []
    for k, group in enumerate(groups):
        # The group's number and bytes side by side; four bytes leave room.
        key = F.lit(k).cast("long")
        for position in group:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("bits", 8 * position).bitwiseAND(F.lit(255)))
        keys.append(key)
    index = distinct.select("bits", F.explode(F.array(*keys)).alias("list"))
    lengths = index.groupBy("list").count().where("count > 1")
    listed = (
        index.join(lengths.where(F.col("count") <= list_limit), "list")
        .groupBy("list").agg(F.collect_list("bits").alias("bits"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spanning_links(np.asarray(b.values, dtype=np.int64), distance) for b in batch.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[k] for f in found]), pa.int64()) for k in (0, 1)], names=["a", "b"])

    links = listed.select("bits").mapInArrow(compare, "a long, b long")
    crowded = index.join(lengths.where(F.col("count") > list_limit), "list", "left_semi").select("bits").distinct()
    return links.union(_links_by_neighbours(crowded, distance))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, list_limit: int = LIST_LIMIT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that a document reaches over
    links.  Copies share a fingerprint and are compared once.  Empty and null
    texts have fingerprint zero and are linked like others.  Repeated rows
    each give a row, rows with a null id don't name a component, and an empty
    table gives none.
    """
    marked = cut_lineage(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min(id_column).alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct.select("bits"), distance, list_limit))
    member = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        marked.join(member.join(named, "root").select("bits", "component_id"), "bits")
        .select(id_column, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
    )
