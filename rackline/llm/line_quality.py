"""Quality rules: repetition within a document and boilerplate lines across a host.

A site's menus, licences and calls to subscribe recur in many of its
documents.  Normalised lines are hashed, and for each host and line the
distinct documents that hold it are counted.  Lines above the limit are taken
out, and a document that keeps too few of its words is rejected.

Copies of one document are no further documents, else a much-copied text would
pass for a template; removing copies is the task of deduplication.  A page
made from a template has lines of its own, however few; an edited copy has only
variants of lines that many texts hold.  So a text counts as a document if it
has words in rare lines that are no variants of frequent ones.  This is a
property of the set of texts, whatever their order or partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackline.llm.batches import small_batches
from rackline.operators.joins import checked_broadcast
from rackline.session import cut_lineage

WINDOW = 8
# Word pairs that stand for a line when variants are looked for.
MARKS = 8
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_DIGITS = re.compile(rb"[0-9]+")

LINES = T.ArrayType(T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("words", T.IntegerType()), T.StructField("marks", T.ArrayType(T.IntegerType()))]))
ARROW_LINES = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32()), ("marks", pa.list_(pa.int32()))]))
MEASURES = T.StructType([
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("lines", LINES),
])


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate and a document depleted.

    A line of any length is boilerplate if more than ``max_documents``
    distinct documents of a host hold it; a text is one if ``own_words`` or
    more stand in lines that neither recur nor vary ones that do.  A document is
    depleted if less than ``min_share_left`` of its words remain without
    boilerplate.
    """

    max_documents: int = 20
    min_share_left: float = 0.3
    own_words: int = 5


def repeated_words(one: np.ndarray) -> int:
    """Words inside windows of eight that occur twice or more, from the hashes of all words."""
    count = len(one) - WINDOW + 1
    if count < 1:
        return 0
    # A rolling hash of eight word hashes; it is the same on every machine.
    windows = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + one[i:i + count]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    covered = 0
    if same.any():
        twice = np.zeros(count, bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        edges = np.zeros(len(one) + 1, np.int64)
        at = np.flatnonzero(twice)
        edges[at] += 1
        edges[at + WINDOW] -= 1
        covered = int((np.cumsum(edges[:-1]) > 0).sum())
    return covered


def line_marks(one: np.ndarray) -> np.ndarray:
    """The least hashes of a line's word pairs, 32 bits each; a single word stands for itself."""
    pairs = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] if len(one) > 1 else one
    mixed = (pairs * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    return (np.partition(mixed, MARKS)[:MARKS] if len(mixed) > MARKS else mixed).view(np.int32)


def measure(text: str) -> tuple:
    """The row of ``MEASURES`` for one text."""
    data = text.encode()
    words = data.split()
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    seen: set[bytes] = set()
    duplicates, at, lines = 0, 0, {}
    for line in data.split(b"\n"):
        tokens = line.split()
        if not tokens:
            continue
        if line in seen:
            duplicates += 1
        seen.add(line)
        at += len(tokens)
        # Case, digits and white space don't make another line.
        key = xxhash.xxh64_intdigest(_DIGITS.sub(b"0", b" ".join(tokens).lower())) - (1 << 63)
        if key in lines:
            lines[key]["words"] += len(tokens)
        else:
            lines[key] = {"hash": key, "words": len(tokens), "marks": line_marks(one[at - len(tokens):at])}
    chars = sum(map(len, words)) - (0 if text.isascii() else len(data) - len(text))
    return len(words), chars, len(_SYMBOLS.findall(text)), duplicates, repeated_words(one), list(lines.values())


def boilerplate(rows: DataFrame, limits: LineLimits) -> DataFrame:
    """``lines_key`` and ``removed``, the words that each text has in boilerplate lines.

    ``rows`` has ``lines_key``, ``host`` and ``lines`` of every row.  Only the
    hashes of all lines are shuffled to find the frequent ones; whole sets of
    lines follow for texts that hold such a line.
    """
    texts = rows.select("lines_key", F.transform("lines", lambda x: F.xxhash64("host", x["hash"])).alias("line"))
    frequent = checked_broadcast(cut_lineage(
        texts.dropDuplicates(["lines_key"]).select(F.explode("line").alias("line")).groupBy("line").count()
        .where(F.col("count") > limits.max_documents).select("line"), "frequent_lines"))
    holding = cut_lineage(
        texts.select("lines_key", F.explode("line").alias("line")).join(frequent, "line", "left_semi")
        .select("lines_key").distinct(), "holding")
    held = cut_lineage(
        rows.join(checked_broadcast(holding), "lines_key", "left_semi").dropDuplicates(["lines_key"]), "held_lines")
    lines = held.select("lines_key", "host", F.inline("lines")).withColumn("line", F.xxhash64("host", "hash"))
    shared = lines.join(frequent, "line", "left_semi")
    marks = checked_broadcast(cut_lineage(
        shared.select("host", F.explode("marks").alias("mark")).distinct().withColumn("known", F.lit(1)), "marks"))
    # A rare line is a variant if frequent lines have half of its marks or more.
    rare = (
        lines.join(frequent, "line", "left_anti").select("lines_key", "line", "words", "host", F.explode("marks").alias("mark"))
        .join(marks, ["host", "mark"], "left").groupBy("lines_key", "line")
        .agg(F.max("words").alias("words"), F.count("*").alias("marks"), F.count("known").alias("known"))
    )
    documents = cut_lineage(
        rare.where("2 * known < marks").groupBy("lines_key").agg(F.sum("words").alias("own"))
        .where(F.col("own") >= limits.own_words).select("lines_key"), "documents")
    common = cut_lineage(
        shared.join(checked_broadcast(documents), "lines_key", "left_semi").groupBy("line").count()
        .where(F.col("count") > limits.max_documents).select("line"), "boilerplate")
    return shared.join(checked_broadcast(common), "line", "left_semi").groupBy("lines_key").agg(F.sum("words").alias("removed"))


def _measured(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("key", T.StructType([
            T.StructField("id", docs.schema[id_column].dataType), T.StructField("host", T.StringType())])),
        *MEASURES.fields,
    ])
    kinds = [pa.int64()] * 5 + [ARROW_LINES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in small_batches(batches):
            rows = [measure(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))], names=schema.names)

    key = F.struct(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"))
    return docs.select(key.alias("key"), text_column).mapInArrow(run, schema)


def judge_quality(docs: DataFrame, limits: LineLimits = LineLimits(), id_column: str = "doc_id",
                  text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Measures of every row's whole text, ``base_failed``, ``kept`` and the words that were left.

    ``base_failed`` holds for texts of fewer than 20 words and for those in
    which over 30 % of the words stand in repeated runs of eight.  ``kept``
    is false for them and for depleted documents.  A null text has no words,
    a null host is a host of its own, repeated rows each give a row, and an
    empty table gives none.
    """
    measured = cut_lineage(_measured(docs, id_column, text_column, host_column), "measured")
    # Which lines a text loses depends on its host and its lines alone, so a
    # set of lines is looked up once however many copies have it.
    lines_key = F.xxhash64("key.host", "lines").alias("lines_key")
    removed = boilerplate(measured.where(F.size("lines") > 0).select(lines_key, "key.host", "lines"), limits)
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    depleted = left < limits.min_share_left * F.col("n_words")
    return measured.withColumn("lines_key", lines_key).join(removed, "lines_key", "left").select(
        F.col("key.id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), left.alias("n_words_left"),
    )
