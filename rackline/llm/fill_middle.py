"""Fill-in-the-middle training texts, assembled from sorted pieces.

A document is cut in three, and its middle moves to the end, behind markers,
so that a model learns to write what stands between two given parts.  Cuts
fall between units: runs of the letters A-Z, or single other characters.

Documents leave the map side as pieces of bounded length that know their
document and their place in the output.  One shuffle brings a document's
pieces together; sorted by place they are streamed into the output, and
sorted by their place in the original, from the same shuffle, into the restored
text.  So no task needs a whole text once it is cut.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackline.llm.batches import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The order of the parts in each form's output.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

# Units and characters of a piece, and characters whose units are found at a time.
PIECE_UNITS = 32_768
PIECE_CHARS = 65_536
SLICE_CHARS = 1_000_000


@dataclass(frozen=True)
class MiddleRates:
    """How many percent of the documents are transformed, how many of these
    start with the suffix, and the seed of the draw."""

    transformed: int = 90
    suffix_first: int = 20
    seed: int = 1


def unit_starts(text: str) -> Iterator[np.ndarray]:
    """Offsets at which a unit begins, for one slice of the text after the other."""
    in_word = False
    for start in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[start:start + SLICE_CHARS].encode("utf-32-le"), np.uint32)
        letter = (codes | 32) - np.uint32(97) < 26
        begins = ~letter
        begins[1:] |= ~letter[:-1]
        begins[0] |= not in_word
        in_word = bool(letter[-1])
        yield np.flatnonzero(begins) + start


def unit_offset(text: str, unit: int) -> int:
    """The offset at which the unit of this number begins; the text's length after the last one."""
    for starts in unit_starts(text):
        if unit < len(starts):
            return int(starts[unit])
        unit -= len(starts)
    return len(text)


@dataclass(frozen=True)
class Cut:
    """A document's form, its units, and the offsets of its middle."""

    form: str
    units: int
    start: int = 0
    end: int = 0


def draw_cut(doc_id: str, text: str, rates: MiddleRates = MiddleRates()) -> Cut:
    """The cut of a document, drawn from the digest of the seed and its id."""
    units = sum(map(len, unit_starts(text)))
    digest = sha256(f"{rates.seed}:{doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= rates.transformed or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return Cut("plain", units)
    first, last = sorted((one % (units + 1), two % (units + 1)))
    return Cut("spm" if order % 100 < rates.suffix_first else "psm", units, unit_offset(text, first), unit_offset(text, last))


def pieces_of(text: str, cut: Cut) -> Iterator[tuple[int, int, str]]:
    """The output in pieces: number of the part, number within it, characters with the part's marker."""
    if cut.form == "plain":
        parts = [("", text)]
    else:
        spans = {PREFIX: text[:cut.start], MIDDLE: text[cut.start:cut.end], SUFFIX: text[cut.end:]}
        parts = [(marker, spans[marker]) for marker in FORMS[cut.form]]
    for part, (marker, span) in enumerate(parts):
        number = 0
        for chunk in _chunks(span):
            yield part, number, chunk if number else marker + chunk
            number += 1


def _chunks(span: str) -> Iterator[str]:
    """``span`` in chunks of whole units; only a unit longer than a piece is cut."""
    if len(span) <= PIECE_UNITS:
        yield span
        return
    edges = [0]
    for starts in unit_starts(span):
        edges.extend(starts[PIECE_UNITS::PIECE_UNITS].tolist())
    for a, b in zip(edges, [*edges[1:], len(span)], strict=True):
        for at in range(a, b, PIECE_CHARS):
            yield span[at:min(b, at + PIECE_CHARS)]


def middle_pieces(docs: DataFrame, rates: MiddleRates = MiddleRates(),
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The transformed texts of all rows, in pieces without an order.

    ``row`` tells rows apart by id and text; ``part`` and ``number`` give a
    piece's place in the output.  ``n`` counts the text's units; ``form`` is
    plain, psm (prefix, suffix, middle) or spm; the lengths of prefix and
    middle are null for plain texts.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("row", T.BinaryType()),
        T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("part", T.IntegerType()), T.StructField("number", T.IntegerType()), T.StructField("text", T.StringType()),
    ])
    kinds = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in small_batches(batches):
            source, rows = [], []
            for i, (key, text) in enumerate(zip(keys.to_pylist(), texts, strict=True)):
                name = "" if key is None else str(key)
                cut = draw_cut(name, text, rates)
                row = xxhash.xxh3_128(f"{name}\0" if key is not None else "\0\0")
                row.update(text)
                lengths = (None, None) if cut.form == "plain" else (cut.start, cut.end - cut.start)
                for piece in pieces_of(text, cut):
                    source.append(i)
                    rows.append((row.digest(), cut.units, cut.form, *lengths, *piece))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(source)), *map(pa.array, columns, kinds)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of the output as pieces of the original: markers gone, parts in their first order."""
    original = F.when(F.col("form") == "plain", 0)
    for form, markers in FORMS.items():
        for at, marker in enumerate(markers):
            original = original.when((F.col("form") == form) & (F.col("part") == at), (PREFIX, MIDDLE, SUFFIX).index(marker))
    marked = (F.col("form") != "plain") & (F.col("number") == 0)
    text = F.when(marked, F.substring("text", len(PREFIX) + 1, 2**31 - 1)).otherwise(F.col("text"))
    return pieces.withColumn("text", text).withColumn("part", original)


def _assemble(pieces: DataFrame, name: str, begin: Callable, add: Callable[[Any, str], Any], finish: Callable[[Any], str],
              repeated: bool) -> DataFrame:
    """One value per row from its pieces, which are streamed in order.

    Rows that repeat id and text have equal pieces side by side: the first of
    each counts, and with ``repeated`` the result stands as often as the row.
    """
    carried = pieces.columns[:pieces.columns.index("part")]
    schema = T.StructType([*(pieces.schema[c] for c in carried), T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, place, value, copies = None, None, None, 0

        def result() -> pa.RecordBatch:
            times = copies if repeated else 1
            return pa.RecordBatch.from_arrays(
                [*(pa.repeat(x, times) for x in head), pa.repeat(pa.scalar(finish(value), pa.string()), times)], names=schema.names)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            rows, parts, numbers, texts = (batch.column(c).to_pylist() for c in ("row", "part", "number", "text"))
            for i, (row, part, number, text) in enumerate(zip(rows, parts, numbers, texts, strict=True)):
                if head is None or row != head[carried.index("row")].as_py():
                    if head is not None:
                        waiting.append(result())
                    head, value, copies, place = [batch.column(c)[i] for c in carried], begin(), 0, None
                    first = (part, number)
                copies += (part, number) == first
                if (part, number) != place:
                    add(value, text)
                    place = (part, number)
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if head is not None:
            yield result()

    return pieces.sortWithinPartitions("row", "part", "number").mapInArrow(run, schema)


def transformed_texts(docs: DataFrame, rates: MiddleRates = MiddleRates(),
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` as a model should read it, with the columns of ``middle_pieces``, for every row."""
    pieces = middle_pieces(docs, rates, id_column, text_column).repartition("row")
    return _assemble(pieces, "text", io.StringIO, io.StringIO.write, io.StringIO.getvalue, True).drop("row")


def transform_digests(docs: DataFrame, rates: MiddleRates = MiddleRates(),
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """SHA-256 digests of every row's transformed text and of the text restored from it.

    A null or empty text is plain and has no units; a null id draws like an
    empty one; repeated rows each give a row; an empty table gives none; other
    columns are not looked at.
    """
    pieces = middle_pieces(docs, rates, id_column, text_column).repartition("row")
    digest = (sha256, lambda h, text: h.update(text.encode()), lambda h: h.hexdigest())
    output = _assemble(pieces, "output_sha256", *digest, True)
    restored = _assemble(restored_pieces(pieces), "restored_sha256", *digest, False)
    return output.join(restored.select("row", "restored_sha256"), "row").drop("row")
