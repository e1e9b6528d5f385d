"""BPE encoding of whole texts to token ids, and decoding back to text.

Most pieces of a text are short and are encoded as they are.  A long piece
without a split (a key, a data string, a language without spaces) is encoded
as a tree: it is halved until its leaves are short, all leaves are merged at
once, and neighbours are joined level by level.  At each join a window of
tokens around it is encoded again and grows until its first token is one the
left side has and its last token one the right side has.  Every pair of
neighbouring tokens is then one that the merges produce, and only the
encoding of the whole has that property.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rackline.llm.batches import small_batches
from rackline.llm.bpe import PieceMemory, Vocabulary, read_vocabulary, vocabulary

# Bytes of a leaf; longer pieces are halved.
LEAF_BYTES = 256
# Tokens on each side of a join that are encoded again at first.
WINDOW_TOKENS = 4


def halves(text: bytes, leaf: int) -> list[bytes]:
    """``text`` cut in two, again and again, into 2^k neighbouring leaves of at most ``leaf`` bytes."""
    parts = [text]
    while max(map(len, parts)) > leaf:
        parts = [half for p in parts for half in (p[:len(p) // 2], p[len(p) // 2:])]
    return parts


def _encode_each(vocab: Vocabulary, units: list[bytes]) -> list[list[int]]:
    flat, counts = vocab.merge(units)
    flat, ends = flat.tolist(), np.cumsum(counts).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def join_neighbours(vocab: Vocabulary, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
    """The encoding of each pair's concatenated text, from the encodings of its two sides."""
    joined: list[list[int]] = [left + right for left, right in pairs]
    open_joins = [i for i, (left, right) in enumerate(pairs) if left and right]
    reach = WINDOW_TOKENS
    while open_joins:
        windows = [b"".join(map(vocab.token_bytes.__getitem__, pairs[i][0][-reach:] + pairs[i][1][:reach]))
                   for i in open_joins]
        still_open = []
        for i, middle in zip(open_joins, _encode_each(vocab, windows), strict=True):
            left, right = pairs[i]
            agrees_left = reach >= len(left) or middle[0] == left[-reach]
            agrees_right = reach >= len(right) or middle[-1] == right[reach - 1]
            if agrees_left and agrees_right:
                joined[i] = left[:-reach] + middle + right[reach:]
            else:
                still_open.append(i)
        open_joins, reach = still_open, 2 * reach
    return joined


def encode_long(vocab: Vocabulary, text: bytes, leaf: int = LEAF_BYTES) -> list[int]:
    """Token ids of one unsplit text of any length."""
    level = _encode_each(vocab, halves(text, leaf))
    while len(level) > 1:
        level = join_neighbours(vocab, list(zip(level[::2], level[1::2], strict=True)))
    return level[0]


def encode_pieces(vocab: Vocabulary, pieces: list[str]) -> list[list[int]]:
    """Token ids of each piece: short ones merged together, long ones as trees."""
    units = [p.encode() for p in pieces]
    short = iter(_encode_each(vocab, [u for u in units if len(u) <= LEAF_BYTES]))
    return [next(short) if len(u) <= LEAF_BYTES else encode_long(vocab, u) for u in units]


@functools.lru_cache(maxsize=2)
def _memory(source: bytes) -> PieceMemory:
    vocab = vocabulary(source)
    return PieceMemory(vocab, lambda pieces: map(tuple, encode_pieces(vocab, pieces)))


def encode_texts(source: bytes, texts: list[str]) -> Iterator[list[int]]:
    """Token ids of each text under the tokenizer file whose bytes are ``source``.

    The strings of special tokens become those tokens, as the tokenizers
    library has it by default; none are added.
    """
    current, ids = 0, []
    for i, special, encoded in _memory(source).look_up(texts):
        while current < i:
            yield ids
            current, ids = current + 1, []
        ids.extend(chain.from_iterable(encoded) if special is None else [special])
    while current < len(texts):
        yield ids
        current, ids = current + 1, []


def decode(vocab: Vocabulary, ids: list[int]) -> str:
    """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(vocab.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_path: str,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids`` (array of int) of every row's whole text, beside its id.

    A null or empty text has an empty array; repeated rows each give a row;
    an empty table gives none; other columns are not looked at.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in small_batches(batches):
            ids = pa.array(list(encode_texts(source.value, texts)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([keys, ids], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str,
                     id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``text`` of every row's token ids, beside its id; a null array is an empty text."""
    source = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    schema = T.StructType([
        T.StructField(id_column, encoded.schema[id_column].dataType),
        T.StructField("text", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(source.value)
        for batch in batches:
            texts = [decode(vocab, ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(id_column, ids_column).mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_path: str,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of every whole text's encoding and of what decodes from it.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8) let two tokenizers be
    compared over a corpus without moving the ids.  Nulls, repeated rows and
    empty tables are treated as in ``encode_documents``.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(source.value)
        decimal = [*map(str, range(len(vocab.token_bytes)))]
        for keys, texts in small_batches(batches):
            rows = [
                (len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                 sha256(decode(vocab, ids).encode()).hexdigest())
                for ids in encode_texts(source.value, texts)
            ]
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                names=schema.names,
            )

    return docs.select(id_column, text_column).mapInArrow(run, schema)
