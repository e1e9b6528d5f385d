"""Byte-level BPE by rank files: pieces merge as rows of padded numpy matrices.

Text pieces of similar length lie in one matrix of symbols, padded to the
longest.  In every round each row merges the leftmost of its lowest-ranking
pairs, ranks are looked up in a hash table of pairs, and the columns of the
merged symbols are closed up, so that matrices shrink by one column a round.

A row takes as many rounds as it has merges, which grows with the square of
its length.  Pieces longer than ``MAX_ROW_BYTES`` (keys, data strings) are
therefore merged one by one with a heap of pairs, with the same result.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rackline.llm.batches import small_batches
from rackline.llm.bpe import PieceMemory, read_vocabulary, split_text

MAX_ROW_BYTES = 256
# Symbols of one matrix.
MATRIX_CELLS = 100_000
_NONE = np.int32(2**31 - 1)


class PairTable:
    """A hash table from pairs of token ids to the id of the merged token, looked up in bulk.

    Places follow one another (open addressing), and ``reach`` is the longest
    way from a pair's first place to its own.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        keys = self._key(left, right)
        bits = max(4, int(4 * len(keys)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._merged = np.full(1 << bits, _NONE, np.int32)
        self.reach = 0
        waiting, place = np.arange(len(keys)), self._place(keys)
        while len(waiting):
            self.reach += 1
            # Of the pairs that want a free place, the last one written gets it.
            free = self._keys[place] == -1
            self._keys[place[free]] = keys[waiting[free]]
            self._merged[place[free]] = merged[waiting[free]]
            settled = self._keys[place] == keys[waiting]
            waiting, place = waiting[~settled], (place[~settled] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is its rank too; a maximum where there is none."""
        keys = self._key(left, right)
        found = np.full(len(keys), _NONE, np.int32)
        waiting, place = np.arange(len(keys)), self._place(keys)
        for _ in range(self.reach):
            stored = self._keys[place]
            hit = stored == keys[waiting]
            found[waiting[hit]] = self._merged[place[hit]]
            on = ~hit & (stored != -1)
            waiting, place = waiting[on], (place[on] + 1) & self._mask
            if not len(waiting):
                break
        return found


class RankedVocabulary:
    """Token ids by their bytes; the lower the id, the earlier two neighbours merge into it."""

    def __init__(self, source: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines()) if token}
        self.token_bytes = [b""] * (1 + max(self.ids.values()))
        for token, i in self.ids.items():
            self.token_bytes[i] = token
        self._byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        splits = np.array([
            (self.ids[token[:k]], self.ids[token[k:]], i) for token, i in self.ids.items()
            for k in range(1, len(token)) if token[:k] in self.ids and token[k:] in self.ids
        ], np.int32).reshape(-1, 3)
        self.pairs = PairTable(*splits.T)

    @staticmethod
    def parts(text: str) -> Iterator[tuple[None, list[str]]]:
        """The pieces within which merges happen; strings of special tokens are ordinary text."""
        for pieces in split_text(text):
            yield None, pieces

    def encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each piece."""
        units = [p.encode() for p in pieces]
        found: list = [None] * len(units)
        lengths: dict[int, list[int]] = {}
        for i, unit in enumerate(units):
            if (whole := self.ids.get(unit)) is not None:
                found[i] = (whole,)
            elif len(unit) > MAX_ROW_BYTES:
                found[i] = tuple(self.merge_long(unit))
            else:
                lengths.setdefault(len(unit).bit_length(), []).append(i)
        for bucket in lengths.values():
            width = max(len(units[i]) for i in bucket)
            step = max(1, MATRIX_CELLS // width)
            for at in range(0, len(bucket), step):
                rows = bucket[at:at + step]
                for i, ids in zip(rows, self.merge_rows([units[i] for i in rows]), strict=True):
                    found[i] = ids
        return found

    def merge_rows(self, units: list[bytes]) -> Iterable[tuple[int, ...]]:
        """Token ids of non-empty units of similar length, merged side by side."""
        size = np.fromiter(map(len, units), np.int64, len(units))
        width = int(size.max())
        padding = np.arange(width) >= size[:, None]
        symbols = np.zeros((len(units), width), np.int32)
        symbols[~padding] = self._byte_ids[np.frombuffer(b"".join(units), np.uint8)]
        # A symbol's rank is that of the pair it forms with the next one.
        ranks = np.full((len(units), width), _NONE, np.int32)
        if width > 1:
            ranks[:, :-1] = self.pairs.find(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(units), -1)
            ranks[:, :-1][padding[:, 1:]] = _NONE
        row = np.arange(len(units))
        out: list = [None] * len(units)
        while len(row):
            at = ranks.argmin(axis=1)
            each = np.arange(len(row))
            merged = ranks[each, at]
            over = merged == _NONE
            if over.any():
                for i, n, ids in zip(row[over].tolist(), size[over].tolist(), symbols[over].tolist(), strict=True):
                    out[i] = tuple(ids[:n])
                on = ~over
                row, size, symbols, ranks, at, merged = (x[on] for x in (row, size, symbols, ranks, at, merged))
                if not len(row):
                    break
                each = np.arange(len(row))
            symbols[each, at] = merged
            keep = np.ones(symbols.shape, bool)
            keep[each, at + 1] = False
            symbols = symbols[keep].reshape(len(row), -1)
            ranks = ranks[keep].reshape(len(row), -1)
            size = size - 1
            # Only the merged symbol and the one before it have new neighbours.
            for left, exists in ((at, at + 1 < size), (at - 1, at > 0)):
                some, column = each[exists], left[exists]
                ranks[some, column] = self.pairs.find(symbols[some, column], symbols[some, column + 1])
            last = at + 1 >= size
            ranks[each[last], at[last]] = _NONE
            longest = int(size.max())
            if longest < symbols.shape[1]:
                symbols, ranks = symbols[:, :longest], ranks[:, :longest]
        return out

    def merge_long(self, unit: bytes) -> list[int]:
        """Token ids of one unit of any length: the lowest pair is taken from a heap, the leftmost first."""
        symbols = self._byte_ids[np.frombuffer(unit, np.uint8)]
        ranks = self.pairs.find(symbols[:-1], symbols[1:])
        places = np.flatnonzero(ranks != _NONE)
        heap = list(zip(ranks[places].tolist(), places.tolist(), strict=True))
        heapq.heapify(heap)
        ids, end = symbols.tolist(), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        start = list(range(end + 1))  # of each symbol, in bytes; places are never reused
        ids_of = self.ids

        def rank(place: int) -> int | None:
            following = after[place]
            return ids_of.get(unit[start[place]:start[after[following]]]) if following < end else None

        while heap:
            merged, place = heapq.heappop(heap)
            if ids[place] < 0 or rank(place) != merged:
                continue
            gone = after[place]
            ids[place], ids[gone] = merged, -1
            after[place] = after[gone]
            if after[gone] < end:
                before[after[gone]] = place
            for left in (place, before[place]):
                if left >= 0 and (new := rank(left)) is not None:
                    heapq.heappush(heap, (new, left))
        return [i for i in ids if i >= 0]


@functools.lru_cache(maxsize=2)
def _memory(source: bytes) -> PieceMemory:
    vocab = RankedVocabulary(source)
    return PieceMemory(vocab, vocab.encode_pieces)


def encode_texts(source: bytes, texts: list[str]) -> list[list[int]]:
    """Token ids of each text under the rank file whose bytes are ``source``."""
    ids: list[list[int]] = [[] for _ in texts]
    for i, _, encoded in _memory(source).look_up(texts):
        ids[i].extend(chain.from_iterable(encoded))
    return ids


def decode(source: bytes, ids: Iterable[int]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(_memory(source).vocab.token_bytes.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids`` (array of int) of every row's whole text, beside its id.

    ``ranks_path`` is a file of base64 tokens and ranks, read here once and
    sent to the tasks.  A null or empty text has an empty array; repeated rows
    each give a row; an empty table gives none; other columns are not looked at.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    schema = T.StructType([docs.schema[id_column], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in small_batches(batches):
            ids = pa.array(encode_texts(source.value, texts), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([keys, ids], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``bytes`` of every row's token ids, beside its id; a null array stands for none."""
    source = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    schema = T.StructType([encoded.schema[id_column], T.StructField("bytes", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([decode(source.value, ids or []) for ids in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=schema.names)

    return encoded.select(id_column, ids_column).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of every whole text's encoding and of the bytes decoded from it.

    ``ids_sha256`` is that of the decimal ids joined by spaces.  Nulls,
    repeated rows and empty tables are treated as in ``encode_documents``.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    schema = T.StructType([
        docs.schema[id_column], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])
    kinds = (pa.int64(), pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = [*map(str, range(len(_memory(source.value).vocab.token_bytes)))]
        for keys, texts in small_batches(batches):
            rows = [(len(ids), sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                     sha256(decode(source.value, ids)).hexdigest()) for ids in encode_texts(source.value, texts)]
            yield pa.RecordBatch.from_arrays(
                [keys, *map(pa.array, zip(*rows, strict=True), kinds)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)
