"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into the pieces within which merges happen.  Pieces that a
worker has not met before lie end to end in ragged numpy arrays, every piece
applies its lowest-rank pair in the same step, and the symbols that survive
are its tokens.  Counts of pieces are remembered, since most pieces repeat.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rackline.llm.batches import small_batches
from rackline.llm.bpe import PieceMemory, read_vocabulary, vocabulary


@functools.lru_cache(maxsize=2)
def _memory(source: bytes) -> PieceMemory:
    vocab = vocabulary(source)
    return PieceMemory(vocab, lambda pieces: vocab.merge([p.encode() for p in pieces])[1].tolist())


def token_counts(source: bytes, texts: list[str]) -> list[int]:
    """Tokens of each text under the tokenizer file whose bytes are ``source``."""
    totals = [0] * len(texts)
    for i, special, counts in _memory(source).look_up(texts):
        totals[i] += sum(counts) if special is None else 1
    return totals


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every row's whole text.

    ``tokenizer_path`` is a byte-level BPE tokenizer's JSON file, read here
    once and sent to the tasks.  Special tokens inside a text count as one
    token each.  A null or empty text has no tokens; repeated rows each give
    a row; an empty table gives none; other columns are not looked at.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in small_batches(batches):
            tokens = token_counts(source.value, texts)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=schema.names,
            )

    return docs.select(id_column, text_column).mapInArrow(run, schema)
