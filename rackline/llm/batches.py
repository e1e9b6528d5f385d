"""Arrow batches of ids and texts, cut by the size of the texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Characters handed over at a time, unless a single text has more.
BATCH_CHARS = 4_000_000


def return_memory() -> None:
    """Give memory that Arrow and the C library hold for later use back to the system.

    Workers stay alive between tasks, and what they keep is missing elsewhere
    on the machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batches: Iterable[pa.RecordBatch], chars: int = BATCH_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """Pairs of keys and texts from batches of the columns key and text; null texts are empty.

    Spark bounds a batch by its rows and bytes; what a task makes of a text
    can take many times the text's size, so batches are cut smaller here.
    """
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        sizes = pc.utf8_length(texts).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > chars:
                yield keys.slice(start, i - start), [t or "" for t in texts.slice(start, i - start).to_pylist()]
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield keys.slice(start), [t or "" for t in texts.slice(start).to_pylist()]
    return_memory()
