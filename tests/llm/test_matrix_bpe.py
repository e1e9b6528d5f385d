"""Encoding by rank files against the tiktoken library."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256

import pytest
import tiktoken

from rackline.llm import matrix_bpe
from rackline.llm.bpe import SPLIT_PATTERN
from tests.llm.test_bpe import odd_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def source(path):
    with open(path, "rb") as file:
        return file.read()


def library(source):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, source.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_equal_the_library(spark, path, source):
    texts, known = [*odd_texts(), None], library(source)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    encoded = matrix_bpe.encode_documents(docs, path)
    want = {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    decoded = {r["doc_id"]: bytes(r["bytes"]) for r in matrix_bpe.decode_documents(encoded, path).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}
    digests = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in matrix_bpe.round_trip(docs, path).collect()}
    assert digests == {i: (len(want[i]), sha256(" ".join(map(str, want[i])).encode()).hexdigest(),
                           sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    assert matrix_bpe.round_trip(docs.limit(0), path).count() == 0


def test_rows_of_a_matrix_and_the_heap_merge_alike():
    rng = random.Random(2)
    # A made-up vocabulary whose tokens arise in several ways and in any order of rank.
    tokens = {bytes([b]) for b in range(256)}
    single = sorted(tokens)
    rng.shuffle(single)
    longer = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    rows = [*single, *sorted(longer, key=lambda t: rng.random())]
    vocab = matrix_bpe.RankedVocabulary(b"\n".join(base64.b64encode(t) + f" {i}".encode() for i, t in enumerate(rows)))
    ranks = {t: i for i, t in enumerate(rows)}

    def slow(unit):
        parts = [unit[i:i + 1] for i in range(len(unit))]
        while True:
            found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]
            if not found:
                return tuple(ranks[p] for p in parts)
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    units = [bytes(rng.choices(b"abcd", k=rng.randint(1, 40))) for _ in range(500)]
    want = [slow(u) for u in units]
    assert list(vocab.merge_rows(units)) == want
    assert [tuple(vocab.merge_long(u)) for u in units if len(u) > 1] == [w for u, w in zip(units, want, strict=True) if len(u) > 1]


def test_pair_table_finds_every_pair_and_no_other():
    import numpy as np

    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 300, (5000, 2)), axis=0)
    table = matrix_bpe.PairTable(pairs[:, 0], pairs[:, 1], np.arange(len(pairs), dtype=np.int32))
    assert (table.find(pairs[:, 0], pairs[:, 1]) == np.arange(len(pairs))).all()
    known = set(map(tuple, pairs.tolist()))
    others = np.array([p for p in rng.integers(0, 400, (5000, 2)).tolist() if tuple(p) not in known])
    assert (table.find(others[:, 0], others[:, 1]) == matrix_bpe._NONE).all()
