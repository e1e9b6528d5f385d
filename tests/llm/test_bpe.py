"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from rackline.llm import bpe
from rackline.llm.bpe_codec import decode_documents, encode_documents, encode_long, halves, round_trip
from rackline.llm.token_counts import count_tokens

# Made-up snippets that meet each branch of the split pattern, special tokens
# and letters outside the Latin script among them.
SNIPPETS = ["aaaaa", "the", " ", "  ", "\n", "é", "漢字", "😀", "<|endoftext|>", "<|endof", "'s", "'ll", "12", "½²", "...",
            "՘", "\x1c", "\x85", "\xa0", " ", "ab", "Ab", "\t", "ing", "_", "́", "ß", "नमस्ते"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def odd_texts(n: int = 400) -> list[str]:
    rng = random.Random(7)
    texts = ["".join(rng.choice(SNIPPETS) for _ in range(rng.randint(0, 30))) for _ in range(n)]
    return [*texts, "", "a" * 5000, "".join(rng.choices("acgt", k=40_000)), "漢" * 3000,
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9_001)), " " * 3000, "word " * 20_000]


def test_splits_every_latin_character_alike():
    for c in map(chr, range(0x300)):
        text = f"a{c}1{c}!{c} {c}{c} x"
        assert bpe._LATIN_SPLIT.findall(text) == bpe._SPLIT.findall(text), repr(c)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = "one  two three\n four 'll " * 50
    whole = [p for part in bpe.split_text(text) for p in part]
    monkeypatch.setattr(bpe, "SPLIT_CHARS", 10)
    parts = list(bpe.split_text(text))
    assert len(parts) > 20
    assert [p for part in parts for p in part] == whole


def test_counts_and_ids_equal_the_library(spark, path, library):
    texts = odd_texts()
    expected = {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counted = {r["doc_id"]: r for r in count_tokens(docs, path).collect()}
    encoded = encode_documents(docs, path)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    back = {r["doc_id"]: r["text"] for r in decode_documents(encoded, path).collect()}
    digests = {r["doc_id"]: r for r in round_trip(docs, path).collect()}
    for i, text in enumerate(texts):
        assert ids[i] == expected[i]
        assert (counted[i]["n_tokens"], counted[i]["n_bytes"]) == (len(expected[i]), len(text.encode()))
        assert counted[i]["over_limit"] == (len(expected[i]) > 1024)
        assert back[i] == text == library.decode(expected[i], skip_special_tokens=False)
        assert digests[i]["ids_sha256"] == sha256(",".join(map(str, expected[i])).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_trees_of_small_leaves_give_the_whole_encoding(path, library):
    vocab = bpe.vocabulary(bpe.read_vocabulary(path))
    rng = random.Random(3)
    for letters in ("ab", "the", "aeinrst", "abcdefghijklmnopqrstuvwxyz"):
        for size in (1, 9, 64, 500, 3000):
            text = "".join(rng.choices(letters, k=size))
            assert encode_long(vocab, text.encode(), leaf=8) == library.encode(text, add_special_tokens=False).ids
    assert b"".join(halves(b"x" * 1000, 7)) == b"x" * 1000


def test_null_texts_and_empty_tables(spark, path):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    rows = [(r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, path).collect()]
    assert sorted(rows, key=str) == [(1, 0, 0, False), (1, 0, 0, False), (None, 3, 2, False)]
    assert {r["ids_sha256"] for r in round_trip(docs.where("doc_id = 1"), path).collect()} == {sha256(b"").hexdigest()}
    assert count_tokens(docs.limit(0), path).count() == round_trip(docs.limit(0), path).count() == 0
