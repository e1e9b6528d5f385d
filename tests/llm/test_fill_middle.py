"""Fill-in-the-middle texts against slicing lists of units."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from rackline.llm import fill_middle
from rackline.llm.fill_middle import MiddleRates, transform_digests, transformed_texts


def slow(doc_id, text, seed=1):
    """Form, prefix, middle and output, from the list of all units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rng = random.Random(3)
    texts = [None, "", "a", "<", "<P", "x<M>y", "\n\n", "é漢😀\0 ſK", "word " * 30_000, "w" * 200_000, "." * 100_000]
    texts += ["".join(rng.choices(["ab", "Z", " ", "<", "P>", "é", "\r\n", "😀", "7"], k=rng.randint(1, 80))) for _ in range(300)]
    found = [(i, t, "x") for i, t in enumerate(texts)]
    return found + [(5, "another text", "x"), (12, texts[12], "y"), (12, texts[12], "x"), (None, texts[13], "x"), (None, None, "x")]


def test_outputs_equal_slices_of_the_units(spark, monkeypatch):
    given = rows()
    docs = spark.createDataFrame(given, "doc_id long, text string, row string").repartition(5)
    want = sorted(((i, *slow(i, t), t or "") for i, t, _ in given), key=str)
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in transformed_texts(docs).collect()), key=str)
    assert got == [w[:-1] for w in want]
    digests = transform_digests(docs).collect()
    sha = lambda t: sha256(t.encode()).hexdigest()
    assert sorted(((r.doc_id, r.form, r.output_sha256, r.restored_sha256) for r in digests), key=str) == sorted(
        ((i, form, sha(output), sha(text)) for i, _, form, _, _, output, text in want), key=str)
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}


def test_texts_are_cut_in_slices(monkeypatch):
    text = "ab cd\n" * 9 + "x" * 50
    monkeypatch.setattr(fill_middle, "SLICE_CHARS", 7)
    monkeypatch.setattr(fill_middle, "PIECE_UNITS", 4)
    monkeypatch.setattr(fill_middle, "PIECE_CHARS", 8)
    for doc_id in range(20):
        cut = fill_middle.draw_cut(str(doc_id), text)
        pieces = list(fill_middle.pieces_of(text, cut))
        assert "".join(t for _, _, t in pieces) == slow(doc_id, text)[-1]
        assert max(len(t) for _, _, t in pieces) <= 8 + len("<P>")


def test_rates_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in range(50)], "id long, body string")
    none = transformed_texts(docs, MiddleRates(transformed=0), "id", "body").collect()
    assert {r["text"] for r in none} == {"one two three"}
    every = transformed_texts(docs, MiddleRates(transformed=100, suffix_first=100), "id", "body").collect()
    assert {r["form"] for r in every} == {"spm"}
    assert transform_digests(docs.limit(0), id_column="id", text_column="body").count() == 0


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(50)], "doc_id long, text string")
    result = transform_digests(docs)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]
