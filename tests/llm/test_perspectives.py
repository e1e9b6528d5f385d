"""Perspective rotation on made-up dialogues."""

from __future__ import annotations

from rackline.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker int"


def learned(row) -> list[str]:
    at, out = 0, []
    for run in row["mask"]:
        if run["learn"]:
            out.append(row["text"][at:at + run["n_chars"]])
        at += run["n_chars"]
    assert at == len(row["text"])
    assert sum(map(len, out)) == row["n_trained"]
    return out


def test_each_speaker_becomes_the_assistant(spark):
    # An invented talk of three.
    rows = [(1, 0, "system", "Be kind.", 0), (1, 2, "bo", "Hé Ann", 0), (1, 1, "ann", "Hi all", 0), (1, 3, "cy", "", 0),
            (1, 4, "ann", "Bye", 0), (1, 4, "ann", "Bye", 0)]
    got = {r["speaker"]: r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"ann", "bo", "cy"}
    assert got["ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi all<|im_end|>\n"
        "<|im_start|>user name=bo\nHé Ann<|im_end|>\n<|im_start|>user name=cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n")
    assert learned(got["ann"]) == ["Hi all<|im_end|>", "Bye<|im_end|>"]
    assert learned(got["bo"]) == ["Hé Ann<|im_end|>"]
    assert learned(got["cy"]) == ["<|im_end|>"]
    assert {r["n_turns"] for r in got.values()} == {5}


def rendered_turns(row) -> list[tuple[str, str]]:
    """Who says what, by the headings of a rendered text."""
    parts = [p.split("\n", 1) for p in row["text"].removesuffix("<|im_end|>\n").split("<|im_end|>\n")]
    names = [h.removeprefix("<|im_start|>").removeprefix("user name=") for h, _ in parts]
    return [(row["speaker"] if n == "assistant" else n, t) for n, (_, t) in zip(names, parts, strict=True)]


def test_every_speaker_gets_the_whole_of_a_long_dialogue(spark):
    # An invented talk; one of its speakers says a single word at the end.
    turns = [(i, "ab"[i % 2], f"t{i}") for i in range(1, 1000)] + [(1000, "late", "x")]
    rows = [(7, *t, 0) for t in [(0, "system", "Be brief."), *turns]] + [(8, 3, "a", "alone", 0)]
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA).repartition(6), turns_per_segment=100).collect()
    assert len(got) == 3 * 11 + 1
    for speaker in ("a", "b", "late"):
        parts = sorted(((r["segment"], r) for r in got if r["speaker"] == speaker and r["conv_id"] == 7), key=lambda p: p[0])
        said = [rendered_turns(r) for _, r in parts]
        assert all(s[0] == ("system", "Be brief.") for s in said)
        assert [t for s in said for t in s[1:]] == [(who, text) for _, who, text in turns]
        learn = [x.removesuffix("<|im_end|>") for _, r in parts for x in learned(r)]
        assert learn == [text for _, who, text in turns if who == speaker]


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 0, "a", "x", 0), (None, 5, "b", "y", 0), (2, 1, "system", "only", 0)]
    got = {(r["conv_id"], r["speaker"]): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "unknown"), (1, "a"), (None, "b")}
    assert learned(got[1, "unknown"]) == ["<|im_end|>"]
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
