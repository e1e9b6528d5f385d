"""Quality measures against slow counting, and boilerplate across hosts, on made-up texts."""

from __future__ import annotations

import random
import re

from rackline.llm.line_quality import LineLimits, judge_quality


def slow_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_measures_equal_slow_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a " * 100, "one\xa0two three x é漢 \x1c# *", "x\ny\nx\n\nx \nx"]
    for _ in range(80):
        words = rng.choices(["a", "bé", "c|", "#d", "漢字"], k=rng.randint(1, 60))
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\r\n", "\x0b"]) for w in words) * rng.choice([1, 1, 2]))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, kept string")
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, expected = got[i], slow_measures(text or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_boilerplate_depletes_but_copies_do_not(spark):
    rng = random.Random(9)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    menu = [fresh(9) for _ in range(4)]
    rows = []
    for i in range(40):  # a template around a little text, and around much text
        rows.append((i, "\n".join([*menu, fresh(6)]), "a"))
        rows.append((100 + i, "\n".join([*menu, fresh(80)]), "a"))
    rows.append((200, "\n".join([*menu, fresh(6)]), "b"))  # the same lines on a host where they are rare
    poem = [fresh(8).split() for _ in range(30)]
    for i in range(60):  # copies of one text of short lines, each with one word changed
        copy = [list(x) for x in poem]
        copy[rng.randrange(30)][rng.randrange(8)] = f"edit{i}"
        rows.append((300 + i, "\n".join(map(" ".join, copy)), "a"))
    rows += [(400, "\n".join(map(" ".join, poem)), "a")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = judge_quality(docs, LineLimits(max_documents=30)).collect()
    assert len(got) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert not any(kept[i] for i in range(40))
    assert all(kept[i] for i in kept if i >= 100)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_template_pages_are_told_from_copies_in_groups_of_any_size(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    template = [fresh(20) for _ in range(10)]
    rows = [(i, "\n".join([*template, fresh(10)]), "a") for i in range(200)]
    article = [fresh(24).split() for _ in range(10)]
    for i in range(1000):  # copies of one text, each with another word changed
        copy = [list(x) for x in article]
        copy[i % 10][i // 10 % 24] = f"edit{i}"
        rows.append((1000 + i, "\n".join(map(" ".join, copy)), "a"))
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(50)).collect()}
    assert not any(kept[i] for i in range(200))
    assert all(kept[i] for i in range(1000, 2000))


def test_a_long_notice_is_boilerplate(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    notice = fresh(90)
    rows = [(i, f"{notice}\n{fresh(8)}", "a") for i in range(40)]
    rows += [(100 + i, f"{notice}\n{fresh(80)}", "a") for i in range(40)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i >= 100 for i, _, _ in rows}


def test_the_verdict_does_not_depend_on_the_partitioning(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijk", k=6))
    fresh = lambda n: " ".join(word() for _ in range(n))
    chorus = [fresh(7).split() for _ in range(6)]
    rows = []
    for i in range(400):  # made-up texts between copy and template: some lines edited a little or much, some added
        lines = [list(x) for x in chorus]
        for line in rng.sample(lines, rng.randint(0, 3)):
            for at in rng.sample(range(7), rng.randint(1, 6)):
                line[at] = word()
        rows.append((i, "\n".join([*map(" ".join, lines), fresh(rng.choice([0, 0, 2, 6, 30]))]), "ab"[i % 2]))
    verdicts = []
    for parts in (1, 3, 40):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts)
        verdicts.append(sorted((r["doc_id"], r["kept"], r["n_words_left"]) for r in judge_quality(docs).collect()))
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert 0 < sum(kept for _, kept, _ in verdicts[0]) < 400


def test_a_text_of_very_many_shared_lines(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=6)) for _ in range(n))
    listing = [fresh(4) for _ in range(5000)]
    rows = [(i, "\n".join([*listing, fresh(9)]), "a") for i in range(30)]
    rows.append((99, "\n".join([*listing, fresh(20_000)]), "a"))
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)).collect()}
    assert kept == {i: i == 99 for i, _, _ in rows}
