"""The stages from documents to token ids on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_toxicity import WORDS

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text_of(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(500)) for _ in range(n))


def corpus(rng: random.Random):
    rows, toxic = [], []
    for i in range(300):
        text = text_of(rng, 120)
        if i % 5 == 0:  # an invented insult
            text = text.replace(" ", " grunkel ", 1)
        toxic.append((i, 1, int(i % 5 == 0)))
        rows.append([i, text, "en", f"s{i % 3}", len(text)])
    rows += [[1000 + k, rows[7][1], "en", "s9", 1] for k in range(20)]  # copies
    rows += [[2000, "too short", "en", "s1", 9], [2001, None, "en", None, 0], [2002, text_of(rng, 50), None, None, 0]]
    rows += [rows[8], [None, text_of(rng, 60), "en", "s1", 5]]
    return rows, toxic


def test_stages(spark, scratch_dir):
    rows, labels = corpus(random.Random(1))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, ids = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch_dir)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.dtypes == docs.dtypes
        out.write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        ids.append(sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").collect()))
    clean = [i for i in range(300) if i % 5]
    copies = [*range(1000, 1020)]
    assert ids[0] == sorted([-1, *clean, 8, *copies, 2000, 2001, 2002])
    assert ids[1] == sorted([-1, *clean, 8, *copies, 2002])
    assert ids[2] == ids[3] == ids[4] == sorted([-1, *clean, 2002])
    assert all(r["ids"] for r in docs.collect())


def test_an_id_on_two_texts_loses_only_the_copy(spark, scratch_dir):
    rng = random.Random(3)
    first, second, third = (text_of(rng, 80) for _ in range(3))
    rows = [(1, first), (5, first), (5, second), (9, second), (5, third), (5, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in rows], COLUMNS)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.remove_near_duplicates(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (5, second), (5, third), (None, third)], key=str)


def test_run_on_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
