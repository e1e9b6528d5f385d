"""Toxicity scores by weak supervision.

Many simple voters look at a text: hand-written lexicons, words that
labelled toxic documents favour, and patterns of word beginnings (which catch
inflected insults in languages without a lexicon).  A generative label model
treats the true class as hidden.  Expectation maximisation estimates how
often each voter fires in either class, and how voters that see the same
words correlate, so that ten echoes of one clue don't count as ten clues.
The given labels are one more voter, whose errors are estimated as well.  A
linear classifier over words and word beginnings is then trained on the
model's posterior labels, and scores whole texts of any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.llm.batches import return_memory, small_batches

# Insults and slurs on people's worth, one voter for each list.
LEXICONS = {
    "en": "idiot idiots moron morons stupid imbecile scum trash loser losers pathetic worthless disgusting clown bastard bitch asshole fuck fucking shit",
    "de": "idiot idioten dummkopf trottel abschaum arschloch hurensohn scheiße wertlos widerlich schlampe",
    "fr": "idiot idiote imbécile crétin connard connasse salope ordure merde pathétique minable",
    "es": "idiota idiotas imbécil estúpido estúpida basura escoria mierda patético puta cabrón gilipollas",
}
# Lengths of the word beginnings that are considered, and words shorter than
# the first are left out.
BEGINNINGS = (4, 5, 6, 7)
# A word or beginning is a candidate if it stands in so many labelled documents.
MIN_DOCUMENTS = 3
MAX_TERMS = 4000
# Words whose terms a task remembers (some 170 bytes each).
REMEMBERED_WORDS = 250_000
MAX_VOTERS = 200
# Log odds of a candidate in standard errors, at least; voters must also stand
# this many times as often in toxic documents as in others.
MIN_STRENGTH = 2.0
MIN_LIFT = 4.0
# What is taken for granted about given labels: the share of toxic documents
# labelled so, at least, and of clean ones, at most.
LABEL_RATES = (0.9, 0.05)

_WORD = re.compile(r"[^\W_]+")


def terms_of_word(word: str) -> list[str]:
    """The terms that a blank-separated token stands for: its words, and their beginnings with a ``*``."""
    out = []
    for w in _WORD.findall(word.lower()):
        out.append(w)
        out.extend(w[:n] + "*" for n in BEGINNINGS if len(w) > n)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[list[str]], list[float]]:
        """A function that scores texts and remembers what the words it met are worth."""
        index = {t: i for i, t in enumerate(self.weights)}
        weight = np.array([*self.weights.values(), 0.0])
        known: dict[str, tuple[int, ...]] = {}

        def score(texts: list[str]) -> list[float]:
            out = []
            for text in texts:
                words = set(text.split())
                fresh = [w for w in words if w not in known]
                if len(known) + len(fresh) > REMEMBERED_WORDS:
                    known.clear()
                    fresh = [*words]
                for w in fresh:
                    known[w] = tuple(index[t] for t in terms_of_word(w) if t in index)
                found = set().union(*map(known.__getitem__, words))
                out.append(float(1 / (1 + np.exp(-(self.bias + weight[list(found)].sum())))))
            return out

        return score


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability of class 1 for each row, from 0/1 votes and from labels that may err.

    Within a class, voters that fire together more than chance allows share
    their weight: each one's evidence is divided by the sum of its
    correlations with all voters, itself included.
    """
    votes = np.column_stack([votes, labels]).astype(np.float32)
    posterior = np.where(labels > 0, 0.95, 0.05)
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        before = posterior
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        fires = [(votes.T @ p + 0.5 * a) / (p.sum() + a)
                 for p, a in ((1 - posterior, 0.1), (posterior, 1.0))]
        if step % 10 == 0:
            spread = [votes - f.astype(np.float32) for f in fires]
            together = sum((s * p[:, None].astype(np.float32)).T @ s
                           for s, p in zip(spread, (1 - posterior, posterior), strict=True))
            scale = np.sqrt(np.maximum(np.diag(together), 1e-9))
            share = 1 / np.maximum(1, np.clip(together / np.outer(scale, scale), 0, 1).sum(0))
            share[-1] = 1
        fires = [np.clip(f, 1e-5, 1 - 1e-5) for f in fires]
        fires[1][-1], fires[0][-1] = max(fires[1][-1], LABEL_RATES[0]), min(fires[0][-1], LABEL_RATES[1])
        present = np.log(fires[1]) - np.log(fires[0])
        absent = np.log1p(-fires[1]) - np.log1p(-fires[0])
        logit = np.log(prior / (1 - prior)) + votes @ (share * (present - absent)) + (share * absent).sum()
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if step > 10 and np.abs(posterior - before).max() < 1e-4:
            break
    return posterior


def fit_classifier(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int,
                   penalty: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels; (row, column) pairs are the ones that are set."""
    n = len(target)
    weight, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    mean = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    weight[-1] = np.log(mean / (1 - mean))
    for step in range(1, rounds + 1):
        z = weight[-1] + np.bincount(rows, weight[columns], n)
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], width), error.sum()) / n
        slope[:-1] += penalty * weight[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weight -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weight[:-1], float(weight[-1])


def _candidate_terms(sample: DataFrame) -> list[tuple[str, float]]:
    """Terms of (toxic, text) rows that tell the classes apart, and their lifts, most telling first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for labels, texts in small_batches(batches):
            for label, text in zip(labels.to_pylist(), texts, strict=True):
                seen[label].update({t for w in set(text.split()) for t in terms_of_word(w)})
        terms = [*seen[1].keys() | seen[0].keys()]
        for i in range(0, len(terms), 50_000):
            some = terms[i:i + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"term": some, "clean": [seen[0][t] for t in some], "toxic": [seen[1][t] for t in some]})

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    per_class = [max(1, sizes.get(k, 0)) for k in (0, 1)]
    rate = [(F.col(c) + 0.5) / (n + 1.0) for c, n in zip(("clean", "toxic"), per_class, strict=True)]
    # Log odds over their standard error.
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    counted = (
        sample.select("toxic", "text").mapInArrow(count, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS)
        .withColumn("strength", F.log(rate[1] / rate[0]) / error)
    )
    best = counted.where(F.abs("strength") >= MIN_STRENGTH).orderBy(F.desc(F.abs("strength")), "term").limit(MAX_TERMS)
    return [(r["term"], r["lift"]) for r in best.select("term", (rate[1] / rate[0]).alias("lift")).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                 id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (id, toxic 0 or 1) of ``docs``.

    At most ``max_rows`` labelled documents are used, those whose hashed ids
    come first; everything that reaches Spark's driver is bounded by that and
    by the number of terms.  Rows with a null id or label are left out.
    Without labelled toxic documents the lexicons alone decide.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        .where(F.col("_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    sample = (
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), "_id")
    )
    lexicon_words = {w: k for k, words in enumerate(LEXICONS.values()) for w in words.split()}
    candidates = dict(_candidate_terms(sample))
    terms = sorted(candidates, key=lambda t: candidates[t] < MIN_LIFT)
    n_voters = min(MAX_VOTERS, sum(lift >= MIN_LIFT for lift in candidates.values()))
    terms += [w for w in lexicon_words if w not in candidates]
    index = {t: i for i, t in enumerate(terms)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in small_batches(batches):
            found = [sorted({index[t] for w in set(text.split()) for t in terms_of_word(w) if t in index})
                     for text in texts]
            yield pa.RecordBatch.from_arrays([labels, pa.array(found, pa.list_(pa.int32()))], names=["toxic", "terms"])

    rows = sample.select("toxic", "text").mapInArrow(present, "toxic int, terms array<int>").toArrow()
    given = rows["toxic"].to_numpy().astype(float) if len(rows) else np.zeros(0)
    found = rows["terms"].combine_chunks()
    columns = np.asarray(found.flatten(), dtype=np.int64)
    row = np.repeat(np.arange(len(given)), np.asarray(pa.compute.list_value_length(found), dtype=np.int64))
    if not len(given) or not given.any():
        return ToxicityModel(dict.fromkeys(lexicon_words, 4.0), -4.0)

    # One voter for each lexicon and for each of the terms that speak most for toxicity.
    votes = np.zeros((len(given), len(LEXICONS) + n_voters), np.float32)
    lexicon_of = np.array([lexicon_words.get(t, -1) for t in terms])
    in_lexicon = lexicon_of[columns] >= 0
    votes[row[in_lexicon], lexicon_of[columns[in_lexicon]]] = 1
    chosen_votes = columns < n_voters
    votes[row[chosen_votes], len(LEXICONS) + columns[chosen_votes]] = 1
    posterior = fit_label_model(votes, given)
    weight, bias = fit_classifier(row, columns, posterior, len(terms))
    return ToxicityModel({t: float(w) for t, w in zip(terms, weight, strict=True) if abs(w) > 1e-3}, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that ``text`` is toxic, over its whole length.

    A null text scores as an empty one, which has the score of a text
    without any known term.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(scorer(["" if t is None else t for t in texts]), dtype="float64")
        return_memory()

    return score(text)


def is_held_out(key: Column) -> Column:
    """Whether a row is kept from training: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``held_out``, ``score`` and ``predicted`` (score >= ``threshold``) of every row of ``docs``.

    The model learns from labelled rows that are not held out, and from
    nothing but their texts.  Repeated rows each give a row, an empty table
    gives none, and a null id counts as not held out.
    """
    model = fit_toxicity(docs.where(~is_held_out(F.col(id_column))),
                         labels.where(~is_held_out(F.col(id_column))), id_column=id_column, text_column=text_column)
    scored = docs.select(id_column, is_held_out(F.col(id_column)).alias("held_out"),
                         toxicity_score(F.col(text_column), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
