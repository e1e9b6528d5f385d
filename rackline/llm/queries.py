"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole
and returns its operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.llm import (
    bpe_codec, fill_middle, line_quality, matrix_bpe, mixing, page_text, perspectives, simhash, toxicity, warc, whitening,
)
from rackline.llm import token_counts as counts
from rackline.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return counts.count_tokens(_table(spark, root, "documents"), tokenizer_path(), limit=1024)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.round_trip(_table(spark, root, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is kept from training."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word runs differs in at most three bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), words=3, distance=3)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in every document, and whether enough is left without its source's boilerplate."""
    return line_quality.judge_quality(_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives, equal payloads once, and what the archives then say of it."""
    path = scratch_path(spark, "archive")
    warc.archive_pages(_table(spark, root, "pages"), path)
    return warc.archived_pages(spark, path)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture that draws evenly on all sources."""
    return mixing.mix_sources(_table(spark, root, "documents"), block_size=100_000)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view."""
    return perspectives.rotate_perspectives(_table(spark, root, "conversations"))


def encode_by_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids under a rank file and of the bytes decoded from them."""
    return matrix_bpe.round_trip(_table(spark, root, "documents"), tokenizer_path(RANKS))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the eight main components, scaled to deviation 1."""
    return whitening.whiten(_table(spark, root, "embeddings"), whitening.fixed_point(F.col("embedding")), components=8)


def fill_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document transformed for fill-in-the-middle training, and of the text restored from it."""
    return fill_middle.transform_digests(_table(spark, root, "documents"))
