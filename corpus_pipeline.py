"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, root)``: ``docs`` is what the
stage before it kept, and ``root`` the folder with the tables (``documents``,
``labels``).  All stages but the last return rows of ``documents``; each
result is written as Parquet and read again, so that a lost executor costs a
part of one stage.  ``run`` applies all stages to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.llm.bpe_codec import encode_documents
from rackline.llm.line_quality import judge_quality
from rackline.llm.mixing import mix_sources
from rackline.llm.queries import tokenizer_path
from rackline.llm.simhash import near_duplicates
from rackline.llm.toxicity import fit_toxicity, is_held_out, toxicity_score
from rackline.operators.joins import checked_broadcast
from rackline.session import cut_lineage, scratch_path

TOXIC_FROM = 0.7
# Target shares of the sources in the training mixture; even if not given.
SOURCE_WEIGHTS: dict[str, float] | None = None
BLOCK_CHARS = 100_000


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity limit; null and empty texts are among them.

    A third of the labels stays out of training, so that the filter can be
    measured on them.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    model = fit_toxicity(docs.where(~is_held_out(F.col("doc_id"))), labels)
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)


def remove_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdict depends on source and text only, so rows are matched by
    these, and repeated or missing ids do no harm.
    """
    keyed = docs.withColumn("_key", F.xxhash64("source", "text"))
    rejected = cut_lineage(judge_quality(keyed, id_column="_key").where("not kept").select("_key").distinct(), "rejected")
    return keyed.join(checked_broadcast(rejected), "_key", "left_anti").drop("_key")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text, so an id that stands on several texts
    does no harm.  Of rows that repeat both, one stays; rows without an id all
    stay.
    """
    keyed = docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text"))))
    groups = cut_lineage(near_duplicates(keyed, words=3, distance=3, id_column="_row").select("_row", "component_id"), "groups")
    copies = groups.where("_row <> component_id").select("_row").distinct()
    kept = keyed.join(checked_broadcast(copies), "_row", "left_anti")
    repeated = groups.where("_row = component_id").groupBy("_row").count().where("count > 1").select("_row")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    repeated = checked_broadcast(repeated)
    return kept.join(repeated, "_row", "left_anti").select(docs.columns).union(
        kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns))


def order_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in files whose order follows the target shares of the sources.

    Rows without an id come last, spread over many slots.
    """
    places = cut_lineage(
        mix_sources(docs, SOURCE_WEIGHTS, BLOCK_CHARS).select("doc_id", "slot", "place").dropDuplicates(["doc_id"]), "places")
    placed = docs.join(checked_broadcast(places), "doc_id", "left").withColumn(
        "slot", F.coalesce("slot", 2**62 + F.pmod(F.xxhash64("text"), F.lit(2**20))))
    return placed.repartitionByRange("slot").sortWithinPartitions("slot", "place").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("near duplicates", remove_near_duplicates),
    ("source mixture", order_mixture),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents in ``root`` that all stages keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
