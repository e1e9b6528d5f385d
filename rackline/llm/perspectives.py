"""Chat training texts from every participant's point of view.

A dialogue of several speakers teaches a model as often as it has speakers:
each one in turn becomes the assistant, the others become users with names,
and the mask marks what the assistant says as the text to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Turn numbers of one rendered text; longer dialogues continue in a next one.
TURNS_PER_SEGMENT = 256


def _heading(role: Column, speaker: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.when(role == speaker, "assistant").when(role == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), role)),
        F.lit("\n"),
    )


def rotate_perspectives(turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT, id_column: str = "conv_id",
                        turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per dialogue, speaker and segment: ``text``, ``mask``, ``n_turns`` and ``n_trained``.

    ``mask`` lists runs of characters that cover ``text``, each with whether
    to learn it: what the speaker says and the end mark after it.
    ``n_trained`` is the number of characters to learn.  System turns stay
    system turns for everyone.

    A segment holds ``turns_per_segment`` turn numbers, so that no dialogue,
    however long, has to fit into one row.  Every speaker gets all segments,
    those in which they are silent included, and the first system turn opens
    each of them.  Turns with equal numbers are ordered by role and text,
    repeated rows are rendered once, a null role is the speaker ``unknown``,
    a null turn number counts as 0, a null text is empty, and rows with a
    null dialogue id form one dialogue.
    """
    rows = turns.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(turn_column).cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(role_column, F.lit("unknown")).alias("role"), F.coalesce(text_column, F.lit("")).alias("said"),
    )
    segments = (
        rows.distinct().groupBy("_id", F.floor(F.col("turn") / turns_per_segment).alias("segment"))
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "said"))).alias("own_turns"))
    )
    # Turns are reduced to one row per role before a dialogue's roles meet.
    roles = rows.groupBy(F.col("_id").alias("_of"), "role").agg(
        F.min(F.when(F.col("role") == SYSTEM, F.struct("turn", "role", "said"))).alias("first"))
    dialogues = roles.groupBy("_of").agg(
        F.collect_list(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"),
        F.min("first").alias("opening"))
    opened = F.when(F.col("opening").isNull() | F.array_contains("own_turns", F.col("opening")), F.col("own_turns")).otherwise(
        F.concat(F.array("opening"), "own_turns"))
    seen = segments.join(dialogues, F.col("_id").eqNullSafe(F.col("_of"))).select(
        "_id", "segment", opened.alias("turns"), F.explode("speakers").alias("speaker"))
    speaker = F.col("speaker")
    rendered = F.transform("turns", lambda t: F.struct(
        _heading(t["role"], speaker).alias("heading"), F.concat(t["said"], F.lit(END)).alias("said"),
        (t["role"] == speaker).alias("learn")))
    run = lambda length, learn: F.struct(length.alias("n_chars"), learn.alias("learn"))
    mask = F.flatten(F.transform("parts", lambda p: F.array(
        run(F.length(p["heading"]), F.lit(False)), run(F.length(p["said"]), p["learn"]), run(F.lit(1), F.lit(False)))))
    return seen.withColumn("parts", rendered).select(
        F.col("_id").alias(id_column), "speaker", "segment",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["heading"], p["said"], F.lit("\n"))), "").alias("text"),
        mask.alias("mask"),
        F.aggregate("parts", F.lit(0).cast("long"),
                    lambda n, p: n + F.when(p["learn"], F.length(p["said"])).otherwise(0)).alias("n_trained"),
    )
