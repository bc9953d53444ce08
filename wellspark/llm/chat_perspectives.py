"""Training dialogues from every participant's point of view.

For each participant of a conversation the dialogue is rendered once with
that speaker as the assistant and everyone else as a named user; system
messages stay what they are. The loss spans cover only what the assistant of
that rendering says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import read_table

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NAMELESS = "unknown"
TURNS_PER_PART = 256


def _head(speaker: Column, perspective: Column) -> Column:
    role = (
        F.when(speaker == perspective, F.lit("assistant"))
        .when(speaker == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user name="), speaker))
    )
    return F.concat(F.lit(START), role, F.lit("\n"))


def rotate_perspectives(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation, participant and part of the dialogue.

    Columns: the conversation, ``perspective`` (who is the assistant),
    ``part``, ``n_messages``, ``text`` and ``loss_spans``, the character
    ranges [start, end) of ``text`` to learn from. A part covers
    ``turns_per_part`` turn numbers, so even an endless conversation is
    rendered in rows of bounded size; its parts in order are the dialogue.

    Messages are ordered by turn, then speaker and text; a message without a
    turn comes first. Exact repeats of a message count once. A NULL speaker is
    named ``unknown``, a NULL text is empty. Template marks inside a message
    are broken up so that it cannot pose as another speaker. A conversation
    with system messages only has no participant and gives no row.
    """
    name = F.coalesce(F.regexp_replace(F.trim(F.col(speaker).cast("string")), r"\s+", "_"), F.lit(NAMELESS))
    said = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = messages.select(
        F.col(conversation).alias("_conversation"),
        F.coalesce(F.floor(F.col(turn) / turns_per_part), F.lit(0)).cast("long").alias("part"),
        F.struct(F.col(turn).alias("turn"), name.alias("speaker"), said.alias("said")).alias("message"),
    )
    parts = rows.groupBy("_conversation", "part").agg(F.sort_array(F.collect_set("message")).alias("messages"))
    speakers = (
        rows.select(F.col("_conversation").alias("_of"), F.col("message.speaker").alias("perspective"))
        .where(F.col("perspective") != SYSTEM)
        .distinct()
    )
    rotated = parts.join(speakers, F.col("_conversation").eqNullSafe(F.col("_of")))
    pieces = rotated.select(
        "_conversation", "perspective", "part",
        F.transform(
            "messages",
            lambda m: F.struct(
                _head(m["speaker"], F.col("perspective")).alias("head"),
                F.concat(m["said"], F.lit(END)).alias("body"),
                (m["speaker"] == F.col("perspective")).alias("own"),
            ),
        ).alias("pieces"),
    )
    length = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + 1
    ends = F.aggregate(
        "pieces", F.array(F.lit(0)), lambda done, p: F.concat(done, F.array(F.element_at(done, -1) + length(p)))
    )
    placed = pieces.withColumn("ends", ends)
    span = lambda p, i: F.struct(
        (F.element_at("ends", i + 1) + F.char_length(p["head"])).alias("start"),
        (F.element_at("ends", i + 2) - 1).alias("end"),
        p["own"].alias("own"),
    )
    spans = F.filter(F.transform("pieces", span), lambda s: s["own"])
    return placed.select(
        F.col("_conversation").alias(conversation),
        "perspective",
        "part",
        F.size("pieces").cast("long").alias("n_messages"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans"),
    )


def chat_perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
