"""Rendering a dialogue once from the point of view of each of its speakers.

For every participant the whole dialogue is written in chat markup with that
speaker as the assistant and everyone else as a named user, together with the
character ranges a model should learn from: the assistant's own turns.

Only DataFrame functions are used.  Dialogues are cut into parts of at most
``TURNS_PER_PART`` consecutive turn numbers before anything is collected, so a
conversation of any length is spread over many rows and tasks; most dialogues
are one part.  Concatenating the parts of one perspective in order gives the
full rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS_PER_PART = 32
NARRATORS = ("system",)
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _header(speaker: Column, perspective: Column, narrators: tuple[str, ...]) -> Column:
    role = (F.when(speaker == perspective, F.lit("assistant"))
            .when(speaker.isin(*narrators), speaker)
            .otherwise(F.concat(F.lit("user name="), speaker)))
    return F.concat(F.lit(_OPEN), role, F.lit("\n"))


def render_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS,
                        turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) for each participant.

    Returns ``conv_id``, ``perspective`` (the speaker shown as assistant),
    ``part``, ``n_turns``, ``rendered`` and ``learn``, an array of ``(start,
    end)`` character ranges in ``rendered`` that hold the assistant's words and
    the mark that ends them.

    Exactly repeated rows count once.  Different texts with one turn number
    follow in order of role and text.  A null text is empty and a null role is
    the speaker ``unknown``.  A row without a turn number is a part of its own
    (``part`` null) and a row without a conversation is a dialogue of its own
    (``conv_id`` null).  Narrators are shown under their role and get no
    perspective; a dialogue with narrators only gives no rows.  Other columns
    are ignored.
    """
    clean = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    # Rows that belong nowhere are kept apart by their content, so that they never pile up in one group.
    alone = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("turn", "speaker", "text"))
    clean = clean.withColumn("alone", alone).withColumn("part", F.floor(F.col("turn") / turns_per_part))
    dialogue = F.when(F.col("conv_id").isNull(), F.col("alone"))
    parts = (clean.withColumn("dialogue", dialogue)
             .groupBy("conv_id", "dialogue", "part", "alone")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages")))
    speakers = (clean.where(~F.col("speaker").isin(*narrators))
                .select(F.col("conv_id").alias("of_conv"), dialogue.alias("of_dialogue"),
                        F.col("speaker").alias("perspective")).distinct())
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conv"))
                       & F.col("dialogue").eqNullSafe(F.col("of_dialogue")))
    segments = F.transform("messages", lambda m: F.struct(
        _header(m["speaker"], F.col("perspective"), narrators).alias("header"),
        F.concat(m["text"], F.lit(_CLOSE)).alias("body"),
        (m["speaker"] == F.col("perspective")).alias("own")))
    views = views.withColumn("segments", segments)
    empty = F.struct(F.lit(0).alias("length"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("learn"))

    def advance(done: Column, segment: Column) -> Column:
        start = done["length"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        # One more character for the line break between messages.
        return F.struct((end + F.lit(1)).alias("length"),
                        F.when(segment["own"], F.concat(done["learn"], span)).otherwise(done["learn"]).alias("learn"))

    return views.select(
        "conv_id", "perspective", "part", F.size("messages").alias("n_turns"),
        F.concat(F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"])), "\n"),
                 F.lit("\n")).alias("rendered"),
        F.aggregate("segments", empty, advance, lambda done: done["learn"]).alias("learn"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from the point of view of each participant."""
    return render_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
