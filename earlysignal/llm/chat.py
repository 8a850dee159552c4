"""Chat transcripts from every participant's point of view.

For each participant, the whole dialogue is rendered with that speaker as the
assistant and all others as named users; the training mask covers what the
assistant says. Long dialogues come in numbered parts, which joined in order give
the whole text, so that no task has to hold a dialogue of unbounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
CONTEXT = "system"
PART_TURNS = 256


def escaped(text: Column) -> Column:
    """Text in which no marker can occur: each ``<|`` gets a backslash in between, as does each ``<`` before backslashes and a bar."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Renders every conversation once for each of its participants.

    Returns ``(conversation, perspective, part, text, mask, n_turns)``; ``mask`` lists
    the half-open ranges of code points of ``text`` to train on. Turns of the speaker
    ``system`` are context: they keep that role and have no point of view of their own.
    A turn without a speaker is said by ``unknown``. Exact repeats of a turn count
    once; different texts of one turn number follow each other by speaker and text,
    turns without a number come first. A null text is empty. Turns without a
    conversation, and conversations without participants, give no rows.
    """
    said = turns.select(
        F.col(conversation).alias("conv"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        escaped(F.col(text)).alias("said"),
    ).filter("conv is not null").distinct()
    people = said.filter(F.col("speaker") != CONTEXT).select("conv", F.col("speaker").alias("perspective")).distinct()
    part = F.floor(F.greatest("turn", F.lit(0)) / part_turns).alias("part")
    name = F.regexp_replace("speaker", r"[\s<>|]+", "_")
    role = F.when(F.col("speaker") == CONTEXT, CONTEXT).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise(F.concat(F.lit("user name="), name))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    body = F.concat("said", F.lit(CLOSE))
    order = Window.partitionBy("conv", "perspective", "part").orderBy("turn", "speaker", "said")
    lines = said.select("*", part).join(people, "conv").select("conv", "perspective", "part", "turn", "speaker", "said", head.alias("head"), body.alias("body"))
    placed = lines.withColumn("end", F.sum(F.length("head") + F.length("body") + 1).over(order)).withColumn("at", F.row_number().over(order))
    trained = F.when(F.col("speaker") == F.col("perspective"), F.struct((F.col("end") - 1 - F.length("body")).alias("start"), (F.col("end") - 1).alias("end")))
    grouped = placed.groupBy("conv", "perspective", "part").agg(
        F.sort_array(F.collect_list(F.struct("at", F.concat("head", "body", F.lit("\n")).alias("line")))).alias("lines"),
        F.sort_array(F.collect_list(trained)).alias("mask"),
        F.count("*").alias("n_turns"),
    )
    return grouped.select(
        F.col("conv").alias(conversation), "perspective", "part", F.array_join(F.col("lines.line"), "").alias("text"), "mask", "n_turns"
    )
