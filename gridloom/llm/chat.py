"""Chat transcripts rendered once per participant, for training a model in each role.

In a participant's rendering their own turns are the assistant's and are
trained on; everybody else is a named user, and system turns stay as context.

A long conversation is rendered in parts of 64 consecutive turn numbers, so
no conversation has to fit into one task; its parts joined in order are the
whole dialogue.  Turns are ordered by number, then speaker, then text; turns
without a number come last.  A numbered turn stored twice counts once; a
turn without a number counts as often as it is stored.  A null text is
an empty turn, and turns without a speaker or conversation are kept under
``unknown`` and a null conversation.  A conversation of system turns only has
no participants and no rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 64


def _segments(messages: Column, me: Column, context: tuple[str, ...]) -> Column:
    """Rendered pieces in order, each with whether the loss counts it."""
    # A marker inside a message or name would end the turn early, so it is broken up by a space.
    unmarked = lambda s: F.replace(s, F.lit("<|"), F.lit("< |"))

    def render(m: Column) -> Column:
        mine = m["speaker"] == me
        head = F.when(mine, F.lit("assistant")).when(m["speaker"].isin(*context), m["speaker"]).otherwise(
            F.concat(F.lit("user name="), F.regexp_replace(unmarked(m["speaker"]), r"[\r\n]+", " ")))
        body = unmarked(m["text"])
        return F.array(
            F.struct(F.concat(F.lit(OPEN), head, F.lit("\n")).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(body, F.lit(CLOSE)).alias("text"), mine.alias("train")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")))

    return F.flatten(F.transform(messages, render))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", context: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per conversation, participant and part.

    ``text`` is the rendered dialogue; ``segments`` holds its pieces in order
    with ``train``, the loss mask, true on what the participant said.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit((1 << 63) - 1)))
    message = F.struct(F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"), "speaker", "text")
    parts = rows.groupBy("conversation", "part").agg(F.array_sort(F.concat(
        F.collect_set(F.when(F.col("turn").isNotNull(), message)), F.collect_list(F.when(F.col("turn").isNull(), message)))).alias("messages"))
    people = (rows.where(~F.col("speaker").isin(*context)).select(F.col("conversation").alias("of"), "speaker").distinct())
    one = parts.join(people, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", F.col("speaker").alias("assistant"), "part",
        _segments(F.col("messages"), F.col("speaker"), context).alias("segments"))
    return one.select("conversation", "assistant", "part", F.array_join("segments.text", "").alias("text"), "segments")
