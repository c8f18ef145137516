"""Render a conversation once per participant, with that speaker as the assistant.

Every participant gets a perspective: their own turns become assistant turns, all others become
user turns that carry the speaker's name. System turns stay system turns and have no perspective.
``masks`` lists the character spans of the rendered text to learn from: what the assistant says and
the end mark after it.

The rendering of one participant is one text, however long the conversation. It is stored in parts of
``part_turns`` turn numbers, so many tasks render a very long conversation and no row has to hold it:
the parts, joined in order, are the text. ``start`` is a part's place in it, and masks count from the
beginning of the whole text.

Texts and names can't forge a turn: in them, ``<|`` gets one more bar, which a reader takes away again, and names
have no line breaks.

Null roles are the speaker ``unknown``; null texts are empty; turns without a number come first.
Repeated rows are said once. Ties in turn number are ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>\n"
PART_TURNS = 1024


def _plain(text: Column) -> Column:
    """The text without anything that reads as a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", part_turns: int = PART_TURNS) -> DataFrame:
    """``turn, role, text`` rows to one row per conversation, perspective and part."""
    said = turns.select(
        F.col(f"`{conversation}`").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
        F.col("turn"),
        F.translate(_plain(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ").alias("role"),
        _plain(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    own = F.col("perspective")

    def head(t):
        name = F.when(t["role"] == own, "assistant").when(t["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["role"]))
        return F.concat(F.lit(START), name, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["role"] == own).alias("own")))
    start = F.struct(F.col("start").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state, p):
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    places = _places(said)
    return (
        parts.join(places, parts["conv_id"].eqNullSafe(places["spoken_in"]) & (parts["part"] == places["nth"]))
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "part",
            "perspective",
            F.size("turns").alias("n_turns"),
            "start",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
            F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("masks"),
        )
    )


def _places(said: DataFrame) -> DataFrame:
    """Where each part begins in each participant's rendering: ``spoken_in, nth, perspective, start``.

    A part is as long for everyone, but for a participant's own turns: there ``assistant`` stands for the name.
    """
    name = F.when(F.col("role") == "system", F.col("role")).otherwise(F.concat(F.lit("user name="), "role"))
    turn = F.length("text") + F.length(name) + len(START + "\n" + END)
    by_role = said.groupBy(F.col("conv_id").alias("spoken_in"), F.col("part").alias("nth"), "role").agg(F.count("*").alias("turns"), F.sum(turn).alias("size"))
    sizes = by_role.groupBy("spoken_in", "nth").agg(F.sum("size").alias("size"))
    spoken = by_role.where("role != 'system'").select("spoken_in", "nth", F.col("role").alias("perspective"), "turns")
    speakers = spoken.select(F.col("spoken_in").alias("conv"), "perspective").distinct()
    saved = F.length(F.concat(F.lit("user name="), F.col("perspective"))) - len("assistant")
    # Every part of a conversation for every speaker, with the turns that the speaker has there.
    every = sizes.join(speakers, F.col("spoken_in").eqNullSafe(F.col("conv"))).select("spoken_in", "nth", "perspective", "size", F.lit(0).alias("turns"))
    own = spoken.select("spoken_in", "nth", "perspective", F.lit(0).alias("size"), "turns")
    earlier = Window.partitionBy("spoken_in", "perspective").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (
        every.union(own)
        .groupBy("spoken_in", "nth", "perspective")
        .agg((F.sum("size") - F.sum("turns") * saved).alias("size"))
        .select("spoken_in", "nth", "perspective", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    )
