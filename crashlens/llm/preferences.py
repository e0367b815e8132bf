"""Preference pairs as one shared prompt and two masked completions.

A chosen and a rejected conversation usually begin with the same turns. The
longest common prefix is rendered once, as the prompt; what follows on each side
is its completion, of which only the assistant's words count for the loss.

The result stays one row per turn, so a conversation of any length is spread
over as many tasks as its rows need. Read in the order of ``position``, the
rows' ``header`` and ``body`` make up the text of each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_LAST = (1 << 31) - 1


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Prompt and completions of every pair in ``turns``.

    ``turns`` has ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``,
    ``role`` and ``text``. Returns ``pair_id``, ``part`` ("prompt", "chosen" or
    "rejected"), ``position``, ``header``, ``body`` and ``trained``, which marks
    bodies that count for the loss.

    The last turn of either side is never part of the prompt, so no completion
    is empty; where the sides are equal, the last turn is the completion of both.
    Null texts and roles are empty, and null turn numbers come last. Turns that
    share a number are compared together and keep their number. Pairs without
    one of the sides, and rows of any other side, are left out. Markers of the
    template inside texts are broken up by a space, so no text can forge a turn.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for marker in (START, END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "<| ")))
    rows = turns.filter(F.col("side").isin("chosen", "rejected")).select(
        "pair_id",
        "side",
        F.coalesce(F.col("turn").cast("int"), F.lit(_LAST)).alias("position"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"),
    )
    seen = F.struct("role", "text")

    def side(name: str, value):
        return F.when(F.col("side") == name, value)

    by_turn = rows.groupBy("pair_id", "position").agg(
        *[F.sum(side(s, F.xxhash64(seen).cast("decimal(20,0)"))).alias(f"{s}_print") for s in ("chosen", "rejected")],
        *[F.count(side(s, F.lit(1))).alias(s) for s in ("chosen", "rejected")],
    )
    differs = (F.col("chosen") != F.col("rejected")) | ~F.col("chosen_print").eqNullSafe(F.col("rejected_print"))
    splits = by_turn.groupBy("pair_id").agg(
        F.min(F.when(differs, F.col("position"))).alias("differs"),
        F.max(F.when(F.col("chosen") > 0, F.col("position"))).alias("chosen_end"),
        F.max(F.when(F.col("rejected") > 0, F.col("position"))).alias("rejected_end"),
    )
    splits = splits.filter("chosen_end is not null and rejected_end is not null").select(
        F.col("pair_id").alias("_pair"), F.least("differs", "chosen_end", "rejected_end").alias("split")
    )
    shared = F.col("position") < F.col("split")
    return (
        rows.join(splits, F.col("pair_id").eqNullSafe(F.col("_pair")))
        .filter(~shared | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
            "position",
            F.concat(F.lit(START), "role", F.lit("\n")).alias("header"),
            F.concat("text", F.lit(END + "\n")).alias("body"),
            (~shared & (F.col("role") == trained_role)).alias("trained"),
        )
    )
