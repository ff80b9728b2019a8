"""Format pairs of a preferred and a rejected conversation for preference training.

Both conversations of a pair usually begin alike. Their longest common run of
first turns becomes the prompt, rendered once; what follows in each becomes its
completion. A completion may hold turns of either side, so it comes with a mask:
the character ranges that the assistant wrote, the only ones to learn from.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>"
RANGES = "array<struct<start:int,end:int>>"


def heading(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def render(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(heading(t), t["text"], F.lit(TURN_END + "\n"))), "")


def learned_ranges(turns: Column, role: str) -> Column:
    """Where in the rendered turns the given role's texts stand, each with its end mark."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(heading(turn))
        end = start + F.length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(turn["role"] == role, F.concat(state["ranges"], own)).otherwise(state["ranges"]).alias("ranges"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(RANGES).alias("ranges")), step, lambda s: s["ranges"])


def preference_rows(chosen: DataFrame, rejected: DataFrame, pair_column: str = "conv_id",
                    learned_role: str = "assistant") -> DataFrame:
    """(pair, common_turns, prompt, chosen, rejected, chosen_mask, rejected_mask), one row for each pair.

    Both inputs have a row for each turn: the pair's id, ``turn``, ``role`` and
    ``text``. Turns are taken in the order of ``turn``, then of role and text;
    rows repeated within a conversation count once. A null role reads
    ``unknown`` and a null text is empty. Turns are the same if role and text are.

    Pairs with a null id or without a turn on one side are left out. If one
    conversation is the beginning of the other, its completion is empty.
    """
    def turns(side: DataFrame, name: str) -> DataFrame:
        turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return side.select(F.col(pair_column).alias("pair"), F.lit(name).alias("side"), turn.alias("turn")).where("pair is not null")

    def of(name: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("turn")))).alias(name)

    pairs = (turns(chosen, "chosen").unionByName(turns(rejected, "rejected"))
             .groupBy("pair").agg(of("chosen"), of("rejected")).where("size(chosen) > 0 and size(rejected) > 0"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("common_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("common_turns") + 1, F.greatest(F.size(name) - F.col("common_turns"), F.lit(0)))

    return pairs.select(
        F.col("pair").alias(pair_column), "common_turns", render(F.slice("chosen", F.lit(1), F.col("common_turns"))).alias("prompt"),
        render(rest("chosen")).alias("chosen"), render(rest("rejected")).alias("rejected"),
        learned_ranges(rest("chosen"), learned_role).alias("chosen_mask"),
        learned_ranges(rest("rejected"), learned_role).alias("rejected_mask"))
