"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def _clean(turns: str) -> Column:
    """Turns without nulls and marks: a missing list is empty, a missing role is ``user``, a missing text ''.

    Marks within a text or role, and line breaks within a role, are broken up, so that neither can fake a turn.
    """
    safe = lambda text: F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    role = lambda t: F.regexp_replace(safe(F.coalesce(t["role"], F.lit("user"))), r"\R", " ")
    fixed = F.transform(turns, lambda t: F.struct(role(t).alias("role"), safe(F.coalesce(t["text"], F.lit(""))).alias("text")))
    return F.coalesce(fixed, F.expr("CAST(array() AS array<struct<role: string, text: string>>)"))


def _rendered(turn: Column) -> Column:
    """A turn between its marks."""
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END))


def _completion(turns: Column) -> Column:
    """The text of the turns and the character ranges that are trained: what the assistant says, with its end mark."""

    def add(state: Column, turn: Column) -> Column:
        text = _rendered(turn)
        begin = F.length(state["text"]) + F.length(turn["role"]) + len(START) + 1
        span = F.struct(begin.alias("start"), (F.length(state["text"]) + F.length(text)).alias("end"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["trained"], F.array(span))).otherwise(state["trained"])
        return F.struct(F.concat(state["text"], text).alias("text"), spans.alias("trained"))

    start = F.expr("named_struct('text', '', 'trained', CAST(array() AS array<struct<start: int, end: int>>))")
    return F.aggregate(turns, start, add)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected`` in place of the two lists.

    ``chosen`` and ``rejected`` come as arrays of turns (``role``, ``text``). Their longest common
    prefix of turns is rendered once, as ``prompt``; each completion is a struct of the remaining
    ``text`` and of ``trained``, the character ranges that count in training. Equal conversations
    have no completion left and get empty ones.
    """
    kept = [F.col(f"`{c}`") for c in pairs.columns if c not in ("chosen", "rejected", "prompt", "prompt_turns")]
    ready = pairs.select(*kept, _clean("chosen").alias("_a"), _clean("rejected").alias("_b"))
    same = F.zip_with("_a", "_b", lambda a, b: F.coalesce(a == b, F.lit(False)))
    both = F.least(F.size("_a"), F.size("_b"))
    differs = F.array_position(same, F.lit(False))
    ready = ready.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(both).cast("int"))
    rest = lambda turns: F.slice(F.col(turns), F.col("prompt_turns") + 1, F.greatest(F.size(turns) - F.col("prompt_turns"), F.lit(0)))
    prompt = F.concat_ws("", F.transform(F.slice("_a", F.lit(1), F.col("prompt_turns")), _rendered))
    return ready.select(*(c for c in ready.columns if c not in ("_a", "_b")), prompt.alias("prompt"), _completion(rest("_a")).alias("chosen"), _completion(rest("_b")).alias("rejected"))
