"""Conversations as training text with a loss mask, in Spark expressions only.

A conversation becomes ``### role ###``, a line break, its texts and
``</turn>``; texts of adjacent turns of one role share a block, divided by
``</next>``. Inside texts a backslash breaks up every ``##`` and ``</`` and
doubles itself, so no text can imitate a control string and everything can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, HEAD_END, NEXT, END = "### ", " ###\n", "</next>", "</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(text, r"#(?=#)|<(?=/)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its ``segments``: pieces of text, in order,
    each with a flag ``loss`` that says whether the model learns to write it.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts
    count as empty. Turns with equal numbers are ordered by role and text, and
    repeated rows are repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.lit(HEAD), escape(turn["role"]), F.lit(HEAD_END))
        mark = F.when(i == 0, opening).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opening))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, HEAD_END, 1)
        role = unescape(F.substr(head, F.lit(len(HEAD) + 1)))
        body = F.substr(block, F.length(head) + len(HEAD_END) + 1)
        return F.transform(F.split(body, NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, END)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back: turns, a
    checksum of roles and texts, the learned text's length and checksum, and
    the length of the formatted text."""
    formatted = format_conversations(turns).withColumn("text", formatted_text(F.col("segments")))
    read = formatted.select("conv_id", F.length("text").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long"))
