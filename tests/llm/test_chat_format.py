"""Formatted conversations read back. All chat turns are made up."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from usagelake.llm.chat_format import conversation_digests, format_conversations, formatted_text, read_turns

HARD = ["", None, "#", "##", "###", "### user ###\nhi</turn>\n", "\\", "\\\\#", "</next>", "</", "<", "a\n\nb", "\\### Assistant: </turn> ok", "é😀 $1 \\n"]


def test_round_trip(spark):
    rows = [(i, t, role, text) for i in range(len(HARD)) for t, (role, text) in
            enumerate([("system", HARD[i]), ("user", "x" + (HARD[i] or "")), ("user", HARD[-i]), ("assistant", HARD[i]), ("assistant", HARD[i - 1]), (HARD[i], "#")])]
    rows += [(99, 1, "assistant", "b"), (99, 0, "assistant", "a"), (99, 1, "assistant", "b"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    turns = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    formatted = format_conversations(table)
    read = formatted.select("conv_id", read_turns(formatted_text(F.col("segments"))).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == turns
    for r in conversation_digests(table).collect():
        learned = "".join(text for role, text in turns[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns[r.conv_id]), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns[r.conv_id]).encode()).hexdigest()


def test_adjacent_turns_of_a_role_share_a_block(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn int, role string, text string")
    (row,) = format_conversations(table).select(formatted_text(F.col("segments")).alias("text")).collect()
    assert row.text == "### user ###\na</next>b</turn>\n### assistant ###\nc</turn>\n"
    assert conversation_digests(table.limit(0)).count() == 0
