"""Removing runs of lines that occur before, in DataFrame operations only.

A document is a sequence of line ids. Its suffixes are ranked by prefix
doubling: once all suffixes are ranked by their first n lines, the ranks of a
suffix and of the one n lines further on rank it by 2n lines. Only suffixes that
still share their rank go on, so text without repeats is done after one round.

Suffixes of equal rank are an interval of the suffix array with a common prefix
of that length. The first copy of each interval stays, and what the later ones
cover is deleted. Short lines recur by chance and need a repeated neighbour to
go; a long line is a run by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelake.llm.staging import numbered_columns, stage
from usagelake.sources.tables import read_table

#: A line of so many words, or of so many characters (not every script divides
#: words by spaces), is a run by itself.
LONG_WORDS = 20
LONG_CHARS = 100


def is_long(line: Column) -> Column:
    words = rf"\A[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{LONG_WORDS - 1}}}[^\x20\x09-\x0D]"
    return (F.length(line) >= LONG_CHARS) | line.rlike(words)


def filled_lines(text: Column) -> Column:
    """The lines that hold a word, with their numbers from 0."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    return F.filter(lines, lambda x: x["text"].rlike(r"[^\x20\x09-\x0D]"))


def _tied(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """The suffixes that share the values ``by`` with others, with their
    ``rank`` by them and whether they are a ``later`` copy."""
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "document", "start")
    intervals = suffixes.groupBy(*by).agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    ranks = stage(intervals.drop("last").repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("new_rank", F.monotonically_increasing_id()), "line-ranks")
    return stage(suffixes.join(ranks, by).select("doc_id", "document", "start", "long", F.col("new_rank").alias("rank"),
                                                 (place != F.col("first")).alias("later")), "tied-suffixes")


def repeated_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """``document`` and its ``runs`` (``start`` and ``stop``, the line behind
    the last) of at least ``min_lines`` lines, or of one long line, that start
    earlier elsewhere: in a document with a smaller doc_id, or further up.

    Only lines with a word count, from 0; others do not divide a run.
    ``document`` is a hash of doc_id and text; rows equal in both are one
    document.
    """
    lines = F.transform(filled_lines(F.col("text")), lambda x: F.struct(F.xxhash64(x["text"]).alias("id"), is_long(x["text"]).alias("long")))
    suffixes = (docs.select("doc_id", document_name(), F.posexplode(lines).alias("start", "line"))
                .select("doc_id", "document", "start", "line.id", "line.long").distinct())
    tied, length, found = _tied(suffixes, ["id"]), 1, []
    while not tied.isEmpty():
        copies = tied.filter("later") if length >= min_lines else tied.filter("later and long")
        found.append(copies.select("document", "start", F.lit(length).alias("length")))
        # Two prefixes may overlap, so that runs of exactly min_lines lines are found too.
        step = min(length, min_lines - length) if length < min_lines else length
        further = tied.select("document", (F.col("start") - step).alias("start"), F.col("rank").alias("next"))
        tied, length = _tied(tied.join(further, ["document", "start"]), ["rank", "next"]), length + step
    if not found:
        return docs.select(document_name(), F.array().cast("array<struct<start:int,stop:int>>").alias("runs")).limit(0)
    later = reduce(DataFrame.unionByName, found).groupBy("document", "start").agg(F.max("length").alias("length"))
    in_order = Window.partitionBy("document").orderBy("start")
    reached = F.max(F.col("start") + F.col("length")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (later.withColumn("new", new).withColumn("run", F.sum("new").over(in_order))
            .groupBy("document", "run").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("stop"))
            .groupBy("document").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))


def document_name() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def without_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """The documents with later copies of line runs and long lines deleted from ``text``, and
    ``removed_lines``. NULL and empty texts stay as they are."""
    names = [c for c in docs.columns if c != "removed_lines"]
    docs = numbered_columns(docs.select(*names), "doc_id", "text")
    repeated = repeated_runs(docs, min_lines)
    lines = F.split("text", "\n")
    at = F.transform(filled_lines(F.col("text")), lambda x: x["line"])
    runs = F.transform("runs", lambda r: F.struct(F.get("_at", r["start"]).alias("start"), F.get("_at", r["stop"] - 1).alias("last")))
    kept = F.filter(lines, lambda line, i: ~line.rlike(r"[^\x20\x09-\x0D]")
                    | ~F.exists("runs", lambda r: i.between(r["start"], r["last"])))
    changed = F.col("runs").isNotNull()
    return (docs.withColumn("_document", document_name()).join(repeated, F.col("_document") == F.col("document"), "left")
            .withColumn("_at", F.when(changed, at)).withColumn("runs", runs)
            .withColumn("removed_lines", F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("long"))
            .withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .select(*docs.columns, "removed_lines").toDF(*names, "removed_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated runs of lines."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
