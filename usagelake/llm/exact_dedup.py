"""Exact duplicates by deterministic block naming, in DataFrame operations only.

Texts are cut into blocks of fixed size, and the sorted distinct blocks become
integers. Adjacent integers of a document are then named as pairs, again and
again, until one is left: two documents have the same number of rounds and the
same last integer exactly if their texts are equal.

A block travels once, to be compared with its equals; everything else is done on
integers. Copies collapse within their tasks before that, so a text that many
documents share costs no more than others.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.naming import Keys, hash_keys, sorted_names, value_names
from usagelake.llm.staging import stage
from usagelake.sources.tables import read_table

BLOCK_BYTES = 4096


def blocks(data: Column, block_bytes: int) -> Column:
    """Binary data in pieces of ``block_bytes``; empty data is one empty piece."""
    last = F.greatest(F.ceil(F.octet_length(data) / block_bytes).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))


def _named_blocks(docs: DataFrame, columns: list[str], block_bytes: int, keys: Keys) -> tuple[DataFrame, DataFrame]:
    """The documents (``row``, the caller's columns, checksum), and for each of
    their blocks its place, its name and the number of blocks."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    cut = docs.select(F.struct(*columns).alias("document"), data.alias("data"))
    for seed in count():
        rows = stage(cut.select(F.monotonically_increasing_id().alias("row"), "document", F.sha2("data", 256).alias("text_sha256"),
                                F.transform(blocks(F.col("data"), block_bytes), lambda b: keys(b, seed)).alias("keys")), "keyed-documents")
        names = value_names(cut.select(F.explode(blocks(F.col("data"), block_bytes)).alias("value")), seed, keys)
        if names is not None:
            parts = rows.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("at", "key"))
            named = parts.select("row", "left", "at", "key.*").join(names, ["k1", "k2"]).select("row", "left", "at", "name")
            return rows.drop("keys"), stage(named, "named-blocks")


def _fold(parts: DataFrame) -> DataFrame:
    """``row``, ``rounds`` and ``name``: one identity for each document."""
    done, rounds = [], 0
    longest = parts.agg(F.max("left")).first()[0] or 0
    while True:
        done.append(parts.filter("left = 1").select("row", F.lit(rounds).alias("rounds"), "name"))
        if longest <= 1:
            break
        even = F.col("at") % 2 == 0
        pairs = stage(parts.filter("left > 1").groupBy("row", "left", F.floor(F.col("at") / 2).cast("int").alias("pair"))
                      .agg(F.max(F.when(even, F.col("name"))).alias("a"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b")),
                      "block-pairs")
        names = stage(sorted_names(pairs.select("a", "b").distinct(), ["a", "b"]), "pair-names")
        parts = stage(pairs.join(names, ["a", "b"])
                      .select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("pair").alias("at"), "name"), "named-pairs")
        longest, rounds = (longest + 1) // 2, rounds + 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    return identities


def exact_copies(docs: DataFrame, columns: list[str] | None = None, block_bytes: int = BLOCK_BYTES, keys: Keys = hash_keys) -> DataFrame:
    """Find documents with equal texts.

    Needs ``doc_id`` and ``text``. Returns a row for each document:
    ``document``, a struct of its ``columns`` (all by default, so no name can
    clash), ``keep_id`` (the largest doc_id among its equals), ``group_size``,
    ``kept`` and ``text_sha256``. Exactly one document of a group is kept. NULL
    texts count as empty, and a NULL doc_id as smaller than all others. Rows
    that share a doc_id are documents of their own; of equal ones any may stay.
    """
    columns = columns if columns is not None else docs.columns
    rows, parts = _named_blocks(docs, list(dict.fromkeys([*columns, "doc_id"])), block_bytes, keys)
    found = stage(rows.join(_fold(parts), "row"), "document-names")
    place = F.struct(F.col("document.doc_id").alias("doc_id"), "row")
    groups = stage(found.groupBy("rounds", "name").agg(F.count("*").alias("group_size"), F.max(place).alias("keep")).filter("group_size > 1"),
                   "copy-groups")
    alone = F.col("keep").isNull()
    return (found.join(groups, ["rounds", "name"], "left")
            .select(F.struct(*[F.col("document")[c].alias(c) for c in columns]).alias("document"),
                    F.when(alone, F.col("document.doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("keep.row") == F.col("row"))).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each group with equal texts, with all its columns."""
    return exact_copies(docs).filter("kept").select("document.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    found = exact_copies(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("document.doc_id", "keep_id", "group_size", "kept", "text_sha256")
