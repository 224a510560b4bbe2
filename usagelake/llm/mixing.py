"""Mixing sources to target weights, in DataFrame operations only.

Documents get hash-random keys and are range-sorted by them within their
source. Prefix sums of document sizes over that order say where a source's
budget is spent: the order is cut there, inside a document if need be. A
budget above the source's size takes the source several times over. Ranges are
small, so a source that holds most documents is summed in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelake.llm.staging import numbered_columns, stage
from usagelake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Weights given to the sources in code point order, over and over.
WEIGHTS = (1, 2, 3)

#: No source is taken more often than this.
MOST_EPOCHS = 3

#: Documents per range, on average.
RANGE_ROWS = 2000


def word_count(text: Column) -> Column:
    """Words (runs of other than ASCII white space) in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Split the total of ``source_size`` over the sources by weight.

    ``sizes`` has one row per ``source`` (NULL last). A target stops at
    ``most_epochs`` times its source's size, and the excess goes to the other
    sources by weight. Sources are taken in the order in which they reach that
    limit as the share per weight rises; the first that stays below it shows
    the final share.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_epochs
    by_limit = Window.orderBy("_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_at", limit / F.col("_weight"))
            .withColumn("_share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
                        / F.sum("_weight").over(after))
            .withColumn("_final", F.min(F.when(F.col("_at") >= F.col("_share"), F.struct("_at", "_share"))).over(everything)["_share"])
            .withColumn("target", F.when(F.col("_at") < F.col("_share"), F.col("_limit"))
                        .otherwise(F.col("_final") * F.col("_weight")).cast("double"))
            .select("source", "source_size", "target"))


def plan_mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
             most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How much of every document the mix takes.

    Needs ``doc_id``, ``source`` and ``size`` (not NULL, not negative). Adds
    ``source_size``, ``target`` and ``taken``; equally named columns are
    replaced, all others stay. Documents are ordered by a hash of their id, so
    reruns agree; rows that are equal in id and size may stand for each other.
    An empty table stays empty.
    """
    docs = docs.drop("source_size", "target", "taken")
    bits = max(0, (docs.count() // RANGE_ROWS).bit_length())
    keyed = (docs.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("_range", F.shiftright("_key", 64 - bits) if bits else F.lit(0).cast("long")))
    ranges = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size")), weights, most_epochs)
    ranges = ranges.withColumn("_before_range", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
    plan = (ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
            .select(F.col("r.source").alias("_source"), F.col("_range").alias("_of"), "_before_range", "source_size", "target"))
    inside = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("_before")
    return (keyed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(plan, F.expr("source <=> _source and _range = _of"))
            .withColumn("_before", F.col("_before") + F.col("_before_range"))
            .withColumn("taken", (whole * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))).cast("long"))
            .select(*docs.columns, "source_size", "target", "taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word and the space behind it."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank_start = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + blank_start).cast("int")), "")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``: a document
    taken twice is there twice, and the one at a source's cut is cut too."""
    plain = numbered_columns(docs, "doc_id", "source", "text")
    plan = plan_mix(plain.withColumn("size", word_count(F.col("text"))), seed)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copy = F.explode(F.sequence(F.lit(1), copies)).alias("_copy")
    part = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    text = F.when(part < F.col("size"), first_words(F.col("text"), part)).otherwise(F.col("text"))
    return plan.filter("taken > 0").select("*", copy).withColumn("text", text).select(*plain.columns).toDF(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return plan_mix(sizes)
