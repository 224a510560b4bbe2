"""Grouped totals, ranking and skew handling.

Totals are exact decimal sums (see ``functions.measures``).  Aggregations
rely on Spark's partial (map-side) aggregation, which collapses a hot key to
one partial row per task before the shuffle.  ``partial_totals`` keeps
per-key totals as decimals so they can be joined and re-aggregated (for
example per subscriber, then per city) without losing exactness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.functions.measures import as_exact, exact_sum


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def grouped_sum(df: DataFrame, keys: Sequence[str], measure: str = "usage_mb",
                total: str = "total_usage_mb", rows: str | None = "rows") -> DataFrame:
    """Exact total of ``measure`` (and optionally a row count) per ``keys``.
    NULL keys form their own group."""
    aggs = [exact_sum(measure).alias(total)]
    if rows:
        aggs.insert(0, F.count(F.lit(1)).alias(rows))
    return df.groupBy(*keys).agg(*aggs)


def partial_totals(df: DataFrame, keys: Sequence[str], measure: str = "usage_mb") -> DataFrame:
    """Per ``keys``: ``_rows`` and ``_total`` kept as an exact decimal, to be
    re-aggregated after a join without losing exactness."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                 F.sum(as_exact(measure)).alias("_total"))


def _order(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def top_k(df: DataFrame, measure: str, k: int, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_breakers``
    ascending, NULL first.  Planned as a per-task top-k and a merge of at
    most ``k`` rows per task (no full sort)."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *_order(tie_breakers)).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` to an already small, ordered result."""
    w = Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], measure: str, k: int,
                    tie_breakers: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure`` within each group, ranked
    1..k.  The rank filter lets Spark cut each group to ``k`` rows per task
    before the shuffle, so a large group never reaches one task whole."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last(), *_order(tie_breakers))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
              .where(F.col(rank) <= k))


def add_salt(df: DataFrame, key: str, buckets: int = 10, seed: int = 17,
             salt: str = "salt", salted_key: str = "salted_key") -> DataFrame:
    """Attach a salt ``0..buckets-1`` and ``<key>_<salt>``.

    The salt is a seeded uniform draw per row, independent of the key, so
    even identical rows of one hot key spread over all buckets."""
    s = F.floor(F.rand(seed) * buckets).cast("int")
    return (df.withColumn(salt, s)
              .withColumn(salted_key, F.concat(F.col(key).cast("string"), F.lit("_"), F.col(salt).cast("string"))))


def salted_sum(df: DataFrame, key: str, measure: str = "usage_mb", buckets: int = 10,
               seed: int = 17, total: str = "total_usage_mb", rows: str | None = None) -> DataFrame:
    """Exact sum of ``measure`` per ``key`` in two steps: per salted key,
    then per key.  A hot key is spread over ``buckets`` reducers in the first
    shuffle; the second shuffle moves at most ``buckets`` partial rows per
    key.  The result equals a plain grouped sum.

    The first step groups by ``(key, salt)``, which is the same grouping as
    the ``<key>_<salt>`` text (the salt never contains the separator) without
    building a string per row."""
    salted = df.withColumn("salt", F.floor(F.rand(seed) * buckets).cast("int"))
    aggs = [F.sum(as_exact(measure)).alias("_sub_total")]
    if rows:
        aggs.append(F.count(F.lit(1)).alias("_sub_rows"))
    first = salted.groupBy(key, "salt").agg(*aggs)
    final = [F.sum("_sub_total").cast("double").alias(total)]
    if rows:
        final.append(F.sum("_sub_rows").alias(rows))
    return first.groupBy(key).agg(*final)
