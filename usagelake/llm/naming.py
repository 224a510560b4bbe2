"""Integer names for distinct values: equal values get one name, different
values never share one.

Values are looked up by 128 bits of hashes, so rows that want a name do not
carry their value to it. The hashes only find the name. While names are given,
the values themselves are compared, and if two of them ever shared their
hashes, all hashes would be taken anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.llm.staging import stage

#: The hashes of a value under a seed, as a struct of two longs.
Keys = Callable[[Column, int], Column]


def hash_keys(value: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), value).alias("k1"), F.xxhash64(F.lit(2 * seed + 1), value).alias("k2"))


def sorted_names(distinct: DataFrame, order: list[str], name: str = "name") -> DataFrame:
    """Number distinct rows in sorted order within each partition, so that a
    task that runs again gives the same numbers."""
    return distinct.sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())


def value_names(values: DataFrame, seed: int, keys: Keys = hash_keys, **more: Column) -> DataFrame | None:
    """``k1``, ``k2`` and ``name`` of every distinct ``value``, and columns
    ``more`` computed from it; None if two values share their keys."""
    keyed = values.select("value", keys(F.col("value"), seed).alias("key")).select("key.k1", "key.k2", "value").distinct()
    names = stage(sorted_names(keyed, ["value"]).select("k1", "k2", "name", *[c.alias(n) for n, c in more.items()]), "names")
    shared = names.groupBy("k1", "k2").agg(F.count("*").alias("n")).filter("n > 1")
    return names if shared.isEmpty() else None
