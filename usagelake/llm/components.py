"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.staging import stage


def _renamed(table: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the nodes in one column by their parents, where they have one."""
    parents = parents.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (table.join(parents, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (``a``, ``b``) that is
    not the smallest of its component; ``root`` is the smallest.

    Every node is merged into its smallest smaller neighbour, chains of merges
    are shortened by doubling, and the links between what is left are merged
    again. Each pass at least halves the nodes that still have links; only
    tables that Spark distributes are used.
    """
    found = None
    while True:
        parents = stage(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .groupBy("node").agg(F.min("root").alias("root")), "merges")
        if parents.isEmpty():
            return parents if found is None else found
        while True:
            shorter = stage(_renamed(_renamed(parents, "root", parents), "root", parents), "merges")
            moved = shorter.join(parents.select("node", F.col("root").alias("_old")), "node").filter("root != _old")
            parents = shorter
            if moved.isEmpty():
                break
        found = stage(parents if found is None else _renamed(found, "root", parents).union(parents), "components")
        links = stage(_renamed(_renamed(links, "a", parents), "b", parents).filter("a != b").distinct(), "links")
