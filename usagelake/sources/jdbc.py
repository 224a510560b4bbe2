"""Warehouse tables over JDBC.

A query result is read as a table with ``query``; a large table can be read
in parallel with ``partition_column`` bounds, one range per task.  Writes
replace or append a table in batches.  The JDBC driver jar of the target
database must be on the Spark class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database and return its result as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_table_parallel(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower_bound: int, upper_bound: int, num_partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` (or a ``(subquery) alias``) split into ``num_partitions``
    ranges of ``partition_column``, each read by its own task."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batch_size: int = 10_000, num_partitions: int | None = None,
                properties: dict[str, str] | None = None) -> None:
    """Replace (``mode="overwrite"``) or append to a database table, inserting
    ``batch_size`` rows per round trip from at most ``num_partitions``
    concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
