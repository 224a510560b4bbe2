"""Reading the usage tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) with its declared schema.

    Declaring the schema skips footer-based inference; Catalyst still prunes
    columns and pushes filters into the Parquet scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Number of rows of a table; Parquet answers this from file footers."""
    return read_table(spark, data_dir, name).count()


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of ``data_dir`` as temporary views under their own
    names, for Spark SQL; returns the names registered."""
    registered = []
    for name in names or list(schemas.TABLES):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
