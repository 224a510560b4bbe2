"""Intermediate tables in the session's shared folder, and batches for Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usagelake.session import run_dir

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> None:
    """Have the session send texts to Python in batches of about 4 MB, unless
    it names a size itself. Spark's own bound of 10,000 rows lets memory grow
    with the length of the texts."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def numbered_columns(df: DataFrame, *needed: str) -> DataFrame:
    """``df`` with all columns but the ``needed`` ones renamed by position, so
    that no name of the caller's can clash with an operator's own."""
    return df.toDF(*[c if c in needed else f"_column_{i}" for i, c in enumerate(df.columns)])


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back. This cuts the
    lineage: a lost executor costs its running tasks only."""
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
