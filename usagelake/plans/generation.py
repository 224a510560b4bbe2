"""Generating stand-in subscribers and usage, and making usage dirty
on purpose, for tests and benchmarks at any scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelake.operators import generate as G
from usagelake.session import run_dir
from usagelake.sources import files
from usagelake.sources.tables import read_table, row_count


def generate_usage(spark: SparkSession, data_dir: str, n: int = 100_000,
                   start: dt.datetime = dt.datetime(2026, 3, 1), seed: int = 42) -> DataFrame:
    """``n`` stand-in usage records over the subscribers: uniform user,
    uniform minute in 30 days from ``start``, Normal(500, 200) usage."""
    return G.generate_usage(read_table(spark, data_dir, "subscribers"), n, start, seed)


def inject_defects(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """The usage table made dirty: about 5% NULL usage, then about 2% set to
    -150, then the first 101 rows by ``trx_id`` marked as bad rows."""
    return G.inject_defects(read_table(spark, data_dir, "usage_raw"), seed=seed)


def generate_subscribers(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """``n`` stand-in subscribers (default: as many as the subscriber table
    has), also written as CSV with a header."""
    count = row_count(spark, data_dir, "subscribers") if n is None else n
    made = G.generate_subscribers(spark, count, seed)
    files.write_csv(made, out_dir or run_dir(spark, "generated_subscribers"))
    return made
