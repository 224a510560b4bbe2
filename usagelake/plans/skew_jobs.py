"""The skew-salted sum of usage per raw event-time text.

Rows are cleaned without the marker rule, so marker texts stay ordinary
groups and become the hot keys.  The sum runs in two salted steps (see
``operators.aggregates.salted_sum``) and equals a plain grouped sum.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.operators.aggregates import add_salt, salted_sum
from usagelake.operators.cleaning import clean_for_salted_sum
from usagelake.operators.quality import cached
from usagelake.session import run_dir
from usagelake.sources.tables import read_table

SALT_BUCKETS = 10

log = logging.getLogger(__name__)

SALTED_MINUTE_TOTALS_SQL = """SELECT event_time, CAST(SUM(CAST(usage_mb AS DECIMAL(18,6))) AS DOUBLE) AS total_usage_mb
FROM usage_raw
WHERE trx_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
  AND usage_mb IS NOT NULL AND CAST(usage_mb AS VARCHAR) NOT IN ('nan', '-nan') AND usage_mb > 0
GROUP BY event_time"""


def salted_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_salted_sum(read_table(spark, data_dir, "usage_raw"))


def salted_minute_totals(spark: SparkSession, data_dir: str,
                         buckets: int = SALT_BUCKETS) -> DataFrame:
    """Exact total usage per event-time text, computed with a ``buckets``-way
    salt over rows cleaned without the marker rule.  The totals are written
    to the shared folder and the number of cleaned rows is logged."""
    run = run_salted_totals(spark, data_dir, run_dir(spark, "salted_totals"), buckets)
    return spark.read.parquet(run.output).select("event_time", "total_usage_mb")


@dataclass
class SaltedRun:
    """Result of :func:`run_salted_totals`: where totals went, rows cleaned."""

    output: str
    cleaned_rows: int


def run_salted_totals(spark: SparkSession, data_dir: str, out_dir: str,
                      buckets: int = SALT_BUCKETS) -> SaltedRun:
    """Write the salted totals to ``out_dir`` and report the cleaned rows.

    The cleaned rows are computed once: the row count is carried through the
    same aggregation as a per-key count and summed from the written totals,
    so no second pass over the input and no cache is needed."""
    totals = salted_sum(salted_input(spark, data_dir), "event_time", buckets=buckets, rows="rows")
    totals.write.mode("overwrite").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    cleaned = written.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    log.info("salted totals over %d cleaned rows written to %s", cleaned, out_dir)
    return SaltedRun(out_dir, int(cleaned))


def salted_keys(spark: SparkSession, data_dir: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows entering the salted sum with their salt (0..buckets-1) and the
    salted grouping key ``<event_time>_<salt>``."""
    salted = add_salt(salted_input(spark, data_dir), "event_time", buckets)
    return salted.select("trx_id", "event_time", "usage_mb", "salt", "salted_key")


def cached_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows twice and report both counts and their elapsed
    seconds, to see what reuse of a cached table saves.  The first pass
    reads, cleans and caches the rows; the second reads the cache, which is
    released afterwards."""
    passes = []
    with cached(salted_input(spark, data_dir)) as rows:
        for number in (1, 2):
            began = time.perf_counter()
            found = rows.count()
            passes.append((number, found, time.perf_counter() - began))
    return spark.createDataFrame(passes, "pass int, rows bigint, seconds double")
