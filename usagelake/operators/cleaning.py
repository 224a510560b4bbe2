"""Cleaning steps over usage rows.

Each step is a narrow filter: cleaning never shuffles, and Catalyst fuses
the steps into one filter pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.functions import predicates as P
from usagelake.functions.timefmt import parse_event_time


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``subset`` (default: every column) is NULL or NaN."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_positive(df: DataFrame, column: str = "usage_mb") -> DataFrame:
    """Keep rows whose ``column`` is strictly above zero (NaN and NULL out)."""
    return df.where(P.positive(column))


def exclude_marker(df: DataFrame, column: str = "event_time",
                   marker: str = P.BAD_ROW_MARKER) -> DataFrame:
    """Drop rows whose ``column`` contains ``marker``; NULL values go too."""
    return df.where(P.free_of_marker(column, marker))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def clean_usage(usage: DataFrame, marker: str = P.BAD_ROW_MARKER) -> DataFrame:
    """Usage rows with present, positive usage and an event time free of the
    bad-row marker.  Columns are unchanged, repeated rows stay and event-time
    text is not validated here."""
    return usage.where(P.clean_usage_condition(marker=marker))


def clean_for_salted_sum(usage: DataFrame,
                         keys: Sequence[str] = ("trx_id", "user_id", "event_time", "usage_mb"),
                         measure: str = "usage_mb") -> DataFrame:
    """Cleaning of the salted-sum job: no missing key field and positive
    usage, without the marker rule, so marker texts remain ordinary groups."""
    return filter_positive(drop_missing(usage, keys), measure)


def split_valid_times(clean: DataFrame, column: str = "event_time"):
    """Split clean rows into (loadable, rejected) by event-time validity.

    The loadable rows carry ``column`` as ``TIMESTAMP_NTZ``; the rejected
    rows keep their text."""
    parsed = clean.withColumn("_event_ts", parse_event_time(column))
    good = (parsed.where(F.col("_event_ts").isNotNull())
            .withColumn(column, F.col("_event_ts")).drop("_event_ts"))
    bad = parsed.where(F.col("_event_ts").isNull()).drop("_event_ts")
    return good, bad
