"""Row predicates used by cleaning and reporting.

All predicates are plain Catalyst expressions, so they fuse into one filter
inside whole-stage code generation and the null and range parts reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The text the upstream switch writes into a field it could not format;
#: any value containing it marks a bad row.  Matched literally and
#: case-sensitively.
BAD_ROW_MARKER = "FORMAT_SALAH"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """Not NULL and, for floating columns, not NaN (how ``na.drop`` sees it)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def positive(c: str | Column) -> Column:
    """Strictly above zero.  Spark orders NaN above every number, so NaN is
    excluded explicitly; NULL compares to NULL and drops out of a filter."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def free_of_marker(c: str | Column, marker: str = BAD_ROW_MARKER) -> Column:
    """Not NULL and not containing ``marker`` (literal, case-sensitive)."""
    c = _col(c)
    return c.isNotNull() & ~c.contains(marker)


def has_marker(c: str | Column, marker: str = BAD_ROW_MARKER) -> Column:
    return _col(c).contains(marker)


def clean_usage_condition(usage: str = "usage_mb", event_time: str = "event_time",
                          marker: str = BAD_ROW_MARKER) -> Column:
    """A usage row is clean when usage is present and positive and its event
    time is present and free of the bad-row marker.  User ids are not checked
    and repeated rows are kept."""
    return F.col(usage).isNotNull() & positive(usage) & free_of_marker(event_time, marker)


def alert_condition(usage: str | Column = "usage_mb", threshold: float = 450.0) -> Column:
    """Strictly above ``threshold`` and not NaN; NULL usage is no alert."""
    c = _col(usage)
    return F.coalesce((c > F.lit(threshold)) & ~F.isnan(c), F.lit(False))
