"""Exact sums and unit conversion.

Summing doubles gives last digits that depend on row order, so a salted and
a plain sum, or two runs with different partitioning, could disagree.  Sums
here convert each value to ``DECIMAL(28,6)`` (rounding to 6 places), add
exactly, and return a double, so every plan gives the same figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_DECIMAL = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_exact(c: str | Column) -> Column:
    """Value as ``DECIMAL(28,6)``; feed this to ``sum`` for exact partials."""
    return _col(c).cast(SUM_DECIMAL)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact decimal sum of a double column, as double."""
    return F.sum(as_exact(c)).cast("double")


def mb_to_gb(c: str | Column, digits: int = 2) -> Column:
    """Megabytes to gigabytes (divide by 1024), rounded half-to-even.

    Half-even is Python's ``round``: 3200 MB gives 3.12 GB and 128 MB gives
    0.12 GB, where Spark's ``round`` (half-up) would give 3.13 and 0.13.
    Fractional megabytes are divided as doubles, so a quotient within about
    1e-9 of a tie may round either way; see :func:`mb_to_gb_exact` for
    whole-number input."""
    c = _col(c)
    return F.bround(c / F.lit(1024.0), digits)


def mb_to_gb_exact(c: str | Column, digits: int = 2) -> Column:
    """Like :func:`mb_to_gb` for whole-number megabytes, computed in decimal
    arithmetic so the half-even tie test is exact."""
    c = _col(c).cast("decimal(20,0)")
    return F.bround(c / F.lit(1024).cast("decimal(4,0)"), digits).cast("double")
