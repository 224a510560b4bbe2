"""Transforms of pulled integer lists, as higher-order column functions.

Each runs inside the JVM on whole array columns; no Python touches rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scale factor of each source system's pulled values.
SOURCE_FACTORS = {"api": 10, "db": 100, "s3": 1000}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_values(c: str | Column, k: int | Column) -> Column:
    """Each element times ``k``, order kept: ``[1, 2]`` with 2 gives
    ``[2, 4]``.  NULL elements stay NULL; a NULL list stays NULL."""
    k = k if isinstance(k, Column) else F.lit(k)
    return F.transform(_col(c), lambda x: x * k)


def repeat_values(c: str | Column, n: int) -> Column:
    """The list end to end ``n`` times: ``[1, 2]`` twice gives
    ``[1, 2, 1, 2]``; elements are not multiplied.  A NULL list stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.flatten(F.array_repeat(c, n)))


def source_factor(source: str | Column,
                  factors: Mapping[str, int] = SOURCE_FACTORS) -> Column:
    """Factor of a source name, matched exactly; NULL for unknown sources."""
    source = _col(source)
    expr = None
    for name, factor in factors.items():
        cond = source == F.lit(name)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.cast("long")


def scale_by_source(values: str | Column, source: str | Column,
                    factors: Mapping[str, int] = SOURCE_FACTORS) -> Column:
    """Values scaled by their source's factor; NULL when the source has no
    factor or the list is NULL."""
    factor = source_factor(source, factors)
    return F.when(factor.isNotNull(), scale_values(values, factor))


def scale_map_by_source(payload: str | Column,
                        factors: Mapping[str, int] = SOURCE_FACTORS) -> Column:
    """For a ``map<source, array<long>>`` payload, scale each entry's list by
    its source's factor (entries of unknown sources become NULL)."""
    return F.transform_values(
        _col(payload),
        lambda k, v: F.when(source_factor(k, factors).isNotNull(),
                            F.transform(v, lambda x: x * source_factor(k, factors))))
