"""Joining usage to the subscriber dimension.

The dimension grows with the subscriber base, so it is broadcast only after
a count of its rows and bytes shows it is small; otherwise Spark shuffles both sides
and adaptive execution splits the partitions of hot subscribers (one
subscriber may hold a large share of all usage rows).  Each task then keeps
its part of the dimension in memory and streams the usage rows past it: a
sort would hold all rows of a hot subscriber at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension broadcast to every task, in rows and in bytes of text.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 100 << 20


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes
    of text.  One aggregate finds both, so each task sends a single row."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = F.coalesce(F.sum(sum(texts, F.lit(0).cast("long"))), F.lit(0))
    rows, text_bytes = df.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and text_bytes <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is small (see :func:`fits_broadcast`), else ``df``
    unchanged so the planner falls back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_subscribers(fact: DataFrame, subscribers: DataFrame,
                     columns: Sequence[str] = ("name", "city", "plan"),
                     key: str = "user_id", how: str = "inner",
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join usage rows to subscriber attributes on exactly equal ``key``.

    Case and spaces matter and NULL keys never match.  Duplicate dimension
    keys would multiply rows, as in SQL.  NULL keys are removed from the
    dimension before the join (they can never match)."""
    dim = subscribers.where(F.col(key).isNotNull()).select(key, *columns)
    return fact.join(dim.hint("broadcast" if fits_broadcast(dim, max_broadcast_rows) else "shuffle_hash"), on=key, how=how)


def without_subscriber(fact: DataFrame, subscribers: DataFrame,
                       key: str = "user_id") -> DataFrame:
    """Rows whose ``key`` is NULL or matches no subscriber exactly."""
    dim = subscribers.where(F.col(key).isNotNull()).select(key)
    return fact.join(dim, on=key, how="left_anti")
