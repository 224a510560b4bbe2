"""Alert labelling and id formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelake.functions.predicates import alert_condition

#: Usage above this many MB in one record raises an alert.
ALERT_THRESHOLD_MB = 450.0
ALERT = "ALERT"
NORMAL = "NORMAL"


def alert_status(usage: str | Column = "usage_mb",
                 threshold: float = ALERT_THRESHOLD_MB) -> Column:
    """``'ALERT'`` strictly above the threshold (NaN excluded), else
    ``'NORMAL'`` - negative, zero, exactly-threshold and NaN usage included."""
    return F.when(alert_condition(usage, threshold), F.lit(ALERT)).otherwise(F.lit(NORMAL))


def alert_message(status: str | Column = "status", user_id: str | Column = "user_id",
                  usage: str | Column = "usage_mb") -> Column:
    """One readable line: who used how much, and for an alert by how much that
    passes the threshold."""
    s = F.col(status) if isinstance(status, str) else status
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    m = F.col(usage) if isinstance(usage, str) else usage
    return F.when(s == ALERT, F.format_string("%s is %.2f MB over the limit of %.0f MB", u, m - ALERT_THRESHOLD_MB, F.lit(ALERT_THRESHOLD_MB))) \
            .otherwise(F.format_string("%s stays within the limit with %.2f MB", u, m))


def format_id(prefix: str, number: str | Column, width: int) -> Column:
    """``prefix`` and ``number`` zero-padded to at least ``width`` digits;
    longer numbers keep all their digits (``lpad`` would cut them)."""
    n = F.col(number) if isinstance(number, str) else number
    return F.format_string(f"{prefix}%0{width}d", n.cast("long"))
