"""Strict, zone-free handling of event-time text.

Event times are wall-clock text without a zone.  Parsing goes straight to
``TIMESTAMP_NTZ`` so the session time zone never shifts a value (a time in
some zone's daylight-saving gap is still valid).  A plain cast would accept
``'2026'`` or ``'2026-3-5 1:00:00'``, so the exact shape is checked first
and the cast then rejects impossible dates and hours such as ``24:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event-time text layout: ``yyyy-MM-dd HH:mm:ss``.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """``TIMESTAMP_NTZ`` of exact ``yyyy-MM-dd HH:mm:ss`` text with a real
    date and hour 00-23, else NULL.  Never raises."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def valid_event_time(c: str | Column) -> Column:
    """True when :func:`parse_event_time` gives a value, false otherwise
    (also for NULL text)."""
    return parse_event_time(c).isNotNull()


def parse_event_time_strict(c: str | Column) -> Column:
    """Parse text that must be valid; invalid text raises at run time, as a
    warehouse load of unvalidated times would."""
    return F.to_timestamp_ntz(_col(c), F.lit(EVENT_TIME_FORMAT))


def event_day(c: str | Column) -> Column:
    """Calendar date of valid event-time text, else NULL."""
    return F.to_date(parse_event_time(c))


def format_seconds(c: str | Column) -> Column:
    """Zoneless timestamp as ``yyyy-MM-dd HH:mm:ss`` text, fractions cut off.

    Casting ``TIMESTAMP_NTZ`` to text involves no zone, unlike
    ``date_format``, which moves times inside a daylight-saving gap."""
    return F.substring(_col(c).cast("string"), 1, 19)


def second_number(c: str | Column) -> Column:
    """Seconds of a zoneless timestamp since 1970, fractions cut off, for
    ordering and window ranges; no time zone is involved."""
    c = _col(c)
    return ((F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)) * 60 + F.second(c)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds between zoneless timestamps.  Taken from their interval,
    because ``timestamp_diff`` reads them in the session's time zone and so
    gains or loses an hour where daylight saving changes."""
    gap = _col(end) - _col(start)
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    minutes = (day.cast("long") * 24 + hour) * 60 + minute
    return minutes * 60_000_000 + (second * 1_000_000).cast("long")


def minutes_between_floor(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` rounded down (negative when
    ``end`` is earlier); both zoneless timestamps."""
    micros = micros_between(start, end)
    minute = F.lit(60_000_000)
    return ((micros - F.pmod(micros, minute)) / minute).cast("long")
