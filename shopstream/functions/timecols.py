"""Event-time helpers.

All arithmetic is on epoch numbers, so results do not depend on the session
time zone: a UTC day or a UTC+8 day is computed from the epoch value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_UNITS = {
    "microsecond": 1, "millisecond": 1000, "second": SECOND_US, "minute": MINUTE_US,
    "hour": HOUR_US, "day": DAY_US, "week": 7 * DAY_US,
}


def duration_us(text: str | int) -> int:
    """Parse a duration such as ``"5 minutes"``, ``"1 hour"`` or ``"2s"`` into microseconds.

    An integer is taken as seconds.
    """
    if isinstance(text, int):
        return text * SECOND_US
    t = text.strip().lower()
    short = {"ms": "millisecond", "s": "second", "m": "minute", "h": "hour", "d": "day"}
    for suffix, unit in short.items():
        if t.endswith(suffix) and t[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(t[: -len(suffix)]) * _UNITS[unit]
    amount, unit = t.split()
    unit = unit.rstrip("s")
    return int(amount) * _UNITS[unit]


def floordiv(col: Column, n: int) -> Column:
    """Exact floor division of an integral column by a positive constant."""
    return F.call_function("div", col - F.pmod(col, F.lit(n)), F.lit(n))


def ts_from_seconds(col: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def ts_from_millis(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def ts_from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def micros(ts: Column | str) -> Column:
    """Timestamp to epoch microseconds."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def day_of(ts: Column | str, offset_hours: int = 0) -> Column:
    """Calendar date of an instant in the fixed zone UTC+``offset_hours``."""
    us = micros(ts) + F.lit(offset_hours * HOUR_US)
    return F.date_from_unix_date(floordiv(us, DAY_US).cast("int"))


def hour_number(ts: Column | str) -> Column:
    """The number of whole hours from the epoch to an instant."""
    return floordiv(micros(ts), HOUR_US)


def format_utc(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    date = F.date_from_unix_date(floordiv(secs, 86400).cast("int")).cast("string")
    sod = F.pmod(secs, F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", date, (sod / 3600).cast("int"),
                           (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60)))
