"""Arithmetic on timezone-naive timestamps.

Timestamps are ``TIMESTAMP_NTZ`` in tables and integer epoch microseconds inside query plans.
Nothing here uses the session time zone, so daylight saving changes never shift a reading.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.functions.names import column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Microseconds per unit accepted in a duration string such as "30s", "5min" or "1D".
_UNITS = {
    "us": 1,
    "ms": 1_000,
    "s": SECOND,
    "S": SECOND,
    "min": MINUTE,
    "T": MINUTE,
    "h": HOUR,
    "H": HOUR,
    "d": DAY,
    "D": DAY,
}
_DURATION_TERM = re.compile(r"(\d+(?:\.\d+)?)? *([A-Za-z]+) *")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

Width = str | timedelta


def duration_to_micros(duration: Width) -> int:
    """Convert a positive ``timedelta`` or duration string such as ``1h30min`` to microseconds."""
    if isinstance(duration, timedelta):
        micros = duration // timedelta(microseconds=1)
    else:
        terms = _DURATION_TERM.findall(duration)
        if (
            not terms
            or _DURATION_TERM.sub("", duration)
            or any(unit not in _UNITS for _, unit in terms)
        ):
            raise ValueError(
                f"{duration!r} is not a width such as 30s, 5min, 1h30min or 1D"
            )
        micros = sum(round(float(count or 1) * _UNITS[unit]) for count, unit in terms)
    if micros <= 0:
        raise ValueError(f"a width must be positive, not {duration!r}")
    return micros


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def to_micros(time: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return integer_divide(column(time) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * column(micros)


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    value = column(value)
    return value - F.pmod(value, F.lit(width))


def bucket_start_micros(time: Column | str, width: int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``, in epoch microseconds."""
    return floor_to_multiple(to_micros(time), width)


def bucket_start_time(time: Column | str, width: int) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``, as a timestamp.

    This is much cheaper than ``bucket_start_micros``, but Spark allows only one time window per
    projection or grouping and none in a join condition, and it drops rows with a null timestamp.
    """
    return F.window(column(time), format_interval(width))["start"]


def format_interval(micros: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros} microseconds"


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a ``TIMESTAMP_NTZ``."""
    return column(time).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), F.expr(_MICROSECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


def day_angle(time: Column | str) -> Column:
    """Return the time of day as an angle from 0 to 2 pi radians."""
    return F.pmod(to_micros(time), F.lit(DAY)) / DAY * 2 * F.pi()


def count_distinct_hours_of_day(time: Column | str) -> Column:
    """Count distinct hours of the day, using a bitmask aggregate to avoid a second shuffle."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(time))))
