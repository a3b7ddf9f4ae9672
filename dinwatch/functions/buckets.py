"""Time bucketing by fixed duration or by calendar weeks, months, quarters or years.

Buckets are indexed consecutively from an *origin* derived from the series' first timestamp.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.functions.times import (
    DAY,
    Width,
    bucket_start_micros,
    date_of,
    from_micros,
    to_micros,
    integer_divide,
    duration_to_micros,
)

# Weekdays in order from the Unix epoch (Thursday, 1 January 1970).
_WEEKDAYS = ("THU", "FRI", "SAT", "SUN", "MON", "TUE", "WED")
_MONTHS_PER_PERIOD = {"M": 1, "Q": 3, "Y": 12}


@dataclass(frozen=True)
class FixedBuckets:
    """Fixed-width buckets aligned to midnight of the first date and labelled by start time."""

    micros: int

    def origin(self, first_time: Column) -> Column:
        """Return the start of bucket 0 in epoch microseconds."""
        return bucket_start_micros(first_time, DAY)

    def number(self, time: Column, origin: Column) -> Column:
        """Return the bucket index for a timestamp."""
        return integer_divide(to_micros(time) - origin, self.micros)

    def label(self, bucket_index: Column, origin: Column) -> Column:
        """Return the bucket's label: its start timestamp."""
        return from_micros(origin + bucket_index * self.micros)


@dataclass(frozen=True)
class CalendarBuckets:
    """Buckets of ``count`` periods, each ``months`` long or else a week ending on ``last_weekday``.

    When labelled by last date, the first bucket ends with the period containing the first
    timestamp, and another ends every ``count`` periods. Otherwise it starts with that period.
    """

    count: int
    by_last_date: bool
    months: int = 0
    last_weekday: str = "SUN"

    def origin(self, first_time: Column) -> Column:
        """Return the index of the period containing a timestamp, counted from the epoch."""
        date = date_of(first_time)
        if self.months:
            return F.floor(
                ((F.year(date) - 1970) * 12 + F.month(date) - 1) / self.months
            )
        return F.floor((F.unix_date(date) - self._first_week_start) / 7)

    def number(self, time: Column, origin: Column) -> Column:
        """Return the bucket index for a timestamp."""
        round_fn = F.ceil if self.by_last_date else F.floor
        return round_fn((self.origin(time) - origin) / self.count)

    def label(self, bucket_index: Column, origin: Column) -> Column:
        """Return the bucket's label: midnight on its first or last date."""
        period = (origin + bucket_index * self.count).cast("int")
        if self.by_last_date:
            return F.date_sub(self._first_date(period + 1), 1).cast("timestamp_ntz")
        return self._first_date(period).cast("timestamp_ntz")

    def period_start(self, time: Column) -> Column:
        """Return the start date of a timestamp's period. A period never spans two buckets."""
        return self._first_date(self.origin(time).cast("int"))

    @property
    def _first_week_start(self) -> int:
        return _WEEKDAYS.index(self.last_weekday) + 1

    def _first_date(self, period: Column) -> Column:
        if self.months:
            return F.add_months(F.date_from_unix_date(F.lit(0)), period * self.months)
        return F.date_from_unix_date(period * 7 + self._first_week_start)


def parse_buckets(width: Width) -> FixedBuckets | CalendarBuckets:
    """Parse a bucket width such as ``1h30min``, ``W``, ``2W-MON``, ``2MS``, ``QE`` or ``YS``.

    Months, quarters and years are labelled by start with ``S``, and by end with ``E`` or no suffix.
    """
    count_pattern = r"([1-9]\d*)?"
    if week_match := re.fullmatch(
        rf"{count_pattern}W(?:-({'|'.join(_WEEKDAYS)}))?", str(width)
    ):
        return CalendarBuckets(
            int(week_match[1] or 1), True, last_weekday=week_match[2] or "SUN"
        )
    if month_match := re.fullmatch(rf"{count_pattern}([MQY])([SE]?)", str(width)):
        return CalendarBuckets(
            int(month_match[1] or 1),
            month_match[3] != "S",
            _MONTHS_PER_PERIOD[month_match[2]],
        )
    return FixedBuckets(duration_to_micros(width))
