"""Parse mixed-format timestamps and normalize their UTC offsets."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.functions.names import column

COMMON_DATE_FORMATS = ("YYYY-MM-DD", "YYYY/MM/DD", "DD/MM/YYYY")

_DATE_PARTS = {"YYYY": r"(?!0000)(?<y>\d{4})", "MM": r"(?<m>\d\d)", "DD": r"(?<d>\d\d)"}
_TIME_PATTERN = r"[ T](?<clock>(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)"
_ZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))?"
_OFFSET_PATTERN = r"([+-])(\d\d):?(\d\d) *\z"


def parse_mixed_time(
    text: Column | str, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> Column:
    """Parse a timestamp string and subtract its UTC offset, if any; null for invalid input.

    The input is a valid date in one of the formats (the first match is used); a space or T; a time
    of day with optional seconds and up to nine fractional digits, truncated to six; and optionally
    Z or an offset of at most 18 hours, such as +02:00 or -0330.
    """
    offset = F.make_dt_interval(
        mins=F.coalesce(_parse_offset_minutes(column(text)), F.lit(0))
    )
    return _parse_local_time(column(text), date_formats) - offset


def utc_offset_minutes(
    text: Column | str, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> Column:
    """Return the UTC offset of a string ``parse_mixed_time`` accepts: 0 for Z, null if absent."""
    text = column(text)
    offset = F.when(text.rlike(r"Z *\z"), 0).otherwise(_parse_offset_minutes(text))
    return F.when(_parse_local_time(text, date_formats).isNotNull(), offset)


def _parse_local_time(text: Column, date_formats: Sequence[str]) -> Column:
    def parse_with_format(date_format: str) -> Column:
        pattern = rf"\A *{_date_pattern(date_format)}{_TIME_PATTERN}{_ZONE_PATTERN} *\z"
        iso_text = F.regexp_replace(text, pattern, "${y}-${m}-${d} ${clock}")
        return F.when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))

    return F.coalesce(*map(parse_with_format, date_formats))


def _date_pattern(date_format: str) -> str:
    tokens = re.split("(YYYY|MM|DD)", date_format)
    if sorted(tokens[1::2]) != sorted(_DATE_PARTS):
        raise ValueError(f"{date_format!r} must have YYYY, MM and DD, each once")
    return "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)


def _parse_offset_minutes(text: Column) -> Column:
    sign, hours, minutes = (
        F.regexp_extract(text, _OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    total_minutes = hours.try_cast("int") * 60 + minutes.try_cast("int")
    return F.when(sign == "+", total_minutes).when(sign == "-", -total_minutes)
