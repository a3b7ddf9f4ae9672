"""Lenient parsing of CSV text. These expressions never raise on malformed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.functions.mixed_times import parse_mixed_time
from dinwatch.functions.names import column

TimeFormat = str | Sequence[str] | None

# Field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")

# Spark's casts alone are too permissive: they accept "55d", bare years and time zone suffixes.
_ISO_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)? *\z"
_NUMBER = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?)) *\z"
)

_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_BODY})?[^,]*+)'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_BODY}")?+(?!")[^,]*+,)*+"{_QUOTED_BODY}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'


def normalize_null_tokens(text: Column | str) -> Column:
    """Replace values in ``NULL_TOKENS`` with null, leaving other strings unchanged."""
    text = column(text)
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_time(text: Column | str, time_format: TimeFormat = None) -> Column:
    """Parse an ISO 8601 or ``time_format`` string as ``TIMESTAMP_NTZ``; null for invalid input.

    The format is a Spark datetime pattern, or a list of date formats for ``parse_mixed_time``.
    """
    text = column(text)
    if time_format is None:
        return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    if not isinstance(time_format, str):
        return parse_mixed_time(text, time_format)
    options = {"timestampNTZFormat": time_format}
    json_text = F.to_json(F.struct(F.trim(text).alias("time")))
    return F.from_json(json_text, "time timestamp_ntz", options)["time"]


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number or signed infinity as a double; null for invalid input."""
    text = column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into any number of fields. An unclosed quote runs to the end of the line."""
    line = column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column | str) -> Column:
    """Return whether a CSV line ends inside a quoted field."""
    line = column(line)
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(body, suffix)).otherwise(field)
