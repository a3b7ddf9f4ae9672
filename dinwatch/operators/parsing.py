"""Parse, cast and validate raw columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import nan_to_null
from dinwatch.functions.mixed_times import (
    COMMON_DATE_FORMATS,
    parse_mixed_time,
    utc_offset_minutes,
)
from dinwatch.functions.names import column
from dinwatch.functions.text import (
    TimeFormat,
    normalize_null_tokens,
    parse_number,
    parse_time,
)

RAW = "_raw"


def parse_timestamps(
    df: DataFrame, columns: Columns = Columns(), time_format: TimeFormat = None
) -> DataFrame:
    """Convert the time column to ``timestamp_ntz``, dropping null or unparseable timestamps."""
    timestamp = _as_time(df, columns.time, time_format)
    return df.withColumn(columns.time, timestamp).filter(
        column(columns.time).isNotNull()
    )


def coerce_levels(df: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Cast both level columns to double. Invalid values and NaN become null; no rows are dropped."""
    return df.withColumns(
        {name: _as_level(df, name) for name in (columns.level, columns.maximum)}
    )


def normalize_times(
    df: DataFrame,
    source_col: str,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
    columns: Columns = Columns(),
) -> DataFrame:
    """Parse ``source_col`` into time and UTC offset columns, converting to UTC if it has an offset."""
    return df.withColumns(
        {
            columns.time: parse_mixed_time(source_col, date_formats),
            "utc_offset_min": utc_offset_minutes(source_col, date_formats),
        }
    )


def validate_text_rows(
    df: DataFrame,
    columns: Columns = Columns(),
    time_format: TimeFormat = None,
    upstream_reason: Column | None = None,
) -> DataFrame:
    """Parse the rows of a CSV export and flag the invalid ones.

    No rows are dropped. Null tokens such as ``NA`` become null in all string columns.
    ``reject_reason`` is ``upstream_reason`` if set, otherwise ``BAD_TIME``, ``NO_SITE`` or null.
    The ``RAW`` struct holds the original fields of each rejected row.
    """
    parsed_cols = {
        name: normalize_null_tokens(name)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    parsed_cols[columns.time] = _as_time(df, columns.time, time_format)
    parsed_cols |= {
        name: _as_level(df, name) for name in (columns.level, columns.maximum)
    }
    parsed_cols[RAW] = F.struct(*map(column, df.columns))
    reason = F.coalesce(F.lit(upstream_reason), reject_reason(columns))
    rejection_cols = {
        RAW: F.when(reason.isNotNull(), F.col(RAW)),
        "reject_reason": reason,
    }
    return df.withColumns(parsed_cols).withColumns(rejection_cols)


def reject_reason(columns: Columns = Columns()) -> Column:
    """Return ``BAD_TIME`` for a null parsed time, ``NO_SITE`` for a null site, otherwise null."""
    time_is_null, site_is_null = (
        column(name).isNull() for name in (columns.time, columns.site)
    )
    return F.when(time_is_null, "BAD_TIME").when(site_is_null, "NO_SITE")


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the parsed rows that passed ``validate_text_rows``."""
    return validated.filter(F.col("reject_reason").isNull()).drop(RAW, "reject_reason")


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``validate_text_rows``, with their ``reject_reason``."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        f"{RAW}.*", "reject_reason"
    )


def _is_text(df: DataFrame, name: str) -> bool:
    dtypes = {col_name.lower(): dtype for col_name, dtype in df.dtypes}
    if name.lower() not in dtypes:
        raise ValueError(f"column {name!r} is missing; the table has {df.columns}")
    return dtypes[name.lower()] == "string"


def _as_time(df: DataFrame, name: str, time_format: TimeFormat) -> Column:
    if _is_text(df, name):
        return parse_time(name, time_format)
    return column(name).cast("timestamp_ntz")


def _as_level(df: DataFrame, name: str) -> Column:
    return (
        parse_number(name)
        if _is_text(df, name)
        else nan_to_null(column(name).cast("double"))
    )
