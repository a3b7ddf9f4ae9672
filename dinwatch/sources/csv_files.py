"""Read and write CSV tables: a single file or a directory of part files with the same header.

Empty strings are read back as null. All other values round-trip unchanged.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.names import column
from dinwatch.functions.text import (
    normalize_null_tokens,
    has_unclosed_quote,
    parse_number,
    parse_time,
    split_fields,
)
from dinwatch.sources.folders import check_safe_to_overwrite, is_complete

# Column types accepted alongside Spark's type names. A REQUIRED_TIMESTAMP must never be null.
REQUIRED_TIMESTAMP = "timestamp_ntz not null"
NULLABLE_TIMESTAMP = "timestamp_ntz"

CORRUPT_RECORD_COLUMN = "_damage"
CORRUPT_RECORD_TYPE = "struct<reject_reason: string, raw_line: string>"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use Unicode noncharacters as separator and quote to read each line as a single field. Spark still
# skips each file's header and validates that the headers match.
_RAW_LINE_OPTIONS = {
    **_CSV_OPTIONS,
    "sep": "\ufdd0",
    "quote": "\ufdd1",
    "escape": "\ufdd1",
    "enforceSchema": False,
}

# Keeps a part file small enough for one task in case multiline fields make it unsplittable.
_ROWS_PER_FILE = 2_000_000


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read all columns as strings, named by the header, so dirty values reach the cleaning stage.

    A line with an unclosed quote or an extra field fails the job; use ``read_csv_lines`` to flag
    such lines instead. Part files with different headers also fail; read those with
    ``dinwatch.sources.logger_files``. ``multiline`` allows line breaks inside quoted fields. Each
    file is then read by one task, and every record must have exactly the header's fields.
    """
    if multiline:
        return _read_records(spark, str(path))
    lines_df = read_csv_lines(spark, path)
    if not lines_df.columns:
        return lines_df
    corrupt_record = F.col(CORRUPT_RECORD_COLUMN)
    parse_error = F.raise_error(
        F.concat_ws(": ", corrupt_record["reject_reason"], corrupt_record["raw_line"])
    )
    # Validate in a filter so that column pruning cannot remove the check.
    return lines_df.filter(
        F.when(corrupt_record.isNull(), True).otherwise(parse_error)
    ).drop(CORRUPT_RECORD_COLUMN)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV line by line, keeping large files splittable and isolating malformed lines.

    Returns the fields as strings plus a ``CORRUPT_RECORD_COLUMN`` struct. The struct is null for
    valid lines and otherwise holds the ``raw_line`` and its ``reject_reason``: ``UNCLOSED_QUOTE``
    or ``EXTRA_FIELDS``. Missing fields are null. An empty file gives a DataFrame with no columns.
    """
    lines_df = spark.read.options(**_RAW_LINE_OPTIONS).csv(str(path))
    if not lines_df.columns:
        return lines_df
    column_names = _parse_header(lines_df.columns[0])
    line, fields = F.col("line"), F.col("fields")
    # Wrap the split in explode() so Spark does not re-evaluate it for every field reference.
    split_df = lines_df.toDF("line").withColumn(
        "fields", F.explode(F.array(split_fields(line)))
    )
    reject_reason = F.when(has_unclosed_quote(line), "UNCLOSED_QUOTE").when(
        F.size(fields) > len(column_names), "EXTRA_FIELDS"
    )
    corrupt_record = F.struct(
        reject_reason.alias("reject_reason"), line.alias("raw_line")
    )
    value_cols = [
        F.nullif(F.get(fields, i), F.lit("")).alias(name)
        for i, name in enumerate(column_names)
    ]
    return split_df.select(
        *value_cols,
        F.when(reject_reason.isNotNull(), corrupt_record).alias(CORRUPT_RECORD_COLUMN),
    )


def read_saved_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of an upstream stage with all columns as strings.

    A completed ``write_csv`` output is well-formed and has small part files, so it is read in
    multiline mode. Any other table is read line by line.
    """
    return read_raw_csv(spark, path, multiline=is_complete(spark, path))


def read_typed_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a saved table, casting the specified columns and leaving the rest as strings.

    A missing column, a null required timestamp or an unparseable value fails the job.
    """
    return _cast_columns(read_saved_csv(spark, path), column_types, path)


def read_series_csv(
    spark: SparkSession,
    path: str,
    columns: Columns = Columns(),
    extra_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a clean series, with or without rolling statistics."""
    raw_df = read_saved_csv(spark, path)
    rolling_cols = [
        name for name in raw_df.columns if name.startswith(columns.of_level("roll_"))
    ]
    numeric_types = dict.fromkeys(
        [columns.level, columns.maximum, *rolling_cols], "double"
    )
    column_types = {
        columns.time: REQUIRED_TIMESTAMP,
        columns.site: "string",
        **numeric_types,
        **(extra_types or {}),
    }
    return _cast_columns(raw_df, column_types, path)


def read_events_csv(
    spark: SparkSession, path: str, columns: Columns = Columns()
) -> DataFrame:
    """Read a table of detected events."""
    column_types = {
        columns.site: "string",
        "start_time": REQUIRED_TIMESTAMP,
        "end_time": REQUIRED_TIMESTAMP,
        "duration_min": "bigint",
        columns.of_level("peak"): "double",
        columns.of_level("mean"): "double",
    }
    return read_typed_csv(spark, path, column_types)


def read_metrics_csv(
    spark: SparkSession, path: str, columns: Columns = Columns()
) -> DataFrame:
    """Read a table of level metrics."""
    column_types = {
        columns.time: REQUIRED_TIMESTAMP,
        columns.of_level("mean"): "double",
        columns.of_level("p95"): "double",
        columns.of_maximum("max"): "double",
        "n_samples": "bigint",
        columns.site: "string",
    }
    return read_typed_csv(spark, path, column_types)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    counts: Sequence[Column] = (),
) -> dict[str, int]:
    """Overwrite the table at ``path``, creating missing directories, and return the ``counts``.

    With ``order_by``, rows are sorted across part files in file name order. Timestamps are written
    as ``YYYY-MM-DD HH:MM:SS`` plus any fractional seconds, and numbers at full precision. The
    counts are aggregates observed during the write, so they need no extra pass. Raises
    ``FileExistsError`` if the path contains unrelated files.
    """
    check_safe_to_overwrite(df.sparkSession, path)
    # Observe the counts after sorting, because a sort reads its input twice.
    sorted_df = df.orderBy(*map(column, order_by)) if order_by else df
    observation = Observation()
    observed_df = sorted_df.observe(observation, *counts) if counts else sorted_df
    timestamp_casts = {
        name: column(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == NULLABLE_TIMESTAMP
    }
    writer = observed_df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(str(path), mode="overwrite")
    return observation.get if counts else {}


def _parse_header(header: str) -> list[str]:
    """Parse the column names. As in Spark, empty or duplicate names get a position suffix."""
    column_names = next(csv.reader([header.removeprefix("\ufeff")]))
    name_counts = Counter(name.lower() for name in column_names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(column_names)
    ]


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    raw_df = reader.csv(path)
    # Spark labels an unnamed column, such as a row index, _c0, which would fail header validation.
    if any(name == f"_c{position}" for position, name in enumerate(raw_df.columns)):
        return raw_df
    return reader.schema(raw_df.schema).csv(path, enforceSchema=False)


def _cast_columns(
    raw_df: DataFrame, column_types: Mapping[str, str], path: str
) -> DataFrame:
    if missing_cols := [name for name in column_types if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return raw_df.withColumns(
        {
            name: _strict_cast(name, dtype)
            for name, dtype in column_types.items()
            if dtype != "string"
        }
    )


def _strict_cast(name: str, dtype: str) -> Column:
    raw_value = column(name)
    parse_error = F.raise_error(
        F.concat_ws(": ", F.lit(f"unreadable {name}"), raw_value)
    )
    if dtype == REQUIRED_TIMESTAMP:
        return F.coalesce(
            parse_time(raw_value),
            parse_time(F.concat(raw_value, F.lit(" 00:00"))),
            parse_error,
        )
    parsed_value = (
        parse_number(raw_value) if dtype == "double" else raw_value.try_cast(dtype)
    )
    return F.coalesce(
        parsed_value, F.when(normalize_null_tokens(raw_value).isNotNull(), parse_error)
    )
