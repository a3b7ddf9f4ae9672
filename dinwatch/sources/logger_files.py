"""Parse CSV files from meters' memory cards, whose columns differ in order and number.

Spark's CSV reader applies one header to all files and does not provide line numbers, so the text
is parsed with column functions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import METER_COLUMNS, Columns
from dinwatch.functions.names import alias_columns
from dinwatch.functions.text import split_fields
from dinwatch.operators.parsing import validate_text_rows

# Matches the first line, after any byte order mark.
_HEADER_LINE_PATTERN = r"\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)"
_LINE_END_PATTERN = r"\r?\n"

# The fields to extract, identified by their ``Columns`` attribute names.
_REQUIRED_FIELDS = ("time", "site", "level", "maximum")
_ALL_FIELDS = (*_REQUIRED_FIELDS, "flag")


def parse_logger_files(
    files_df: DataFrame,
    passthrough_cols: Sequence[str] = ("file_id",),
    source_columns: Columns = METER_COLUMNS,
    columns: Columns = Columns(),
) -> DataFrame:
    """Parse each non-empty line of ``csv_text`` into a typed row, using that file's header.

    The result has the file's ``passthrough_cols``, ``line_no``, the five values, ``reject_reason``
    and, for rejected rows, ``raw_line``. A file missing a required column produces a single row
    with ``BAD_HEADER``. Lines are rejected with ``EXTRA_FIELDS``, ``BAD_TIME`` or ``NO_SITE``.
    """
    lines_df = _explode_lines(
        _with_column_positions(files_df, source_columns)
    ).withColumn("_fields", split_fields("_line"))
    has_extra_fields = F.size("_fields") > F.col("_width")
    malformed_reason = F.when(F.col("_bad_header"), "BAD_HEADER").when(
        has_extra_fields, "EXTRA_FIELDS"
    )
    value_cols = {
        getattr(columns, field): F.when(
            malformed_reason.isNull(), F.get("_fields", F.col(f"_{field}"))
        )
        for field in _ALL_FIELDS
    }
    # Nest the raw line and passthrough columns in a struct to skip null token normalization.
    source_struct = F.struct(
        *passthrough_cols, "line_no", "_line", malformed_reason.alias("_malformed")
    )
    validated_df = validate_text_rows(
        lines_df.select(source_struct.alias("_source"), *alias_columns(value_cols)),
        columns,
    )

    reject_reason = F.coalesce("_source._malformed", "reject_reason")
    return validated_df.select(
        *(f"_source.{name}" for name in (*passthrough_cols, "line_no")),
        *value_cols,
        reject_reason.alias("reject_reason"),
        F.when(reject_reason.isNotNull(), F.col("_source._line")).alias("raw_line"),
    )


def _with_column_positions(files_df: DataFrame, source_columns: Columns) -> DataFrame:
    """Add each file's column count and the position of each field (-1 if missing)."""
    positions = {
        f"_{field}": (
            F.array_position("_names", getattr(source_columns, field)) - 1
        ).cast("int")
        for field in _ALL_FIELDS
    }
    return (
        files_df.fillna({"csv_text": ""})
        .withColumn("_header", F.regexp_extract("csv_text", _HEADER_LINE_PATTERN, 1))
        .withColumn("_names", split_fields("_header"))
        .withColumns({"_width": F.size("_names"), **positions})
        .withColumn(
            "_bad_header", F.least(*(f"_{field}" for field in _REQUIRED_FIELDS)) < 0
        )
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, or only the header line if it is invalid."""
    has_bad_header = F.col("_bad_header")
    lines = F.when(has_bad_header, F.array("_header")).otherwise(
        F.split("csv_text", _LINE_END_PATTERN)
    )
    return (
        files_df.select("*", F.posexplode(lines).alias("_index", "_line"))
        .filter(has_bad_header | ((F.col("_index") > 0) & (F.col("_line") != "")))
        .withColumn("line_no", F.col("_index").cast("long") + 1)
    )
