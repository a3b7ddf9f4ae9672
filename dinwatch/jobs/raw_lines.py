"""Helpers shared by the file jobs for parsing raw CSV lines and building the clean grid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns
from dinwatch.operators.grid import Grid, clean_grid
from dinwatch.operators.parsing import RAW, accepted_rows, validate_text_rows
from dinwatch.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    CORRUPT_RECORD_TYPE,
    read_csv_lines,
    read_raw_csv,
)
from dinwatch.sources.tables import empty_table

# Numeric copy of the version column. The original string column passes through unchanged.
VERSION = "_version"

_NO_VERSION = -(2**63)


def read_lines(
    spark: SparkSession,
    raw_csv: str,
    rules: CleaningRules,
    columns: Columns,
    multiline: bool = False,
    fail_on_damage: bool = False,
) -> DataFrame:
    """Parse a raw CSV and return all lines, with ``reject_reason`` set on invalid ones."""
    if multiline or fail_on_damage:
        raw = read_raw_csv(spark, raw_csv, multiline)
    else:
        raw = read_csv_lines(spark, raw_csv)
    if not raw.columns:
        required_cols = (columns.time, columns.site, columns.level, columns.maximum)
        raw = empty_table(
            spark, ", ".join(f"`{name}` string" for name in required_cols)
        )
    if CORRUPT_RECORD_COLUMN not in raw.columns:
        raw = raw.withColumn(
            CORRUPT_RECORD_COLUMN, F.lit(None).cast(CORRUPT_RECORD_TYPE)
        )

    lines = validate_text_rows(
        raw, columns, rules.time_format, F.col(CORRUPT_RECORD_COLUMN)["reject_reason"]
    )
    if columns.version in lines.columns:
        version = F.coalesce(
            F.col(columns.version).try_cast("bigint"), F.lit(_NO_VERSION)
        )
        lines = lines.withColumn(VERSION, version)
    return lines.drop(CORRUPT_RECORD_COLUMN)


def build_clean_grid(lines: DataFrame, rules: CleaningRules, columns: Columns) -> Grid:
    """Build the clean grid from the accepted lines."""
    return clean_grid(accepted_rows(lines), rules, replace(columns, version=VERSION))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each rejected line's raw fields, reject reason and, if malformed, raw text."""
    rejected = lines.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        f"{RAW}.*", "reject_reason", f"{RAW}.{CORRUPT_RECORD_COLUMN}.raw_line"
    ).drop(CORRUPT_RECORD_COLUMN)


def count_dropped_lines(lines: DataFrame, columns: Columns) -> dict[str, int]:
    """Count rejected lines (``n_rejected``) and duplicates by site and time (``n_superseded``)."""
    is_rejected = F.col("reject_reason").isNotNull().alias("is_rejected")
    key_counts = lines.groupBy(columns.time, columns.site, is_rejected).count()
    counts = key_counts.agg(
        F.expr("sum(count) FILTER (WHERE is_rejected) AS n_rejected"),
        F.expr("sum(count - 1) FILTER (WHERE NOT is_rejected) AS n_superseded"),
    )
    return counts.fillna(0).first().asDict()
