"""Ingest raw text into typed rows and quarantine rejected records for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.operators.parsing import RAW, quarantined_rows, validate_text_rows
from dinwatch.sources.logger_files import parse_logger_files


def ingest_text_rows(
    csv_rows: DataFrame, quarantine_dir: str, columns: Columns = Columns()
) -> DataFrame:
    """Parse a CSV export and return all rows, with ``reject_reason`` set on invalid ones.

    Rejected rows are written with their raw values to a new Parquet table in ``quarantine_dir``.
    """
    validated = validate_text_rows(csv_rows, columns)
    quarantined_rows(validated).write.parquet(str(quarantine_dir))
    return validated.drop(RAW)


def ingest_logger_files(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Parse uploaded files and return all lines, with ``reject_reason`` set on invalid ones.

    Rejected lines and headers are written as raw text to a new Parquet table in ``quarantine_dir``.
    """
    lines = parse_logger_files(files)
    rejected = lines.filter(F.col("reject_reason").isNotNull())
    quarantined = rejected.select("file_id", "line_no", "reject_reason", "raw_line")
    quarantined.write.parquet(str(quarantine_dir))
    return lines.drop("raw_line")
