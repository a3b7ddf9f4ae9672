"""Streaming ingestion of CSV files from an upload directory.

Uploads are named ``<file id>_<upload time in epoch microseconds>.csv``; see ``build_upload_name``.
Each file must appear atomically, for example by being renamed into the directory. Sessions not
created by ``build_session`` should be configured with ``dinwatch.session.SMALL_FILES_CONF``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import from_micros, to_micros
from dinwatch.operators.screening import apply_level_rules, label_quality
from dinwatch.plans.latest import latest_per_key
from dinwatch.plans.lineage import cached, staged
from dinwatch.sources.folders import join_path, file_name_from_uri
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.sources.logger_files import parse_logger_files
from dinwatch.streaming.file_log import get_batch_files
from dinwatch.streaming.running import (
    BATCHES_PER_LARGE_COMPACTION,
    StreamingJob,
    checkpoint_dir,
    for_each_batch,
)

_UPLOAD_NAME_PATTERN = r"\A(-?\d+)_(-?\d+)\.csv\z"
_FILE_COLUMNS = ("file_name", "file_id", "uploaded_at")
# By default Spark skips files over a week old, and a copy from a memory card may keep its mtime.
_MAX_FILE_AGE = "36500d"


def build_upload_name(file_id: Column | str, uploaded_at: Column | str) -> Column:
    """Build an upload's file name from its file id and upload time."""
    return F.format_string("%d_%d.csv", file_id, to_micros(uploaded_at))


def start_upload_ingest(
    spark: SparkSession,
    upload_dir: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingJob:
    """Upsert each new file's validated lines by site and timestamp, and quarantine rejected lines.

    Duplicates are resolved by latest upload time, then highest file id, then highest line number,
    so the result does not depend on processing order. Files with an invalid name are quarantined
    as ``BAD_NAME``.
    """
    readings = IncrementalTable(
        spark,
        join_path(output_dir, "readings"),
        "site string, ts timestamp_ntz, laeq_db double, lamax_db double, data_quality string, "
        "file_id bigint, line_no bigint, uploaded_at timestamp_ntz",
        keys=("ts", "site"),
        merge=_deduplicate_lines,
        compact_every=BATCHES_PER_LARGE_COMPACTION,
    )
    quarantine = IncrementalTable(
        spark,
        join_path(output_dir, "quarantine"),
        "file_name string, file_id bigint, line_no bigint, reject_reason string, raw_line string",
        keys=("file_name", "line_no"),
        compact_every=BATCHES_PER_LARGE_COMPACTION,
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        listed_files_df = get_batch_files(
            spark, checkpoint_dir(output_dir, "readings"), batch_id
        )
        with cached(files_df), staged(
            _parse_uploads(_with_empty_files(files_df, listed_files_df))
        ) as lines_df:
            is_rejected = F.col("reject_reason").isNotNull()
            validated_df = apply_level_rules(lines_df.filter(~is_rejected), rules)
            quarantine.add_load(lines_df.filter(is_rejected), batch_id)
            readings.add_load(label_quality(_deduplicate_lines(validated_df)), batch_id)

    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    uploads_df = reader.text(str(upload_dir), wholetext=True).select(
        file_name_from_uri("_metadata.file_path").alias("file_name"),
        F.col("value").alias("csv_text"),
    )
    query = for_each_batch(uploads_df, process_batch, output_dir, "readings", every)
    return StreamingJob(
        (query,), lambda: readings.read().drop("uploaded_at"), quarantine.read
    )


def _with_empty_files(files_df: DataFrame, listed_files_df: DataFrame) -> DataFrame:
    """Add the batch's zero-byte files, for which the file source emits no rows."""
    empty_files_df = listed_files_df.join(
        files_df.select("file_name"), "file_name", "left_anti"
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)


def _parse_uploads(files_df: DataFrame) -> DataFrame:
    file_id, uploaded_at_us = (
        F.regexp_extract("file_name", _UPLOAD_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    with_metadata_df = files_df.withColumns(
        {
            "file_id": file_id,
            "uploaded_at": from_micros(uploaded_at_us),
            "csv_text": F.when(file_id.isNotNull(), F.col("csv_text")),
        }
    )
    reason = F.when(F.col("file_id").isNull(), "BAD_NAME").otherwise(
        F.col("reject_reason")
    )
    return parse_logger_files(with_metadata_df, _FILE_COLUMNS).withColumn(
        "reject_reason", reason
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines, ["ts", "site"], ["uploaded_at", "file_id", "line_no"])
