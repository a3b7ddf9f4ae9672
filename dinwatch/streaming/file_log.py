"""Look up the input files of a file stream's micro-batch in the stream's checkpoint.

A zero-byte file is assigned to a batch like any other, but Spark produces no rows for it. The
checkpoint is the only way to find such a file without relisting the entire source directory.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.sources.folders import (
    join_path,
    exists,
    file_name_from_uri,
    read_small_file,
)
from dinwatch.sources.tables import empty_table


def get_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_no: int
) -> DataFrame:
    """Return each ``file_name`` in a batch. The query's only source must be a file source."""
    start_offset = (
        _read_log_offset(spark, checkpoint_dir, batch_no - 1) + 1 if batch_no else 0
    )
    end_offset = _read_log_offset(spark, checkpoint_dir, batch_no)
    entry_paths = [
        join_path(checkpoint_dir, "sources", "0", str(n))
        for n in range(start_offset, end_offset + 1)
    ]
    if not entry_paths:
        return empty_table(spark, "file_name string")
    # Every tenth log entry is compacted and also contains all earlier entries.
    log_paths = [
        path if exists(spark, path) else f"{path}.compact" for path in entry_paths
    ]
    log_df = spark.read.schema("path string, batchId long").json(log_paths)
    batch_files_df = log_df.filter(F.col("batchId").between(start_offset, end_offset))
    return batch_files_df.select(
        file_name_from_uri("path").alias("file_name")
    ).distinct()


def _read_log_offset(spark: SparkSession, checkpoint_dir: str, batch_no: int) -> int:
    offset_log = read_small_file(
        spark, join_path(checkpoint_dir, "offsets", str(batch_no))
    )
    return json.loads(offset_log.splitlines()[-1])["logOffset"]
