"""Checkpointing, caching and staging of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dinwatch.session import session_settings
from dinwatch.sources.folders import get_size_bytes, join_path, get_file_system

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MIN_TASK_BYTES = 4 * 2**20
# With one open writer per output partition, a task does not need to sort its rows first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by ``spark.checkpoint.dir``.

    If none is configured, only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dinwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, without creating it."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def coalesced_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and coalesce small partitions, as Spark does when reading small files.

    The tables of an iterative job shrink, and would otherwise keep many nearly empty partitions.
    """
    spark = rows.sparkSession
    checkpointed = checkpoint(rows)
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    n_partitions = get_size_bytes(spark, path) // _MIN_TASK_BYTES
    return checkpointed.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows``, preserving order, for a ``with`` block that writes several outputs.

    Lineage is retained, so partitions cached on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary Parquet table for repeated reads within a ``with`` block.

    ``split_by`` names a low-cardinality partition column, which moves to the end of the schema.
    Each value, including null, gets its own files, so filters on it use partition pruning.
    """
    spark = rows.sparkSession
    staging_dir = scratch_folder(spark, "staged")
    try:
        with session_settings(spark, _CONCURRENT_WRITERS_CONF if split_by else {}):
            rows.write.parquet(staging_dir, partitionBy=split_by)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        fs, hadoop_path = get_file_system(spark, staging_dir)
        fs.delete(hadoop_path, True)
