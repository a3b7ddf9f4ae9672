"""Helpers for starting streaming queries and persisting state between micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dinwatch.sources.folders import join_path
from dinwatch.sources.tables import empty_table

# Number of upsert batches between compactions of a small streaming table.
BATCHES_PER_COMPACTION = 100
# Tables that keep growing are compacted less often, since compaction rewrites the whole table.
BATCHES_PER_LARGE_COMPACTION = 1000


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries, with readers for its output table and quarantined rows."""

    queries: tuple[StreamingQuery, ...]
    table: Callable[[], DataFrame]
    set_aside: Callable[[], DataFrame] | None = None

    def wait(self) -> StreamingJob:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the queries. Restarting the job resumes them from their checkpoints."""
        for query in self.queries:
            query.stop()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    query_name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch.

    The callback must be idempotent, because the last batch may be replayed.
    """
    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output_dir,
        query_name,
        trigger_interval,
    )


@dataclass(frozen=True)
class BatchStateStore:
    """Parquet-backed state passed from one micro-batch to the next.

    As a table, the state can be partitioned like any other input, whereas keyed streaming state
    would send a high-volume site to a single task. Batches alternate between two directories, so a
    batch replayed after a restart still reads its original input state.
    """

    spark: SparkSession
    path: str
    schema: str

    def take(self, batch_id: int) -> DataFrame:
        """Read the previous batch's state, or return an empty DataFrame for the first batch."""
        if batch_id == 0:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        """Write the state for the next batch."""
        conformed_df = state_df.to(StructType.fromDDL(self.schema))
        conformed_df.write.parquet(self._folder(batch_id), mode="overwrite")

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, "odd" if batch_id % 2 else "even")


def checkpoint_dir(output_dir: str, query_name: str) -> str:
    """Return the checkpoint location of the named query."""
    return join_path(output_dir, "checkpoints", query_name)


def _start_query(
    writer: DataStreamWriter,
    output_dir: str,
    query_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = checkpoint_dir(output_dir, query_name)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
