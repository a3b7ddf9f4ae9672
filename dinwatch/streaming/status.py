"""A streaming table of each site's latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.operators.screening import (
    apply_level_rules,
    label_quality,
    parse_readings,
)
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.running import (
    BATCHES_PER_COMPACTION,
    StreamingJob,
    for_each_batch,
)


def start_site_status(
    feed: DataFrame,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingJob:
    """Upsert the status of the sites in each micro-batch. Rows may arrive out of order."""
    ordering_key = F.struct("ts", "reading_id")
    status_df = label_quality(
        apply_level_rules(parse_readings(feed), rules)
        .groupBy("site")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("received_at").alias("last_received_at"),
            *(
                F.max_by(level_col, ordering_key).alias(level_col)
                for level_col in ("laeq_db", "lamax_db")
            ),
        )
    )
    table = IncrementalTable(
        feed.sparkSession,
        join_path(output_dir, "status"),
        status_df.schema.toDDL(),
        keys=("site",),
        compact_every=BATCHES_PER_COMPACTION,
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_id):
            # A replayed batch must still be evaluated, or Spark will not commit its state.
            updates_df.write.format("noop").mode("overwrite").save()
        table.add_load(updates_df, batch_id)

    query = for_each_batch(
        status_df, upsert_batch, output_dir, "status", every, output_mode="update"
    )
    return StreamingJob((query,), table.read)
