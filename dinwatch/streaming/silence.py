"""Streaming alerts for meters that have stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.times import (
    Width,
    micros_between,
    seconds_between,
    bucket_start_time,
    duration_to_micros,
)
from dinwatch.plans.lineage import staged
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.running import (
    BATCHES_PER_COMPACTION,
    BatchStateStore,
    StreamingJob,
    for_each_batch,
)

_ALERT_SCHEMA = (
    "site string, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_s double"
)
_LAST_SEEN_SCHEMA = "site string, received_at timestamp_ntz, alerted boolean"


def start_silence_alerts(
    feed: DataFrame,
    output_dir: str,
    patience: Width = "15min",
    every: str | None = None,
) -> StreamingJob:
    """Write an alert when a site sends no data for longer than the ``patience`` timeout.

    ``resumed_at`` and ``silent_s`` are filled in when the site reports again. Any row with a
    non-null site counts as a heartbeat, and the latest heartbeat overall is the current time.
    """
    timeout_us = duration_to_micros(patience)
    last_seen_store = BatchStateStore(
        feed.sparkSession, join_path(output_dir, "state"), _LAST_SEEN_SCHEMA
    )
    alerts = IncrementalTable(
        feed.sparkSession,
        join_path(output_dir, "alerts"),
        _ALERT_SCHEMA,
        keys=("site", "silent_since"),
        compact_every=BATCHES_PER_COMPACTION,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        heartbeats_df = last_seen_store.take(batch_id).unionByName(
            batch_df.withColumn("alerted", F.lit(False))
        )
        with staged(_find_silence_gaps(heartbeats_df, timeout_us)) as gaps_df:
            latest_heartbeat = gaps_df.agg(F.max("silent_since")).scalar()
            is_timed_out = micros_between("silent_since", latest_heartbeat) > timeout_us
            has_resumed = F.col("resumed_at").isNotNull()
            alerts.add_load(
                gaps_df.filter(has_resumed | (is_timed_out & ~F.col("alerted"))),
                batch_id,
            )
            state_cols = {"received_at": F.col("silent_since"), "alerted": is_timed_out}
            last_seen_store.leave(
                gaps_df.filter(~has_resumed).withColumns(state_cols), batch_id
            )

    heartbeat_stream_df = feed.filter(F.col("site").isNotNull()).select(
        "site", "received_at"
    )
    query = for_each_batch(
        heartbeat_stream_df, process_batch, output_dir, "alerts", every
    )
    return StreamingJob((query,), alerts.read)


def _find_silence_gaps(heartbeats_df: DataFrame, timeout_us: int) -> DataFrame:
    """Return each site's heartbeat gaps longer than ``timeout_us``, plus its trailing open gap.

    No such gap fits inside a time bucket of that width, so only the first and last heartbeat of
    each bucket need to be sorted.
    """
    next_heartbeat = F.lead("first_sign").over(
        Window.partitionBy("site").orderBy("first_sign")
    )
    exceeds_timeout = micros_between("silent_since", "resumed_at") > timeout_us
    return (
        heartbeats_df.groupBy("site", bucket_start_time("received_at", timeout_us))
        .agg(
            F.min("received_at").alias("first_sign"),
            F.max("received_at").alias("silent_since"),
            F.max("alerted").alias("alerted"),
        )
        .select("site", "silent_since", next_heartbeat.alias("resumed_at"), "alerted")
        .filter(F.col("resumed_at").isNull() | exceeds_timeout)
        .withColumn("silent_s", seconds_between("silent_since", "resumed_at"))
    )
