"""Adaptive event detection on the streaming feed.

Each micro-batch runs the batch detector over its new rows and the recent rows buffered by the
previous batch, so streaming and batch detection produce the same events by construction.

A run closes one grid step after its end and is written by the batch whose watermark passes that
step. See ``dinwatch.streaming.horizon`` for how the watermark is defined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, DetectorSettings
from dinwatch.functions.times import Width, to_micros
from dinwatch.operators.detection import EVENT_SCHEMA, events_on_grid, run_duration
from dinwatch.operators.grid import Grid
from dinwatch.plans.actions import run_concurrently
from dinwatch.plans.lineage import staged
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.feed import MAX_DELAY, REJECTED_ARRIVAL_SCHEMA
from dinwatch.streaming.horizon import (
    WatermarkedBatch,
    ReadingBuffer,
    timestamp_literal,
)
from dinwatch.streaming.running import (
    BATCHES_PER_LARGE_COMPACTION,
    StreamingJob,
    for_each_batch,
)


def start_event_detection(
    feed: DataFrame,
    output_dir: str,
    max_delay: Width = MAX_DELAY,
    rules: CleaningRules = CleaningRules(),
    settings: DetectorSettings = DetectorSettings(),
    every: str | None = None,
) -> StreamingJob:
    """Start a job that writes each event once it is final and quarantines early or late rows."""
    spark = feed.sparkSession
    table_options = {"compact_every": BATCHES_PER_LARGE_COMPACTION}
    events_table = IncrementalTable(
        spark, join_path(output_dir, "events"), EVENT_SCHEMA, **table_options
    )
    rejected_table = IncrementalTable(
        spark,
        join_path(output_dir, "untimely"),
        REJECTED_ARRIVAL_SCHEMA,
        **table_options,
    )
    state = ReadingBuffer(join_path(output_dir, "state"), max_delay, rules)
    processor = _EventBatchProcessor(events_table, rejected_table, state, settings)
    query = for_each_batch(feed, processor.process, output_dir, "events", every)
    return StreamingJob((query,), events_table.read, rejected_table.read)


@dataclass(frozen=True)
class _EventBatchProcessor:
    """Runs event detection on each micro-batch."""

    events: IncrementalTable
    untimely: IncrementalTable
    state: ReadingBuffer
    settings: DetectorSettings

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with self.state.tallied(batch_df, batch_no) as (micro_batch, hourly_stats):
            self._detect(micro_batch, hourly_stats)

    def _detect(self, micro_batch: WatermarkedBatch, hourly_stats: DataFrame) -> None:
        """Write events that close between the old and new watermarks, and update the state."""
        readings = micro_batch.readings
        previous_watermark = micro_batch.old_horizon
        watermark = micro_batch.horizon
        grid = Grid.over(readings, self.state.rules, tally=hourly_stats)
        closes_at = to_micros("end_time") + grid.step
        is_open = closes_at >= watermark
        is_event = run_duration() >= self.settings.min_duration_min
        all_runs = events_on_grid(grid, replace(self.settings, min_duration_min=0))
        pending_runs = all_runs.filter(closes_at >= previous_watermark).filter(
            is_open | is_event
        )
        min_open_start = F.min(F.when(is_open, to_micros("start_time")))
        observation = Observation()
        pending_since = F.least(min_open_start, F.lit(watermark)).alias("since")
        with staged(pending_runs.observe(observation, pending_since)) as runs:
            retention_cutoff = (
                observation.get["since"] - self.settings.window * grid.step
            )
            run_concurrently(
                runs.sparkSession,
                lambda: self.events.add_load(
                    runs.filter(~is_open), micro_batch.batch_no
                ),
                lambda: self._save_leftovers(
                    micro_batch, hourly_stats, retention_cutoff
                ),
            )

    def _save_leftovers(
        self,
        micro_batch: WatermarkedBatch,
        hourly_stats: DataFrame,
        retention_cutoff: int,
    ) -> None:
        """Quarantine early or late rows and buffer recent readings, scanning the batch once."""
        should_save = micro_batch.fault.isNotNull() | (
            F.col("ts") >= timestamp_literal(retention_cutoff)
        )
        with staged(micro_batch.batch.filter(should_save)) as filtered_df:
            filtered_batch = replace(micro_batch, batch=filtered_df)
            run_concurrently(
                filtered_df.sparkSession,
                lambda: self.untimely.add_load(
                    filtered_batch.untimely, filtered_batch.batch_no
                ),
                lambda: filtered_batch.keep(
                    _get_readings_since(
                        filtered_batch.readings, hourly_stats, retention_cutoff
                    )
                ),
            )


def _get_readings_since(
    readings: DataFrame, hourly_stats: DataFrame, cutoff_micros: int
) -> DataFrame:
    """Return readings from the cutoff on, plus a null reading at each older site's grid start."""
    is_recent = F.col("ts") >= timestamp_literal(cutoff_micros)
    grid_starts = (
        hourly_stats.groupBy("site").agg(F.min("ts").alias("ts")).filter(~is_recent)
    )
    return readings.filter(is_recent).unionByName(grid_starts, allowMissingColumns=True)
