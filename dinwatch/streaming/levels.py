"""Streaming noise level metrics over event-time windows. Each window is written once, when final."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import HOUR, Width, format_interval, duration_to_micros
from dinwatch.operators.metrics import metric_aggregates
from dinwatch.operators.screening import deduplicate_readings
from dinwatch.plans.actions import run_concurrently
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.feed import MAX_DELAY, REJECTED_ARRIVAL_SCHEMA
from dinwatch.streaming.horizon import (
    WatermarkedBatch,
    ReadingBuffer,
    timestamp_literal,
)
from dinwatch.streaming.running import StreamingJob, for_each_batch

_HOURLY_SCHEMA = (
    "ts timestamp_ntz, laeq_mean double, laeq_p95 double, lamax_max double, n_samples bigint, "
    "site string"
)
_SLIDING_SCHEMA = (
    "site string, window_start timestamp_ntz, n_samples bigint, laeq_peak double, "
    "laeq_mean double, laeq_std double"
)


def start_hourly_metrics(
    feed: DataFrame,
    output_dir: str,
    max_delay: Width = MAX_DELAY,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingJob:
    """Write hourly metrics per site and quarantine rows that arrive early or late."""
    spark = feed.sparkSession
    metrics = IncrementalTable(
        spark, join_path(output_dir, "hourly_metrics"), _HOURLY_SCHEMA
    )
    quarantine = IncrementalTable(
        spark, join_path(output_dir, "untimely"), REJECTED_ARRIVAL_SCHEMA
    )
    level_cols = ("laeq_db", "lamax_db")
    buffer = ReadingBuffer(
        join_path(output_dir, "hourly_state"), max_delay, rules, level_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarked = buffer.advance(batch_df, batch_id)
        hourly_df = _aggregate_closed_windows(
            watermarked, HOUR, HOUR, "ts", *metric_aggregates()
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: metrics.add_load(hourly_df, batch_id),
            lambda: quarantine.add_load(watermarked.untimely, batch_id),
            lambda: watermarked.keep(_get_open_window_readings(watermarked, HOUR)),
        )

    query = for_each_batch(feed, process_batch, output_dir, "hourly_metrics", every)
    return StreamingJob((query,), metrics.read, quarantine.read)


def start_sliding_levels(
    feed: DataFrame,
    output_dir: str,
    width: Width = "15min",
    slide: Width = "5min",
    min_samples: int = 5,
    max_delay: Width = MAX_DELAY,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingJob:
    """Write each site's peak, mean and standard deviation over windows starting every ``slide``."""
    table = IncrementalTable(
        feed.sparkSession, join_path(output_dir, "sliding_levels"), _SLIDING_SCHEMA
    )
    buffer = ReadingBuffer(join_path(output_dir, "sliding_state"), max_delay, rules)
    width_us = duration_to_micros(width)
    slide_us = duration_to_micros(slide)
    if slide_us > width_us:
        raise ValueError(
            f"the slide {slide!r} must not be longer than the width {width!r}"
        )
    has_min_samples = F.count("laeq_db") >= min_samples
    # Merging partial aggregates can leave a rounding error in the stddev when all levels are equal.
    is_constant = (F.count("laeq_db") > 1) & (F.min("laeq_db") == F.max("laeq_db"))
    stddev = F.when(is_constant, 0.0).otherwise(F.stddev_samp("laeq_db"))
    aggregates = (
        F.count("laeq_db").alias("n_samples"),
        F.max("laeq_db").alias("laeq_peak"),
        F.when(has_min_samples, F.avg("laeq_db")).alias("laeq_mean"),
        F.when(has_min_samples, stddev).alias("laeq_std"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarked = buffer.advance(batch_df, batch_id)
        windows_df = _aggregate_closed_windows(
            watermarked, width_us, slide_us, "window_start", *aggregates
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.add_load(windows_df.filter(F.col("n_samples") > 0), batch_id),
            lambda: watermarked.keep(_get_open_window_readings(watermarked, width_us)),
        )

    query = for_each_batch(feed, process_batch, output_dir, "sliding_levels", every)
    return StreamingJob((query,), table.read)


def _aggregate_closed_windows(
    batch: WatermarkedBatch,
    width_us: int,
    slide_us: int,
    start_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by site the windows this batch's watermark closes, with starts in ``start_col``."""
    finalized_df = deduplicate_readings(
        batch.readings.filter(F.col("ts") < timestamp_literal(batch.horizon))
    )
    end = F.col("window.end")
    return (
        finalized_df.groupBy(
            F.window("ts", format_interval(width_us), format_interval(slide_us)), "site"
        )
        .agg(*aggregates)
        .filter(
            (end > timestamp_literal(batch.old_horizon))
            & (end <= timestamp_literal(batch.horizon))
        )
        .withColumn(start_col, F.col("window.start"))
    )


def _get_open_window_readings(batch: WatermarkedBatch, width_us: int) -> DataFrame:
    """Return the readings that may belong to a window ending after the watermark."""
    return batch.readings.filter(
        F.col("ts") > timestamp_literal(batch.horizon - width_us)
    )
