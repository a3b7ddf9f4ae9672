"""Streaming alerts for sites that persistently exceed their area's fixed noise limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import (
    Width,
    micros_between,
    bucket_start_time,
    duration_to_micros,
)
from dinwatch.operators.limits import applicable_limit, site_limits
from dinwatch.operators.screening import deduplicate_readings
from dinwatch.plans.actions import run_concurrently
from dinwatch.plans.lineage import staged
from dinwatch.plans.lookups import join_lookup
from dinwatch.plans.runs import Measure, merge_intervals
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.feed import MAX_DELAY
from dinwatch.streaming.horizon import (
    WatermarkedBatch,
    ReadingBuffer,
    timestamp_literal,
)
from dinwatch.streaming.running import BatchStateStore, StreamingJob, for_each_batch

_BREACH_SESSION_SCHEMA = (
    "site string, start_time timestamp_ntz, end_time timestamp_ntz, n_breaches bigint, "
    "laeq_peak double"
)


def start_limit_episodes(
    feed: DataFrame,
    sites: DataFrame,
    area_settings: DataFrame,
    output_dir: str,
    max_pause: Width = "5min",
    min_length: Width = "10min",
    max_delay: Width = MAX_DELAY,
    rules: CleaningRules = CleaningRules(),
    every: str | None = None,
) -> StreamingJob:
    """Write each closed session in which a site repeatedly breached its area's fixed limit.

    Breaches up to ``max_pause`` apart form a session. Sessions shorter than ``min_length`` are
    dropped.
    """
    spark = feed.sparkSession
    table = IncrementalTable(
        spark, join_path(output_dir, "limit_episodes"), _BREACH_SESSION_SCHEMA
    )
    buffer = ReadingBuffer(join_path(output_dir, "limit_state"), max_delay, rules)
    session_store = BatchStateStore(
        spark, join_path(output_dir, "spell_state"), _BREACH_SESSION_SCHEMA
    )
    limits_df = site_limits(sites, area_settings)
    max_gap_us = duration_to_micros(max_pause)
    meets_min_length = micros_between("start_time", "end_time") >= duration_to_micros(
        min_length
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarked = buffer.advance(batch_df, batch_id)
        pending_df = watermarked.readings.filter(
            F.col("ts") >= timestamp_literal(watermarked.horizon)
        )
        all_sessions_df = _sessionize_breaches(
            _get_finalized_breaches(watermarked, limits_df),
            session_store.take(batch_id),
            max_gap_us,
        )
        is_open = F.col("end_time") >= timestamp_literal(
            watermarked.horizon - max_gap_us
        )
        with staged(all_sessions_df.filter(is_open | meets_min_length)) as sessions_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: table.add_load(sessions_df.filter(~is_open), batch_id),
                lambda: session_store.leave(sessions_df.filter(is_open), batch_id),
                lambda: watermarked.keep(pending_df),
            )

    query = for_each_batch(feed, process_batch, output_dir, "limit_episodes", every)
    return StreamingJob((query,), table.read)


def _get_finalized_breaches(batch: WatermarkedBatch, limits_df: DataFrame) -> DataFrame:
    """Return the deduplicated readings before the watermark that exceed their limit."""
    finalized_df = deduplicate_readings(
        batch.readings.filter(F.col("ts") < timestamp_literal(batch.horizon))
    )
    with_limits_df = join_lookup(finalized_df, limits_df, "site", spread_by="ts")
    return with_limits_df.filter(F.col("laeq_db") > applicable_limit("ts"))


def _sessionize_breaches(
    breaches_df: DataFrame, open_sessions_df: DataFrame, max_gap_us: int
) -> DataFrame:
    """Merge breaches and existing open sessions that are at most ``max_gap_us`` apart.

    Breaches in one time bucket of that width always share a session, so they are pre-aggregated.
    """
    buckets_df = breaches_df.groupBy("site", bucket_start_time("ts", max_gap_us)).agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count("*").alias("n_breaches"),
        F.max("laeq_db").alias("laeq_peak"),
    )
    new_intervals_df = buckets_df.select(
        *open_sessions_df.columns, F.col("start_time").alias("_since")
    )
    # An open session can be arbitrarily long, so anchor it at its end, where new breaches extend it.
    intervals_df = new_intervals_df.union(
        open_sessions_df.withColumn("_since", F.col("end_time"))
    )
    agg_funcs = {
        "start_time": F.min,
        "end_time": F.max,
        "n_breaches": F.sum,
        "laeq_peak": F.max,
    }
    measures = {
        name: Measure(agg_func, F.col(name)) for name, agg_func in agg_funcs.items()
    }
    return merge_intervals(
        intervals_df, ["site"], "_since", "end_time", max_gap_us, measures
    )
