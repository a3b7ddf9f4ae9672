"""Streaming job commands. A job resumes when restarted with the same output directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dinwatch.cli.options import (
    AddParser,
    add_command,
    add_detector_options,
    add_option,
    settings_from_options,
)
from dinwatch.sources.tables import read_table
from dinwatch.streaming.events import start_event_detection
from dinwatch.streaming.feed import MAX_DELAY, read_feed
from dinwatch.streaming.levels import start_hourly_metrics, start_sliding_levels
from dinwatch.streaming.limits import start_limit_episodes
from dinwatch.streaming.running import StreamingJob
from dinwatch.streaming.silence import start_silence_alerts
from dinwatch.streaming.status import start_site_status
from dinwatch.streaming.uploads import start_upload_ingest


def register(add_parser: AddParser) -> None:
    """Register the streaming commands."""
    dir_args = ("feed_dir", "output_dir")
    hourly = add_command(add_parser, "live-hourly", _stream_hourly_metrics, *dir_args)
    sliding = add_command(add_parser, "live-sliding", _stream_sliding_levels, *dir_args)
    events = add_command(add_parser, "live-events", _stream_events, *dir_args)
    limits = add_command(
        add_parser, "live-limits", _stream_limit_exceedances, *dir_args, "data_dir"
    )
    silence = add_command(
        add_parser, "live-silence", _stream_inactivity_alerts, *dir_args
    )
    status = add_command(add_parser, "live-status", _stream_site_status, *dir_args)
    uploads = add_command(
        add_parser, "live-uploads", _stream_uploads, "upload_dir", "output_dir"
    )

    for parser in (hourly, sliding, events, limits, silence, status, uploads):
        _add_trigger_options(parser)
    for parser in (hourly, sliding, events, limits):
        add_option(
            parser, "--max-delay", MAX_DELAY, "how long to wait for a delayed reading"
        )
    add_detector_options(events)
    add_option(silence, "--patience", "15min", "the longest silence without an alert")


def _add_trigger_options(parser: ArgumentParser) -> None:
    help_text = "keep running with a batch this often, such as '1 minute'; else catch up and end"
    parser.add_argument("--every", help=help_text)
    add_option(parser, "--files-per-batch", 1000, "the most new files in one batch")


def _stream_hourly_metrics(spark: SparkSession, options: Namespace) -> dict:
    """Write hourly metrics per site from the feed as each window is finalized."""
    return _run(start_hourly_metrics, spark, options, max_delay=options.max_delay)


def _stream_sliding_levels(spark: SparkSession, options: Namespace) -> dict:
    """Write each site's level from the feed over a 15-minute window sliding every 5 minutes."""
    return _run(start_sliding_levels, spark, options, max_delay=options.max_delay)


def _stream_events(spark: SparkSession, options: Namespace) -> dict:
    """Detect and write events from the feed, with the same results as the batch detector."""
    job_kwargs = {
        "max_delay": options.max_delay,
        "settings": settings_from_options(options),
    }
    return _run(start_event_detection, spark, options, **job_kwargs)


def _stream_limit_exceedances(spark: SparkSession, options: Namespace) -> dict:
    """Write episodes that exceed the fixed limits from sites and area_settings in data_dir."""
    tables = [
        read_table(spark, options.data_dir, name) for name in ("sites", "area_settings")
    ]
    return _run(
        start_limit_episodes, spark, options, *tables, max_delay=options.max_delay
    )


def _stream_inactivity_alerts(spark: SparkSession, options: Namespace) -> dict:
    """Write an alert when a meter stops reporting, and close it when the meter resumes."""
    return _run(start_silence_alerts, spark, options, patience=options.patience)


def _stream_site_status(spark: SparkSession, options: Namespace) -> dict:
    """Maintain a table of each site's latest reading and last-seen time."""
    return _run(start_site_status, spark, options)


def _stream_uploads(spark: SparkSession, options: Namespace) -> dict:
    """Upsert readings from CSV files as they arrive in the upload directory."""
    dirs = (options.upload_dir, options.output_dir)
    start_upload_ingest(
        spark, *dirs, options.files_per_batch, every=options.every
    ).wait()
    return {"saved": [options.output_dir]}


def _run(
    start: Callable[..., StreamingJob],
    spark: SparkSession,
    options: Namespace,
    *tables: DataFrame,
    **tuning: object,
) -> dict:
    feed_df = read_feed(spark, options.feed_dir, options.files_per_batch)
    start(feed_df, *tables, options.output_dir, every=options.every, **tuning).wait()
    return {"saved": [options.output_dir]}
