"""Commands that update stored Parquet tables. Each is safe to rerun after an interruption."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dinwatch.cli.options import (
    AddParser,
    add_command,
    add_rule_options,
    rules_from_options,
)
from dinwatch.jobs.clean_store import publish_clean
from dinwatch.jobs.daily_metrics_store import DailyMetricsStore
from dinwatch.jobs.event_store import EventStore
from dinwatch.jobs.reading_store import ReadingStore
from dinwatch.operators.grid import clean_readings
from dinwatch.sources.tables import SCHEMAS


def register(add_parser: AddParser) -> None:
    """Register the store commands."""
    parser = add_command(add_parser, "publish", _publish, "readings", "store_dir")
    parser.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="replace only these"
    )
    add_rule_options(parser)

    _add_load_no_argument(
        add_command(add_parser, "load-daily", _load_daily, "readings", "store_dir")
    )
    _add_load_no_argument(
        add_command(
            add_parser, "load-readings", _load_readings, "readings", "store_dir"
        )
    )
    _add_load_no_argument(
        add_command(
            add_parser, "correct", _apply_corrections, "corrections", "store_dir"
        )
    )


def _add_load_no_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "load_no", type=int, help="a higher number for each new load of a store"
    )


def _publish(spark: SparkSession, options: Namespace) -> dict:
    """Clean readings and write them to a table partitioned by date."""
    readings_df = spark.read.schema(SCHEMAS["readings"]).parquet(options.readings)
    publish_clean(
        clean_readings(readings_df, rules_from_options(options)),
        options.store_dir,
        options.dates,
    )
    return {"saved": [options.store_dir]}


def _load_daily(spark: SparkSession, options: Namespace) -> dict:
    """Update daily metrics for the sites and dates affected by a batch of readings."""
    store = DailyMetricsStore(spark, options.store_dir)
    store.load(
        spark.read.schema(SCHEMAS["readings"]).parquet(options.readings),
        options.load_no,
    )
    return {"finished_loads": store.finished_loads()}


def _load_readings(spark: SparkSession, options: Namespace) -> dict:
    """Load readings into the reading store and refresh events for the affected sites."""
    readings_df = spark.read.schema(SCHEMAS["readings"]).parquet(options.readings)
    ReadingStore(spark, options.store_dir).add_readings(readings_df, options.load_no)
    return _refresh_events(spark, options, readings_df)


def _apply_corrections(spark: SparkSession, options: Namespace) -> dict:
    """Merge corrections into the reading store and refresh events for the affected sites."""
    corrections_df = spark.read.schema(SCHEMAS["corrections"]).parquet(
        options.corrections
    )
    ReadingStore(spark, options.store_dir).merge_corrections(
        corrections_df, options.load_no
    )
    return _refresh_events(spark, options, corrections_df)


def _refresh_events(spark: SparkSession, options: Namespace, loaded: DataFrame) -> dict:
    current_df = ReadingStore(spark, options.store_dir).read()
    changes_df = EventStore(spark, options.store_dir).refresh(
        current_df, loaded, options.load_no
    )
    return {"events": dict(changes_df.groupBy("change_kind").count().collect())}
