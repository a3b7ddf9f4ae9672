"""Commands that run the pipeline from raw CSV to chart tables, end to end or by stage."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import asdict, astuple

from pyspark.sql import SparkSession

from dinwatch.cli.options import (
    AddParser,
    add_column_options,
    add_command,
    add_detector_options,
    add_option,
    add_raw_file_options,
    add_rule_options,
    add_window_option,
    columns_from_options,
    rules_from_options,
    settings_from_options,
)
from dinwatch.config import Columns
from dinwatch.jobs import file_stages
from dinwatch.jobs.all_stages import STAGES, run_all_stages
from dinwatch.jobs.salvage import salvage_file
from dinwatch.operators.grid import clean_readings
from dinwatch.operators.synthetic import SimulationConfig, inject_bursts, inject_faults
from dinwatch.sources.csv_files import write_csv
from dinwatch.sources.tables import SCHEMAS


def register(add_parser: AddParser) -> None:
    """Register the batch pipeline commands."""
    parser = add_command(add_parser, "all", _run_all, "raw_csv", "output_dir")
    parser.add_argument(
        "--start-at", choices=STAGES, default=STAGES[0], help="first stage to run"
    )
    _add_chart_site_option(parser)
    add_raw_file_options(parser)
    add_rule_options(parser)
    add_detector_options(parser)
    add_column_options(parser)

    parser = add_command(add_parser, "clean", _run_clean, "raw_csv", "clean_csv")
    parser.add_argument("--quarantine-csv", help="where to save the rejected rows")
    add_raw_file_options(parser)
    add_rule_options(parser)
    add_column_options(parser)

    parser = add_command(add_parser, "salvage", _run_salvage, "raw_csv", "output_dir")
    parser.add_argument(
        "--fail-on-damage", action="store_true", help="stop at a damaged line"
    )
    add_rule_options(parser)
    add_column_options(parser)

    parser = add_command(
        add_parser, "metrics", _run_metrics, "clean_csv", "rolling_csv", "metrics_csv"
    )
    add_option(
        parser, "--width", "1h", "bucket width, such as 15min, 1h30min, W-MON or 2MS"
    )
    add_window_option(parser)
    add_column_options(parser)

    parser = add_command(add_parser, "events", _run_events, "rolling_csv", "events_csv")
    add_detector_options(parser)
    add_column_options(parser)

    parser = add_command(
        add_parser, "charts", _run_charts, "rolling_csv", "events_csv", "charts_dir"
    )
    _add_chart_site_option(parser)
    add_window_option(parser)
    add_column_options(parser)

    parser = add_command(
        add_parser, "trial", _generate_sample_csv, "readings", "raw_csv"
    )
    add_option(
        parser,
        "--seed",
        SimulationConfig.seed,
        "the same seed gives the same bursts and faults",
    )
    add_rule_options(parser)
    add_column_options(parser)


def _add_chart_site_option(parser: ArgumentParser) -> None:
    add_option(parser, "--chart-site", "P1", "site of the series and the heatmap")


def _run_all(spark: SparkSession, options: Namespace) -> dict:
    """Run every stage from a raw CSV to the chart tables."""
    report = run_all_stages(
        spark,
        options.raw_csv,
        options.output_dir,
        options.chart_site,
        rules_from_options(options),
        settings_from_options(options),
        columns_from_options(options),
        options.start_at,
        options.multiline,
    )
    return asdict(report)


def _run_clean(spark: SparkSession, options: Namespace) -> dict:
    """Clean a raw CSV and resample it to a regular time grid."""
    paths = (options.raw_csv, options.clean_csv)
    rules = rules_from_options(options)
    columns = columns_from_options(options)
    read_args = (options.quarantine_csv, options.multiline)
    return asdict(file_stages.clean_file(spark, *paths, rules, columns, *read_args))


def _run_salvage(spark: SparkSession, options: Namespace) -> dict:
    """Clean a malformed raw CSV with numbered lines, and record the outcome for each line."""
    paths = (options.raw_csv, options.output_dir)
    rules = rules_from_options(options)
    columns = columns_from_options(options)
    return salvage_file(spark, *paths, rules, columns, options.fail_on_damage)


def _run_metrics(spark: SparkSession, options: Namespace) -> dict:
    """Compute and write rolling statistics and metrics from a cleaned CSV."""
    paths = (options.clean_csv, options.rolling_csv, options.metrics_csv)
    file_stages.metrics_files(
        spark, *paths, options.window, options.width, columns_from_options(options)
    )
    return {"saved": paths[1:]}


def _run_events(spark: SparkSession, options: Namespace) -> dict:
    """Detect and write events from a rolling statistics CSV."""
    paths = (options.rolling_csv, options.events_csv)
    settings = settings_from_options(options)
    columns = columns_from_options(options)
    return {
        "n_events": file_stages.detect_events_file(spark, *paths, settings, columns)
    }


def _run_charts(spark: SparkSession, options: Namespace) -> dict:
    """Write the tables for the time series, heatmap and scatter charts."""
    paths = (options.rolling_csv, options.events_csv, options.charts_dir)
    site = options.chart_site
    columns = columns_from_options(options)
    file_stages.chart_tables_files(spark, *paths, site, options.window, columns)
    return {"saved": paths[2:]}


def _generate_sample_csv(spark: SparkSession, options: Namespace) -> dict:
    """Generate a sample raw CSV by cleaning Parquet readings and injecting bursts and faults."""
    readings_df = spark.read.schema(SCHEMAS["readings"]).parquet(options.readings)
    rules = rules_from_options(options)
    columns = columns_from_options(options)
    sim_config = SimulationConfig(seed=options.seed)
    sample_df = inject_faults(
        inject_bursts(clean_readings(readings_df, rules), rules.step, sim_config),
        sim_config,
    )
    output_df = sample_df.select(*astuple(Columns())).toDF(*astuple(columns))
    write_csv(output_df, options.raw_csv, [columns.site, columns.time])
    return {"saved": [options.raw_csv]}
