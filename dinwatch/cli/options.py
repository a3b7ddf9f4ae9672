"""Shared CLI options and helpers that convert them to config objects."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from dinwatch.config import METER_COLUMNS, CleaningRules, Columns, DetectorSettings

Command = Callable[[SparkSession, Namespace], dict]
AddParser = Callable[..., ArgumentParser]


def add_command(
    add_parser: AddParser, name: str, command: Command, *paths: str
) -> ArgumentParser:
    """Add a subcommand with positional path arguments, using its docstring as the help text."""
    parser = add_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    for path in paths:
        parser.add_argument(path)
    return parser


def add_option(
    parser: ArgumentParser, flag: str, default: object, description: str
) -> None:
    """Add an option whose type is inferred from its default value."""
    help_text = f"{description} (default: {default})"
    parser.add_argument(flag, type=type(default), default=default, help=help_text)


def add_column_options(parser: ArgumentParser) -> None:
    """Add options for the CSV column names; see ``columns_from_options``."""
    for role, name in asdict(METER_COLUMNS).items():
        add_option(parser, f"--{role}-column", name, f"header of the {role} column")


def add_rule_options(parser: ArgumentParser) -> None:
    """Add options for the cleaning rules; see ``rules_from_options``."""
    rules = CleaningRules()
    add_option(parser, "--laeq-min", rules.laeq_min, "lowest valid level in dB")
    add_option(parser, "--laeq-max", rules.laeq_max, "highest valid level in dB")
    add_option(
        parser, "--lamax-min", rules.lamax_min, "lowest valid maximum level in dB"
    )
    add_option(
        parser, "--lamax-max", rules.lamax_max, "highest valid maximum level in dB"
    )
    add_option(
        parser,
        "--outlier-strategy",
        rules.outlier_strategy,
        "nan to blank, clip to clamp",
    )
    add_option(parser, "--step", rules.step, "grid step, such as 30s or 5min")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a repeated site and time"
    )
    format_group = parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--time-format", help="Spark datetime pattern, if times are not ISO 8601"
    )
    format_group.add_argument(
        "--date-formats",
        nargs="+",
        dest="time_format",
        metavar="FORMAT",
        help="accept times with any of these dates, such as YYYY/MM/DD, and with UTC offsets",
    )


def add_raw_file_options(parser: ArgumentParser) -> None:
    """Add options for reading a raw CSV."""
    parser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )


def add_window_option(parser: ArgumentParser) -> None:
    """Add the rolling window size option."""
    add_option(parser, "--window", DetectorSettings.window, "rows in the rolling frame")


def add_detector_options(parser: ArgumentParser) -> None:
    """Add options for the event detector; see ``settings_from_options``."""
    settings = DetectorSettings()
    add_window_option(parser)
    add_option(
        parser, "--k-sigma", settings.k_sigma, "deviations from mean to threshold"
    )
    add_option(
        parser, "--min-duration-min", float(settings.min_duration_min), "shortest event"
    )


def columns_from_options(options: Namespace) -> Columns:
    """Build the column name config from parsed options."""
    return Columns(
        *(getattr(options, f"{field.name}_column") for field in fields(Columns))
    )


def rules_from_options(options: Namespace) -> CleaningRules:
    """Build the cleaning rules from parsed options."""
    return CleaningRules(
        *(getattr(options, field.name) for field in fields(CleaningRules))
    )


def settings_from_options(options: Namespace) -> DetectorSettings:
    """Build the detector settings from parsed options."""
    return DetectorSettings(
        *(getattr(options, field.name) for field in fields(DetectorSettings))
    )
