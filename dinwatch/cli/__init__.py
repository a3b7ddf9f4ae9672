"""Command-line interface. Every command prints a single-line JSON report."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dinwatch.cli import live, queries, stages, stores
from dinwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = ArgumentParser(
        prog="dinwatch", description="Sound-level time series on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (stages, stores, live, queries):
        module.register(subparsers.add_parser)

    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    print(json.dumps(options.command(spark, options)))
