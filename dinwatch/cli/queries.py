"""Command for running predefined queries. Its help text lists all available queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from dinwatch.cli.options import AddParser, add_command
from dinwatch.queries.catalog import all_queries


def register(add_parser: AddParser) -> None:
    """Register the ``query`` command, with one subcommand per query."""
    subparsers = add_command(add_parser, "query", _run_query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in all_queries().items():
        parser = subparsers.add_parser(
            name, help=query.purpose, description=query.purpose
        )
        parser.set_defaults(query=query)
        parser.add_argument(
            "data_dir", help="the folder that holds readings.parquet and the rest"
        )
        parser.add_argument("output_dir", help="a new folder for the result")


def _run_query(spark: SparkSession, options: Namespace) -> dict:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    options.query.run(spark, options.data_dir).write.parquet(options.output_dir)
    return {"saved": [options.output_dir]}
