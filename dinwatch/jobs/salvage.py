"""Clean a malformed raw CSV and record the outcome of every line for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns
from dinwatch.jobs.raw_lines import (
    VERSION,
    build_clean_grid,
    read_lines,
    rejected_lines,
)
from dinwatch.operators.grid import clean_table
from dinwatch.plans.lineage import cached, staged
from dinwatch.sources.csv_files import write_csv
from dinwatch.sources.folders import join_path

OUTCOMES = (
    *("UNCLOSED_QUOTE", "EXTRA_FIELDS", "BAD_TIME", "NO_SITE"),
    *("SUPERSEDED", "OFF_GRID", "KEPT"),
)


def salvage_file(
    spark: SparkSession,
    raw_csv: str,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
    fail_on_damage: bool = False,
) -> dict[str, int]:
    """Clean a raw CSV into a new directory and return the line count per outcome.

    Writes the CSV tables ``clean`` and ``quarantine``, and the Parquet table ``outcomes``. The
    latter has one row per input line: its line number (from the version column), the first of
    ``OUTCOMES`` that applies, and the clean row's site, time and levels if the line was kept.
    """
    lines = read_lines(spark, raw_csv, rules, columns, fail_on_damage=fail_on_damage)
    if VERSION not in lines.columns:
        raise ValueError(
            f"{raw_csv} lacks the column {columns.version}, which numbers its lines"
        )
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    outcomes_dir = join_path(output_dir, "outcomes")
    with (
        staged(lines) as lines,
        cached(
            clean_table(build_clean_grid(lines, rules, columns), ordered=True)
        ) as clean,
    ):
        write_csv(clean.drop(VERSION), join_path(output_dir, "clean"))
        write_csv(rejected_lines(lines), join_path(output_dir, "quarantine"))
        with staged(_get_latest_versions(lines, clean, columns)) as latest:
            _classify_line_outcomes(lines, latest, columns).write.parquet(outcomes_dir)
    return spark.read.parquet(outcomes_dir).agg(*counts).first().asDict()


def _get_latest_versions(
    lines: DataFrame, clean: DataFrame, columns: Columns
) -> DataFrame:
    """Return the ``latest`` version per site and time, with the clean row if it is on the grid."""
    keys = [columns.site, columns.time]
    accepted = lines.filter(F.col("reject_reason").isNull())
    on_grid = clean.select(
        *keys, F.struct(*keys, columns.level, columns.maximum).alias("kept")
    )
    return (
        accepted.groupBy(*keys)
        .agg(F.max(VERSION).alias("latest"))
        .join(on_grid, keys, "left")
    )


def _classify_line_outcomes(
    lines: DataFrame, latest: DataFrame, columns: Columns
) -> DataFrame:
    keys = [columns.site, columns.time]
    line_no = F.col(columns.version).try_cast("bigint").alias(columns.version)
    line_status = lines.select(
        *keys, line_no, VERSION, F.col("reject_reason").alias("outcome")
    )
    outcome = (
        F.when(F.col(VERSION) < F.col("latest"), "SUPERSEDED")
        .when(F.col("kept").isNull(), "OFF_GRID")
        .otherwise("KEPT")
    )
    accepted = (
        line_status.filter(F.col("outcome").isNull())
        .join(latest, keys)
        .withColumns(
            {"outcome": outcome, "kept": F.when(outcome == "KEPT", F.col("kept"))}
        )
        .select(columns.version, "outcome", "kept.*")
    )
    rejected = line_status.filter(F.col("outcome").isNotNull()).select(
        columns.version, "outcome"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
