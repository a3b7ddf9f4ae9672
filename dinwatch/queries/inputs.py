"""Shared views of the readings table, used as inputs by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators.detection import events_on_grid
from dinwatch.operators.grid import Grid, clean_grid
from dinwatch.operators.screening import current_readings, usable_readings
from dinwatch.plans.percentiles import is_low_cardinality
from dinwatch.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings table."""
    return read_table(spark, data_dir, "readings")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per site and timestamp, with the flag and range rules applied."""
    return current_readings(raw(spark, data_dir), sliced=True)


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current readings that have a non-null level."""
    return usable_readings(raw(spark, data_dir), sliced=True)


def grid(spark: SparkSession, data_dir: str) -> Grid:
    """Return the current readings aligned to each site's one-minute grid."""
    return clean_grid(raw(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events on the grid with the default detector settings."""
    return events_on_grid(grid(spark, data_dir))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site dimension table."""
    return read_table(spark, data_dir, "sites")


def has_low_cardinality_levels(spark: SparkSession, data_dir: str) -> bool:
    """Check whether the distinct raw levels are few enough to fit in one task's memory."""
    return is_low_cardinality(raw(spark, data_dir), "laeq_db")
