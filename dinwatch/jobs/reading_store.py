"""Table of current readings, maintained by upserting new readings and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators.corrections import (
    VERSION_SCHEMA,
    corrections_to_versions,
    readings_to_versions,
    rejected_corrections,
    drop_tombstones,
    winning_versions,
)
from dinwatch.operators.screening import deduplicate_readings, parse_readings
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.sources.tables import SCHEMAS


class ReadingStore:
    """Readings keyed by site and time. Loads may arrive in any order but need unique numbers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = IncrementalTable(
            spark,
            join_path(path, "readings"),
            VERSION_SCHEMA,
            ("ts", "site"),
            winning_versions,
        )
        self.quarantine = IncrementalTable(
            spark,
            join_path(path, "quarantine"),
            SCHEMAS["corrections"] + ", reject_reason string",
        )

    def add_readings(self, readings: DataFrame, load_no: int) -> None:
        """Upsert raw readings. They replace readings with lower ids, but never a correction."""
        latest = deduplicate_readings(parse_readings(readings))
        self.versions.add_load(readings_to_versions(latest), load_no)

    def merge_corrections(self, corrections: DataFrame, load_no: int) -> None:
        """Apply corrections as upserts and deletes, quarantining those without a site or time."""
        self.quarantine.add_load(rejected_corrections(corrections), load_no)
        self.versions.add_load(
            winning_versions(corrections_to_versions(corrections)), load_no
        )

    def read(self) -> DataFrame:
        """Return the current readings with their ``origin``."""
        return drop_tombstones(self.versions.read())
