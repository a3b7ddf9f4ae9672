"""Table of detected events, refreshed incrementally when readings are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, DetectorSettings
from dinwatch.operators.corrections import diff_events
from dinwatch.operators.detection import EVENT_SCHEMA, events_on_grid, run_duration
from dinwatch.operators.grid import Grid
from dinwatch.operators.reach import CorrectionScope
from dinwatch.operators.screening import parse_and_apply_rules
from dinwatch.plans.lineage import checkpoint, staged
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable


class EventStore:
    """Events keyed by site and start time, with a change log. Load numbers must increase."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CleaningRules = CleaningRules(),
        settings: DetectorSettings = DetectorSettings(),
    ) -> None:
        self.rules, self.settings = rules, settings
        self.events = IncrementalTable(
            spark,
            join_path(path, "events"),
            EVENT_SCHEMA,
            ("site", "start_time"),
            compact_every=100,
        )
        self.changes = IncrementalTable(
            spark,
            join_path(path, "changes"),
            "site string, start_time timestamp_ntz, change_kind string, "
            "old_end_time timestamp_ntz, new_end_time timestamp_ntz, old_laeq_peak double, "
            "new_laeq_peak double, old_laeq_mean double, new_laeq_mean double",
        )

    def add_events(self, events: DataFrame, load_no: int) -> None:
        """Store detected events."""
        self.events.add_load(events, load_no)

    def refresh(
        self, corrected: DataFrame, corrections: DataFrame, load_no: int
    ) -> DataFrame:
        """Rerun detection around the ``corrections``, then upsert and return the changes.

        ``corrected`` holds all readings with the corrections applied. Changes are logged before
        they are merged, so a retry returns the same changes.
        """
        self.events.check_in_order(load_no)
        if not self.changes.has_load(load_no):
            self._save_changes(corrected, corrections, load_no)

        changes = self.changes.load(load_no)
        new_cols = {
            name: F.col(f"new_{name}")
            for name in ("end_time", "laeq_peak", "laeq_mean")
        }
        upserts = changes.withColumns(new_cols).withColumn(
            "duration_min", F.floor(run_duration())
        )
        self.events.add_load(upserts, load_no)
        return changes

    def read(self) -> DataFrame:
        """Return the current events, excluding tombstones (rows with a null ``end_time``)."""
        return self.events.read().filter(F.col("end_time").isNotNull())

    def _save_changes(
        self, corrected: DataFrame, corrections: DataFrame, load_no: int
    ) -> None:
        screened = parse_and_apply_rules(corrected, self.rules).drop(
            "lamax_db", "quality_flag"
        )
        scope = CorrectionScope.of(corrections, screened, self.rules, self.settings)
        old_events = checkpoint(scope.events_within(self.read()))
        # Stage the join result, because the grid scans its readings more than once.
        with staged(scope.readings_to_redo(screened, old_events)) as readings:
            new_events = events_on_grid(Grid.over(readings, self.rules), self.settings)
            self.changes.add_load(
                diff_events(old_events, scope.events_within(new_events)), load_no
            )
