"""Determine which time ranges need event re-detection after corrections.

A corrected reading only affects the rows whose window frame contains it, and so only the runs that
touch those rows. Any other run is unchanged: either part of a known event, or too short to be one.
This bounds the data to reprocess. The exception is a correction at or before a site's first
reading, which may shift the grid origin and therefore affects the whole site.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, DetectorSettings
from dinwatch.functions.times import (
    MINUTE,
    bucket_start_micros,
    floor_to_multiple,
    to_micros,
    duration_to_micros,
)
from dinwatch.plans.intervals import explode_range
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.lookups import broadcast_if_small

CELL_STEPS = 60


@dataclass(frozen=True)
class CorrectionScope:
    """The time buckets (``cells``) affected by corrections, and each affected site's first cell.

    Both DataFrames have a ``site`` and a ``cell`` start time. Durations are in microseconds.
    """

    cells: DataFrame
    first_cells: DataFrame
    width: int
    margin: int

    @classmethod
    def of(
        cls,
        corrections: DataFrame,
        corrected: DataFrame,
        rules: CleaningRules,
        settings: DetectorSettings,
    ) -> CorrectionScope:
        """Compute the scope of the sites and times in ``corrections`` in the corrected readings."""
        step = duration_to_micros(rules.step)
        width = CELL_STEPS * step
        frame_width = settings.window * step
        correction_ticks = corrections.select(
            "site", to_micros("ts").alias("tick")
        ).dropna()
        tick, time = F.col("tick"), to_micros("ts")
        correction_bounds = correction_ticks.groupBy("site").agg(
            F.min(tick).alias("from"), F.max(tick).alias("to")
        )
        reading_bounds = corrected.groupBy("site").agg(
            F.min(time).alias("first"), F.max(time).alias("last")
        )
        sites = checkpoint(correction_bounds.join(reading_bounds, "site", "left"))

        is_grid_unchanged = F.coalesce(F.col("from") > F.col("first"), F.lit(False))
        full_site_cells = _explode_cells(
            sites.filter(~is_grid_unchanged),
            F.col("from"),
            F.greatest("to", "last"),
            width,
        )
        nearby_cells = _explode_cells(
            correction_ticks, tick - step, tick + frame_width, width
        )
        return cls(
            checkpoint(nearby_cells.union(full_site_cells).distinct()),
            sites.select("site", floor_to_multiple("first", width).alias("cell")),
            width,
            frame_width + step + math.ceil(max(settings.min_duration_min, 0) * MINUTE),
        )

    def events_within(self, events: DataFrame) -> DataFrame:
        """Return the events that overlap an affected cell."""
        first_cell, last_cell = (
            bucket_start_micros(bound, self.width)
            for bound in ("start_time", "end_time")
        )
        event_cells = explode_range(events, first_cell, last_cell, self.width, "cell")
        return (
            event_cells.join(self.cells, ["site", "cell"], "left_semi")
            .drop("cell")
            .distinct()
        )

    def readings_to_redo(
        self, corrected: DataFrame, old_events: DataFrame
    ) -> DataFrame:
        """Return the readings needed for re-detection, given the existing events in scope.

        Each site's first cell is included because its first reading sets the grid origin.
        """
        cell, margin = F.col("cell"), self.margin
        start = to_micros("start_time")
        end = to_micros("end_time")
        required_cells = (
            _explode_cells(
                self.cells, cell - margin, cell + self.width + margin, self.width
            )
            .union(_explode_cells(old_events, start - margin, end + margin, self.width))
            .union(self.first_cells)
        )
        # Hash collisions are safe: they only cause extra readings to be reprocessed.
        required_hashes = broadcast_if_small(
            required_cells.select(F.xxhash64("site", "cell").alias("_needed"))
        )
        cell_hash = F.xxhash64("site", bucket_start_micros("ts", self.width))
        return corrected.join(
            required_hashes, cell_hash == F.col("_needed"), "left_semi"
        )


def _explode_cells(
    rows: DataFrame, start: Column, end: Column, width: int
) -> DataFrame:
    return explode_range(
        rows, floor_to_multiple(start, width), end, width, "cell"
    ).select("site", "cell")
