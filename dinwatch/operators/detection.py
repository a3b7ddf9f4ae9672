"""Adaptive-threshold event detection.

An exceedance is a row whose level is above the rolling mean plus ``k_sigma`` rolling standard
deviations. An event is a run of consecutive exceedances that lasts at least the minimum duration.
A run's duration is the minutes from its first to its last row plus 1, regardless of the sampling
interval.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns, DetectorSettings
from dinwatch.functions.levels import exceeds_threshold, is_finite
from dinwatch.functions.names import column
from dinwatch.functions.times import MINUTE, Width, micros_between
from dinwatch.operators.grid import Grid
from dinwatch.plans.blocks import BLOCK, BlockedSeries, block_series
from dinwatch.plans.frames import with_frame_stats
from dinwatch.plans.runs import Measure, collapse_runs
from dinwatch.plans.slices import (
    propagate_across_slices,
    preceding_frame,
    cumulative_frame,
)

EVENT_SCHEMA = (
    "site string, start_time timestamp_ntz, end_time timestamp_ntz, duration_min bigint, "
    "laeq_peak double, laeq_mean double"
)


def run_duration() -> Column:
    """Return a run's duration in fractional minutes from its ``start_time`` and ``end_time``."""
    return micros_between("start_time", "end_time") / MINUTE + 1


def flag_exceedances(
    df: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
    statistics: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``threshold_db`` and ``exceeds`` to a DataFrame that has rolling statistics.

    ``statistics`` names the mean and standard deviation columns if they do not come from
    ``add_rolling_stats``. A row with a null level or statistic is never an exceedance.
    """
    mean, std = map(column, statistics or columns.rolling(settings.window))
    threshold = mean + std * settings.k_sigma
    return df.withColumns(
        {
            "threshold_db": threshold,
            "exceeds": exceeds_threshold(columns.level, threshold),
        }
    )


def label_runs(
    flagged: DataFrame, columns: Columns = Columns(), step: Width | None = None
) -> DataFrame:
    """Add ``run_no``, which numbers each site's runs of equal ``exceeds`` values from 1."""
    series = block_series(flagged, columns.site, [columns.time], step, before=1)
    return _number_runs(series, columns).select(*map(column, flagged.columns), "run_no")


def summarize_runs(
    flagged: DataFrame,
    min_duration_min: float = 3,
    columns: Columns = Columns(),
    step: Width | None = None,
) -> DataFrame:
    """Return one event per run of exceedances lasting at least ``min_duration_min``.

    Pass ``step`` if the data is on a regular grid, so that only the exceedances are shuffled.
    """
    projected = flagged.select(columns.site, columns.time, columns.level, "exceeds")
    series = block_series(projected, columns.site, [columns.time], step)
    return collapse_events(series, min_duration_min, columns)


def detect_events(
    df: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
    step: Width | None = None,
    statistics: tuple[str, str] | None = None,
) -> DataFrame:
    """Detect events in a DataFrame that already has rolling statistics."""
    flagged = flag_exceedances(df, settings, columns, statistics)
    return summarize_runs(flagged, settings.min_duration_min, columns, step)


def events_on_grid(
    grid: Grid, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Detect events on a cleaned grid.

    Window frames and runs share one shuffle, and no gap rows are generated.
    """
    series = with_exceedances(grid.present(before=settings.window - 1), grid, settings)
    return collapse_events(series, settings.min_duration_min, grid.columns)


def detect_events_at_native_rate(
    series: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
    tie_breakers: Sequence[str] = (),
    level_bound: float | None = None,
) -> DataFrame:
    """Detect events in any signal using row-based frames and runs instead of a grid.

    Runs continue across time gaps and are split by null or non-finite values. ``tie_breakers``
    order rows with equal timestamps, and are required if duplicate timestamps are possible.
    """
    site, level = columns.site, columns.level
    order_cols = [columns.time, *tie_breakers]
    finite = series.withColumn(level, F.when(is_finite(level), F.col(level)))
    blocks = block_series(finite, site, order_cols, None, before=settings.window - 1)
    flagged = flag_block_exceedances(
        blocks, level, settings.window, settings.k_sigma, level_bound
    )
    return collapse_events(flagged, settings.min_duration_min, columns)


def detector_view(
    grid: Grid, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Return every grid step with its ``threshold_db``, ``exceeds`` and ``run_no``."""
    columns = grid.columns
    series = with_exceedances(grid.filled(before=settings.window), grid, settings)
    return _number_runs(series, columns).select(
        columns.site, columns.time, columns.level, "threshold_db", "exceeds", "run_no"
    )


def readings_with_event_flag(
    grid: Grid, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Return the grid's readings that have a non-null level, with an ``in_event`` flag.

    A row is in an event if it lies in a run of exceedances of at least the minimum duration.
    Checking that takes only a few context rows, which avoids building events and joining them back.
    """
    steps = max(0, math.ceil((settings.min_duration_min - 1) * MINUTE / grid.step))
    series = grid.present(before=settings.window - 1 + steps, after=steps)
    series = with_exceedances(series, grid, settings)
    lookback = series.window.rangeBetween(-steps * grid.step, 0)
    lookahead = series.window.rangeBetween(0, steps * grid.step)
    series = series.with_columns(
        _long_enough=F.count_if("exceeds").over(lookback) > steps
    )
    series = series.with_columns(in_event=F.max("_long_enough").over(lookahead))
    rows = series.own_rows(grid.columns.time).filter(
        F.col(grid.columns.level).isNotNull()
    )
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def with_exceedances(
    series: BlockedSeries, grid: Grid, settings: DetectorSettings
) -> BlockedSeries:
    """Add ``threshold_db`` and ``exceeds`` to blocks of a grid."""
    level = grid.columns.level
    return flag_block_exceedances(
        series, level, settings.window, settings.k_sigma, grid.level_bound
    )


def flag_block_exceedances(
    series: BlockedSeries,
    level: str,
    window: Column | int,
    k_sigma: Column | float,
    level_bound: float | None,
) -> BlockedSeries:
    """Add ``threshold_db`` and ``exceeds`` to blocks. The settings may differ between series."""
    series, [stats] = with_frame_stats(series, level, [window], level_bound)
    threshold = stats.mean + stats.std * k_sigma
    return series.with_columns(
        threshold_db=threshold, exceeds=exceeds_threshold(level, threshold)
    )


def collapse_events(
    series: BlockedSeries,
    min_duration_min: Column | float,
    columns: Columns,
    extra_measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Aggregate the runs of ``exceeds`` in blocks into events, with optional ``extra_measures``."""
    extra_measures = extra_measures or {}
    level = F.col(columns.level)
    peak = columns.of_level("peak")
    measures = {
        "start_time": Measure(F.min, series.time),
        "end_time": Measure(F.max, series.time),
        peak: Measure(F.max, level),
        "_level_sum": Measure(F.sum, level),
        "_rows": Measure(F.sum, F.lit(1)),
        **extra_measures,
    }
    duration = run_duration()
    return collapse_runs(
        series, F.col("exceeds"), measures, duration >= min_duration_min
    ).select(
        *series.keys,
        "start_time",
        "end_time",
        F.floor(duration).alias("duration_min"),
        peak,
        (F.col("_level_sum") / F.col("_rows")).alias(columns.of_level("mean")),
        *extra_measures,
    )


def _number_runs(series: BlockedSeries, columns: Columns) -> DataFrame:
    is_run_start = ~F.col("exceeds").eqNullSafe(F.lag("exceeds").over(series.window))
    rows = series.with_columns(_opens=is_run_start).own_rows(columns.time)
    rows = rows.withColumn(
        "run_no", F.count_if("_opens").over(cumulative_frame(series.window))
    )
    return propagate_across_slices(
        rows,
        series.keys,
        {"_runs": F.count_if("_opens")},
        lambda block_window: {
            "_earlier": F.sum("_runs").over(preceding_frame(block_window))
        },
        part=BLOCK,
    ).withColumn("run_no", F.col("run_no") + F.coalesce("_earlier", F.lit(0)))
