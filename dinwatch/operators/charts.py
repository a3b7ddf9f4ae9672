"""Transformations that prepare data for plotting."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.config import Columns, DetectorSettings
from dinwatch.functions.times import (
    HOUR,
    MINUTE,
    date_of,
    micros_between,
    to_micros,
    integer_divide,
)
from dinwatch.operators.detection import events_on_grid, flag_exceedances, run_duration
from dinwatch.operators.grid import Grid
from dinwatch.operators.rolling import with_rolling_columns
from dinwatch.plans.blocks import TICK, BlockedSeries
from dinwatch.plans.intervals import join_points_to_intervals
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.slices import cumulative_frame, with_series_span

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))

# Initial block overlap, in steps, for capturing events that cross a block boundary.
FIRST_REACH = 60
# A task buffers its steps in three sorts at once, using about 300 bytes per step.
STEPS_PER_TASK = 500_000

_REACH_GROWTH = 8
_LARGEST_LONG = 2**63 - 1


def select_site(rows: DataFrame, site: str, columns: Columns = Columns()) -> DataFrame:
    """Filter a series or events table to one site by exact match."""
    return rows.filter(F.col(columns.site) == site)


def mark_events(
    series: DataFrame, events: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Add ``in_event`` and the inclusive bounds of the event that covers each row."""
    bounds = ("start_time", "end_time")
    intervals = events.select(columns.site, *bounds)
    joined = join_points_to_intervals(
        series, intervals, columns.site, columns.time, bounds, HOUR, "left"
    )
    in_event = F.col("start_time").isNotNull().alias("in_event")
    return joined.select(*series.columns, in_event, *bounds)


def series_with_events(
    grid: Grid, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Return every grid step with its rolling mean and the event that covers it, if any.

    The block overlap is longer than any run at a block boundary, so each block contains its events
    in full and window frames are computed once, without a join or a second shuffle.

    The task count is based on the number of grid steps. Spark would size partitions by shuffle
    bytes, which exclude the gap rows and intermediate columns added after the shuffle.
    """
    columns, window = grid.columns, settings.window
    blocks = _blocks_with_complete_runs(grid, settings)
    series = with_rolling_columns(blocks, window, columns, grid.level_bound)
    plot_cols = [columns.time, columns.level, columns.rolling(window)[0]]
    exceedance_count = F.count_if("exceeds").over(cumulative_frame(series.window))
    run_id = F.when(F.col("exceeds"), F.col(TICK) - exceedance_count * grid.step).alias(
        "_run"
    )
    rows = flag_exceedances(series.rows, settings, columns).withColumn(
        columns.time, series.time
    )
    rows = rows.select(*series.group, *plot_cols, run_id, series.is_own.alias("_own"))

    run_window = Window.partitionBy(*series.group, "_run")
    event_aggs = {
        "start_time": F.min(columns.time).over(run_window),
        "end_time": F.max(columns.time).over(run_window),
        columns.of_level("peak"): F.max(columns.level).over(run_window),
    }
    in_event = F.col("_run").isNotNull() & (run_duration() >= settings.min_duration_min)
    event_cols = [F.when(in_event, F.col(name)).alias(name) for name in event_aggs]
    own_rows = rows.withColumns(event_aggs).filter("_own")
    return own_rows.select(
        columns.site, *plot_cols, in_event.alias("in_event"), *event_cols
    )


def _blocks_with_complete_runs(grid: Grid, settings: DetectorSettings) -> BlockedSeries:
    """Split the grid into blocks with enough overlap to contain every boundary run.

    The overlap is found by running detection on only the readings near block boundaries.
    """
    cores = grid.readings.sparkSession.sparkContext.defaultParallelism
    num_tasks = cores * max(1, math.ceil(grid.count_steps() / (cores * STEPS_PER_TASK)))
    overlap = FIRST_REACH
    while True:
        blocks = grid.filled(
            before=settings.window - 1 + overlap, after=overlap, tasks=num_tasks
        )
        shifted = to_micros(grid.columns.time) + blocks.before * grid.step
        near_boundary = (
            F.pmod(shifted, F.lit(blocks.span)) < (blocks.before + overlap) * grid.step
        )
        boundary_grid = replace(grid, readings=grid.readings.filter(near_boundary))
        long_run_settings = replace(
            settings, min_duration_min=overlap * grid.step / MINUTE + 1
        )
        if events_on_grid(boundary_grid, long_run_settings).isEmpty():
            return blocks
        overlap *= _REACH_GROWTH


def hourly_means(series: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Compute the mean level per site, ``obs_date`` and ``hour_of_day`` (long-format heatmap)."""
    return (
        series.filter(F.col(columns.level).isNotNull())
        .groupBy(
            columns.site,
            date_of(columns.time).alias("obs_date"),
            F.hour(columns.time).alias("hour_of_day"),
        )
        .agg(F.avg(columns.level).alias(columns.of_level("mean")))
    )


def hour_day_heatmap(series: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Pivot hourly mean levels per site and date into the columns ``h00`` to ``h23``.

    Dates without any level are omitted. All 24 columns are always present.
    """
    mean = F.col(columns.of_level("mean"))
    hour_aggs = [
        F.max(F.when(F.col("hour_of_day") == hour, mean)).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    return (
        hourly_means(series, columns).groupBy(columns.site, "obs_date").agg(*hour_aggs)
    )


def grid_heatmap(grid: Grid) -> DataFrame:
    """Build the heatmap of a cleaned grid from its hourly means."""
    level = grid.columns.level
    return hour_day_heatmap(
        grid.summarize(HOUR, F.avg(level).alias(level)), grid.columns
    )


def event_duration_peak(events: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Select each event's site, duration and peak for a scatter plot."""
    return events.select(columns.site, "duration_min", columns.of_level("peak"))


def duration_peak_density(
    events: DataFrame, band_db: int = 5, columns: Columns = Columns()
) -> DataFrame:
    """Aggregate events into a 2D histogram by duration and peak level band."""
    peak = F.col(columns.of_level("peak"))
    band = (F.floor(peak / band_db) * band_db).cast("int").alias("peak_band_db")
    histogram = checkpoint(
        events.groupBy("duration_min", band).agg(
            F.count("*").alias("n_events"),
            F.count_distinct(columns.site).alias("n_sites"),
            F.avg(peak).alias("mean_peak_db"),
        )
    )
    total = histogram.agg(F.sum("n_events")).scalar()
    return histogram.withColumn("event_share", F.col("n_events") / total)


def series_envelope(
    readings: DataFrame, num_bins: int = 500, columns: Columns = Columns()
) -> DataFrame:
    """Downsample each site to ``num_bins`` equal time bins, keeping first, last, min and max."""
    time, level = columns.time, F.col(columns.level)
    elapsed = micros_between("_first", time)
    span = micros_between("_first", "_last")
    bin_index = (
        F.when(span == 0, 0)
        .when(
            span <= _LARGEST_LONG // num_bins, integer_divide(elapsed * num_bins, span)
        )
        .otherwise(integer_divide(elapsed.cast("decimal(20, 0)") * num_bins, span))
    )
    return (
        with_series_span(readings, [columns.site], time, "_first", "_last")
        .groupBy(
            columns.site,
            F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin_no"),
        )
        .agg(
            F.count("*").alias("n_samples"),
            F.min(time).alias("first_ts"),
            F.max(time).alias("last_ts"),
            F.min_by(level, time).alias("first_db"),
            F.max_by(level, time).alias("last_db"),
            F.min(level).alias("min_db"),
            F.max(level).alias("max_db"),
            F.min_by(time, F.struct(-level, time)).alias("peak_ts"),
        )
    )
