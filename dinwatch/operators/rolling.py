"""Rolling mean and standard deviation of the level per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns, validate_window
from dinwatch.functions.levels import nan_to_null
from dinwatch.functions.times import Width
from dinwatch.operators.grid import Grid
from dinwatch.operators.screening import label_quality
from dinwatch.plans.blocks import BlockedSeries, block_series
from dinwatch.plans.frames import with_frame_stats
from dinwatch.plans.slices import passthrough_columns


def add_rolling_stats(
    series: DataFrame,
    window: int = 15,
    columns: Columns = Columns(),
    step: Width | None = None,
    level_bound: float | None = None,
    count_as: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Add the level's mean and sample standard deviation over each site's last ``window`` rows.

    Null levels count toward the frame size but are excluded from the statistics. Both statistics
    are null unless a third of the frame, and at least 3 rows, are non-null. ``count_as`` names an
    extra column for the non-null count, and ``ordered`` sorts the result by site and time.

    Two optional hints improve performance: ``step`` if the table is on a regular grid, and
    ``level_bound``, an upper bound on the absolute level.
    """
    validate_window(window)
    site, time = columns.site, columns.time
    normalized = series.withColumn(columns.level, nan_to_null(columns.level))
    blocked = block_series(
        normalized, site, [time], step, before=window - 1, ranged=ordered
    )
    rows = with_rolling_columns(blocked, window, columns, level_bound).own_rows(time)
    count_cols = [F.col("_n_values").alias(count_as)] if count_as else []
    passthrough_cols = passthrough_columns(series.drop(*columns.rolling(window)))
    rows = rows.select(*passthrough_cols, *count_cols, *columns.rolling(window))
    return rows.sortWithinPartitions(site, time) if ordered else rows


def rolling_stats(grid: Grid, window: int = 15) -> DataFrame:
    """Return the level and rolling statistics for every grid step, reusing the grid's shuffle."""
    validate_window(window)
    columns = grid.columns
    with_stats = with_rolling_columns(
        grid.filled(before=window - 1), window, columns, grid.level_bound
    )
    return with_stats.own_rows(columns.time).select(
        columns.site, columns.time, columns.level, *columns.rolling(window)
    )


def clean_rolling_table(grid: Grid, window: int = 15) -> DataFrame:
    """Build the clean table with rolling statistics, sorted by site and time, in one shuffle."""
    validate_window(window)
    columns = grid.columns
    blocks = grid.filled(before=window - 1, ranged=True)
    rows = with_rolling_columns(blocks, window, columns, grid.level_bound).own_rows(
        columns.time
    )
    derived_cols = ["data_quality", *columns.rolling(window)]
    passthrough_cols = passthrough_columns(
        grid.readings.drop(columns.time, *derived_cols)
    )
    table = label_quality(rows, columns).select(
        columns.time, *passthrough_cols, *derived_cols
    )
    return table.sortWithinPartitions(columns.site, columns.time)


def with_rolling_columns(
    series: BlockedSeries, window: int, columns: Columns, level_bound: float | None
) -> BlockedSeries:
    """Add the rolling statistics to blocks that have ``window - 1`` steps of overlap."""
    series, [stats] = with_frame_stats(series, columns.level, [window], level_bound)
    names = ("_n_values", *columns.rolling(window))
    return series.with_columns(**dict(zip(names, stats)))
