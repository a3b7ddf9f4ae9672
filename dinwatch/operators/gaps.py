"""Detection and interpolation of gaps where the grid has no level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.times import MINUTE, micros_between, integer_divide
from dinwatch.operators.grid import Grid
from dinwatch.plans.blocks import TICK
from dinwatch.plans.runs import Measure, collapse_runs
from dinwatch.plans.slices import cumulative_frame


def data_outages(grid: Grid, min_duration_min: int = 5) -> DataFrame:
    """Find gaps lasting at least ``min_duration_min``, with the levels before and after each."""
    level = F.col(grid.columns.level)
    series = grid.filled(before=1, after=1)
    series = series.with_columns(
        _before=F.lag(level).over(series.window),
        _after=F.lead(level).over(series.window),
    )
    # Only an outage's first step has a level before it, and only its last has one after it.
    adjacent = {
        grid.columns.of_level(side): Measure(F.max, F.col(f"_{side}"))
        for side in ("before", "after")
    }
    bounds = {
        "start_time": Measure(F.min, series.time),
        "end_time": Measure(F.max, series.time),
    }
    duration = integer_divide(
        micros_between("start_time", "end_time") + grid.step, MINUTE
    )
    outages = collapse_runs(
        series, level.isNull(), bounds | adjacent, duration >= min_duration_min
    )
    return outages.select(
        grid.columns.site, *bounds, duration.alias("duration_min"), *adjacent
    )


def fill_short_gaps(grid: Grid, max_rows: int = 5) -> DataFrame:
    """Fill gaps of up to ``max_rows`` steps by linear interpolation between the adjacent levels.

    ``fill_state`` is ``measured``, ``filled`` or ``missing``.
    """
    columns = grid.columns
    level, tick = F.col(columns.level), F.col(TICK)
    series = grid.filled(before=max_rows, after=max_rows)
    series = series.with_columns(_level=level, _known=F.when(level.isNotNull(), tick))
    series = series.with_columns(
        _from=F.last("_known", ignorenulls=True).over(cumulative_frame(series.window)),
        _from_db=F.last("_level", ignorenulls=True).over(
            cumulative_frame(series.window)
        ),
        _to=F.expr("lead(_known) IGNORE NULLS").over(series.window),
        _to_db=F.expr("lead(_level) IGNORE NULLS").over(series.window),
    )
    gap_span = F.col("_to") - F.col("_from")
    is_fillable = level.isNull() & (gap_span <= (max_rows + 1) * grid.step)
    delta_db = (F.col("_to_db") - F.col("_from_db")) * (
        (tick - F.col("_from")) / gap_span
    )
    state = (
        F.when(level.isNotNull(), "measured")
        .when(is_fillable, "filled")
        .otherwise("missing")
    )
    return series.own_rows(columns.time).select(
        columns.site,
        columns.time,
        F.when(is_fillable, F.col("_from_db") + delta_db)
        .otherwise(level)
        .alias(columns.level),
        state.alias("fill_state"),
    )
