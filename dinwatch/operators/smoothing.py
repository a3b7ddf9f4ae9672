"""Time-based exponentially weighted moving average (EWMA) that handles any sampling rate and gaps.

Each reading is weighted by the fraction of the average that has decayed since the previous reading.
Unrolled, this recurrence is a sum of contributions that all decay at the same rate. Scaled to a
common reference time, they can be added with cumulative sums, avoiding a sequential pass over the
whole series.

The reference time is the start of a fixed-width period, called an era. An era is short enough for
its weights to fit in a double, and long enough that anything before the previous era is negligible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import clamp
from dinwatch.functions.times import (
    HOUR,
    Width,
    floor_to_multiple,
    to_micros,
    duration_to_micros,
)
from dinwatch.plans.slices import (
    SLICE,
    propagate_across_slices,
    preceding_frame,
    passthrough_columns,
    cumulative_frame,
    slice_by_time,
)

_HALF_LIVES_PER_SLICE = 256


def smooth_by_elapsed_time(
    readings: DataFrame, half_life: Width = "15min", columns: Columns = Columns()
) -> DataFrame:
    """Add ``smoothed_db``, the level's EWMA with the given ``half_life``, to usable readings."""
    half_life_micros = duration_to_micros(half_life)
    slice_width = min(HOUR, half_life_micros * _HALF_LIVES_PER_SLICE)
    era_width = half_life_micros * _HALF_LIVES_PER_SLICE // slice_width * slice_width
    site = columns.site
    level = F.col(columns.level)
    row_time = F.col("_now")
    era_start = F.col("_era")

    def decay_factor(from_time: Column, to_time: Column) -> Column:
        return F.pow(F.lit(0.5), (to_time - from_time) / half_life_micros)

    def contribution(value: Column, time: Column, prev_time: Column) -> Column:
        return (
            value * (1 - decay_factor(prev_time, time)) * decay_factor(time, era_start)
        )

    def compute_initial_state(slice_window: WindowSpec) -> dict[str, Column]:
        """Return the contribution sum through a slice's first row, and the prior min and max."""
        prev_time = F.coalesce(
            F.lag("_last").over(slice_window), F.col("_first") - era_width
        )
        first_contribution = contribution(F.col("_level"), F.col("_first"), prev_time)
        frames = (
            preceding_frame(Window.partitionBy(site, era_start).orderBy(SLICE)),
            Window.partitionBy(site)
            .orderBy(era_start)
            .rangeBetween(-era_width, -era_width),
        )
        total = F.sum(first_contribution + F.col("_rest"))
        current_era_sum, prev_era_sum = (
            F.nvl(total.over(frame), F.lit(0.0)) for frame in frames
        )
        return {
            "_opening": prev_era_sum * 0.5 ** (era_width / half_life_micros)
            + current_era_sum
            + first_contribution,
            "_lowest_before": F.min("_lowest").over(preceding_frame(slice_window)),
            "_highest_before": F.max("_highest").over(preceding_frame(slice_window)),
        }

    row_window = Window.partitionBy(SLICE, site).orderBy(columns.time)
    running_aggs = {
        "_sum": F.sum("_added"),
        "_lowest": F.min(level),
        "_highest": F.max(level),
    }
    rows = (
        slice_by_time(readings, columns.time, slice_width)
        .withColumn("_now", to_micros(columns.time))
        .withColumn("_era", floor_to_multiple(row_time, era_width))
        .withColumn(
            "_added",
            F.nvl(
                contribution(level, row_time, F.lag(row_time).over(row_window)),
                F.lit(0.0),
            ),
        )
        .withColumns(
            {
                name: agg.over(cumulative_frame(row_window))
                for name, agg in running_aggs.items()
            }
        )
    )
    slice_aggs = {
        "_era": F.min(era_start),
        "_first": F.min(row_time),
        "_last": F.max(row_time),
        "_level": F.min_by(level, row_time),
        "_rest": F.sum("_added"),
        "_lowest": F.min(level),
        "_highest": F.max(level),
    }
    # Clamp so rounding error cannot exceed the running min and max or alter a site's first reading.
    bounds = F.least("_lowest", "_lowest_before"), F.greatest(
        "_highest", "_highest_before"
    )
    smoothed = clamp(
        (F.col("_opening") + F.col("_sum")) * decay_factor(era_start, row_time), *bounds
    )
    return propagate_across_slices(
        rows, [site], slice_aggs, compute_initial_state
    ).select(*passthrough_columns(readings), smoothed.alias("smoothed_db"))
