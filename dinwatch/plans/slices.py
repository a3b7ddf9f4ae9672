"""Running computations over a series without putting all its rows in one window partition.

Each series is split into time slices, and each slice is aggregated to one summary row. The
per-series window runs over those summaries only, and the result is joined back on series and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.functions.names import column, alias_columns
from dinwatch.functions.times import HOUR, bucket_start_time

SLICE = "_slice"


def slice_by_time(df: DataFrame, time_col: str, width: int = HOUR) -> DataFrame:
    """Add the time slice column.

    An existing slice column is reused to preserve partitioning, unless ``width`` is under an hour.
    """
    if SLICE in df.columns and width >= HOUR:
        return df
    return df.withColumn(SLICE, bucket_start_time(time_col, width))


def passthrough_columns(df: DataFrame) -> list[Column]:
    """Return all columns except the slice, for results that pass their input through."""
    return [column(name) for name in df.columns if name != SLICE]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame that spans the whole partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def propagate_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    build_window_cols: Callable[[WindowSpec], Mapping[str, Column]],
    part: str = SLICE,
) -> DataFrame:
    """Add columns computed over the slice summaries of each row's series.

    ``aggregates`` defines the summary of one slice. ``build_window_cols`` receives an ordered
    window over a series' summaries and returns the columns to add.
    """
    summaries = df.groupBy(part, *keys).agg(*alias_columns(aggregates))
    window_cols = build_window_cols(Window.partitionBy(*keys).orderBy(part))
    slice_values = summaries.select(part, *keys, *alias_columns(window_cols))
    # An inner join would add a null filter to one branch, preventing shuffle reuse between the two.
    return df.join(slice_values.hint("shuffle_hash"), [part, *keys], "left")


def with_positions(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each series, ordered by time."""
    sliced = propagate_across_slices(
        slice_by_time(df, time_col),
        keys,
        {"_rows": F.count("*")},
        lambda window: {
            "_offset": F.coalesce(
                F.sum("_rows").over(preceding_frame(window)), F.lit(0)
            )
        },
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(SLICE, *keys).orderBy(time_col)
    )
    return sliced.withColumn(output_col, F.col("_offset") + slice_row_number - 1).drop(
        SLICE, "_offset"
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the previous timestamp in the series, regardless of gap size; null for the first row."""
    sliced = propagate_across_slices(
        slice_by_time(df, time_col),
        keys,
        {"_last": F.max(time_col)},
        lambda window: {output_col: F.lag("_last").over(window)},
    )
    previous_in_slice = F.lag(time_col).over(
        Window.partitionBy(SLICE, *keys).orderBy(time_col)
    )
    return sliced.withColumn(
        output_col, F.coalesce(previous_in_slice, output_col)
    ).drop(SLICE)


def with_series_span(
    df: DataFrame, keys: Sequence[str], time_col: str, first_col: str, last_col: str
) -> DataFrame:
    """Add the first and last timestamps of each row's series."""
    return propagate_across_slices(
        slice_by_time(df, time_col),
        keys,
        {"_earliest": F.min(time_col), "_latest": F.max(time_col)},
        lambda window: {
            first_col: F.min("_earliest").over(unbounded_frame(window)),
            last_col: F.max("_latest").over(unbounded_frame(window)),
        },
    ).drop(SLICE)
