"""Range expansion, and interval joins as equi-joins on time buckets (cells) keyed by start time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.times import bucket_start_micros, from_micros, bucket_start_time

CELL = "_cell"

_MAX_ARRAY_LENGTH = 4096


def explode_range(
    df: DataFrame, first: Column, last: Column, step: int, output_col: str
) -> DataFrame:
    """Explode each row into one row per ``step`` from ``first`` to ``last``, inclusive.

    The range is exploded in two stages, so an outlier timestamp centuries away cannot create a
    huge array.
    """
    stride = step * _MAX_ARRAY_LENGTH
    chunks = df.withColumn("_stride", F.explode(F.sequence(first, last, F.lit(stride))))
    chunk_end = F.least(F.col("_stride") + (stride - step), last)
    values = F.explode(F.sequence("_stride", chunk_end, F.lit(step)))
    return chunks.withColumn(output_col, values).drop("_stride")


def insert_missing_rows(
    df: DataFrame, keys: Sequence[str], index_col: str, step: int
) -> DataFrame:
    """Add a row of nulls for each value of ``index_col`` that is missing from a series.

    Each series is processed by a single task, so use this only for summaries with at most one row
    per hour.
    """
    index = F.col(index_col)
    next_index = F.lead(index).over(Window.partitionBy(*keys).orderBy(index))
    ranges = df.withColumn("_until", F.coalesce(next_index - step, index))
    filled = explode_range(ranges, index, F.col("_until"), step, "_filled")
    value_cols = [name for name in df.columns if name not in (*keys, index_col)]
    values = {
        name: F.when(F.col("_filled") == index, F.col(name)) for name in value_cols
    }
    return filled.withColumns({**values, index_col: F.col("_filled")}).select(
        *df.columns
    )


def explode_to_cells(
    intervals: DataFrame, start: str, end: str, width: int
) -> DataFrame:
    """Explode each interval into one row per overlapping cell, dropping open and reversed ones."""
    valid_df = intervals.filter(F.col(start) <= F.col(end))
    cells = explode_range(
        valid_df,
        bucket_start_micros(start, width),
        bucket_start_micros(end, width),
        width,
        CELL,
    )
    return cells.withColumn(CELL, from_micros(CELL))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on shared key columns and an extra condition, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, condition], how
    )
    return joined.drop(*right_keys.values())


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    bounds: tuple[str, str],
    width: int,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals with the same key that contain it, bounds inclusive."""
    start, end = bounds
    return join_on_keys(
        points.withColumn(CELL, bucket_start_time(time_col, width)),
        explode_to_cells(intervals, start, end, width),
        [CELL, key],
        F.col(time_col).between(F.col(start), F.col(end)),
        how,
    ).drop(CELL)
