"""Change point detection on each site's daily level, using binary segmentation."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.times import count_distinct_hours_of_day, date_of


def detect_level_shifts(
    readings: DataFrame,
    min_shift_db: float = 3.0,
    min_dates: int = 2,
    min_hours: int = 20,
    columns: Columns = Columns(),
) -> DataFrame:
    """Split each site's usable readings into segments with a stable daily level.

    Only dates with readings in at least ``min_hours`` distinct hours are used. Each split minimizes
    the residual sum of squares, with at least ``min_dates`` on each side. Splitting continues while
    the two means differ by more than ``min_shift_db``. It runs on one mean per site and date.
    """
    site = columns.site
    daily_levels = (
        readings.groupBy(site, date_of(columns.time).alias("date"))
        .agg(
            F.avg(columns.level).alias("level"),
            count_distinct_hours_of_day(columns.time).alias("n_hours"),
        )
        .where(F.col("n_hours") >= min_hours)
    )
    histories = (
        daily_levels.groupBy(site)
        .agg(F.sort_array(F.collect_list(F.struct("date", "level"))).alias("day"))
        .withColumn(
            "segment", _make_segmentation_udf(min_shift_db, min_dates)("day.level")
        )
    )
    return (
        histories.select(site, F.inline(F.arrays_zip("day", "segment")))
        .groupBy(site, "segment")
        .agg(
            F.min("day.date").alias("first_date"),
            F.max("day.date").alias("last_date"),
            F.count("*").alias("n_dates"),
            F.avg("day.level").alias("mean_db"),
        )
        .drop("segment")
    )


def _make_segmentation_udf(
    min_shift_db: float, min_dates: int
) -> Callable[..., Column]:
    """Build a pandas UDF that maps each daily level to the start index of its segment."""

    def find_best_split(levels: np.ndarray) -> int | None:
        n_left = np.arange(min_dates, len(levels) - min_dates + 1)
        if not n_left.size:
            return None
        n_right = len(levels) - n_left
        centred = levels - levels.mean()
        left_mean = np.cumsum(centred)[n_left - 1] / n_left
        right_mean = (centred.sum() - left_mean * n_left) / n_right
        rss = centred @ centred - n_left * left_mean**2 - n_right * right_mean**2
        best_index = np.argmin(rss.round(6))
        shift = abs(left_mean[best_index] - right_mean[best_index]).round(6)
        return n_left[best_index] if shift > min_shift_db else None

    def find_segment_starts(levels: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(levels), dtype=np.int32)
        pending = [(0, len(levels))]
        while pending:
            start, stop = pending.pop()
            if split := find_best_split(levels[start:stop]):
                starts[start + split : stop] = start + split
                pending += [(start, start + split), (start + split, stop)]
        return starts

    @F.pandas_udf("array<int>")
    def assign_segments(histories: pd.Series) -> pd.Series:
        return histories.map(find_segment_starts)

    return assign_segments
