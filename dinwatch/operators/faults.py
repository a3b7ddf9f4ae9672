"""Detection of meter faults that the quality flag and range checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import round_for_comparison, array_median
from dinwatch.plans.blocks import block_series
from dinwatch.plans.runs import Measure, collapse_runs
from dinwatch.plans.slices import passthrough_columns


def stuck_sensor_runs(
    readings: DataFrame, min_readings: int = 10, columns: Columns = Columns()
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with exactly the same level."""
    if min_readings < 2:
        raise ValueError("a run needs at least 2 readings")
    site = columns.site
    time = columns.time
    level = F.col(columns.level)
    series = block_series(readings, site, [time], None, before=1)
    series = series.with_columns(
        _repeats=level == F.lag(level).over(series.window),
        _since=F.lag(time).over(series.window),
    )
    measures = {
        "start_time": Measure(F.min, F.col("_since")),
        "end_time": Measure(F.max, F.col(time)),
        columns.level: Measure(F.max, level),
        "_n_repeats": Measure(F.sum, F.lit(1)),
    }
    n_readings = F.col("_n_repeats") + 1
    runs = collapse_runs(
        series, F.col("_repeats"), measures, n_readings >= min_readings
    )
    return runs.withColumn("n_readings", n_readings).drop("_n_repeats")


def isolated_spikes(
    readings: DataFrame,
    half_window: int = 5,
    above_median_db: float = 12.0,
    above_adjacent_db: float = 6.0,
    columns: Columns = Columns(),
) -> DataFrame:
    """Find readings that exceed both adjacent readings and the local median by the given margins.

    ``local_median_db`` is the median of up to ``half_window`` readings on each side.
    """
    level = F.col(columns.level)
    series = block_series(
        readings, columns.site, [columns.time], None, half_window, half_window
    )
    neighbors = lag_lead_columns(level, series.window, half_window)
    rows = series.with_columns(**neighbors).own_rows(columns.time)
    for adjacent in ("_before_1", "_after_1"):
        rows = rows.filter(
            round_for_comparison(level - F.col(adjacent)) >= above_adjacent_db
        )
    median = array_median(F.array_compact(F.array(*neighbors))).alias("local_median_db")
    spikes = rows.select(*passthrough_columns(readings), median)
    return spikes.filter(
        round_for_comparison(level - F.col("local_median_db")) >= above_median_db
    )


def lag_lead_columns(
    value: Column, window: WindowSpec, max_offset: int
) -> dict[str, Column]:
    """Build lag and lead columns up to ``max_offset``, named ``_before_1``, ``_after_1``, etc."""
    return {
        f"_{side}_{offset}": shift(value, offset).over(window)
        for offset in range(1, max_offset + 1)
        for side, shift in (("before", F.lag), ("after", F.lead))
    }
