"""Rolling count, mean and sample standard deviation over a trailing window frame.

Spark recomputes a sliding aggregate for every row, so its cost grows with the frame size. For
values with a known bound, such as cleaned decibels, frame sums are instead computed as the
difference of two running sums. These use fixed-point integers with ten decimal places, split into
high and low parts, so the subtraction is exact and results do not depend on block boundaries. Any
other signal falls back to sliding aggregates.

With either method, a frame of identical values has exactly that mean and a standard deviation of 0.
Otherwise rounding error could put a stuck meter's readings above their own mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.config import MIN_WINDOW_SIZE
from dinwatch.functions.times import integer_divide
from dinwatch.plans.blocks import BLOCK, TICK, BlockedSeries
from dinwatch.plans.slices import cumulative_frame

# Within these limits the running sums of squares stay below 2**63.
_MAX_ABS_VALUE = 200.0
_MAX_BLOCK_SIZE = 2_000_000
# Beyond this frame size the product of two sums can overflow a bigint, so decimals are used.
_MAX_PLAIN_FRAME_SIZE = 1500

# A value is encoded as (high * _SPLIT_BASE + low) / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 10**10
_SPLIT_BASE = 10**6
_RUNNING_AGGREGATES = {
    "_n": "count(_high)",
    "_sum_high": "sum(_high)",
    "_sum_low": "sum(_low)",
    "_sum_high2": "sum(_high * _high)",
    "_sum_mixed": "sum(_high * _low)",
    "_sum_low2": "sum(_low * _low)",
}

_FRAME_SCALE = 2**30


class FrameStats(NamedTuple):
    """Statistics of the non-null values in each row's frame."""

    count: Column
    mean: Column
    std: Column


class _Frame(NamedTuple):
    """An ordered window over a block, and the range offset at which a row leaves the frame."""

    order: WindowSpec
    reach: int


def with_frame_stats(
    series: BlockedSeries,
    value: str,
    windows: Sequence[Column | int],
    max_abs: float | None,
) -> tuple[BlockedSeries, list[FrameStats]]:
    """Compute rolling statistics of ``value`` for each window size in ``windows``.

    Window sizes are in steps and include the current row's step. Mean and standard deviation are
    null unless a third of the frame, and at least 3 rows, are non-null. A single window may be a
    column that is constant within a series. ``max_abs`` is the maximum absolute value, if known.
    The returned expressions must be evaluated against the returned series.
    """
    frames = [_frame_order(series, window) for window in windows]
    sums_fit = (
        max_abs is not None
        and max_abs <= _MAX_ABS_VALUE
        and series.size <= _MAX_BLOCK_SIZE
    )
    compute_stats = _stats_from_running_sums if sums_fit else _stats_from_sliding_frames
    series, stats = compute_stats(series, value, frames)
    return series, list(map(_apply_min_periods, stats, windows))


def _apply_min_periods(stats: FrameStats, window: Column | int) -> FrameStats:
    has_min_periods = stats.count >= F.greatest(
        F.lit(MIN_WINDOW_SIZE), integer_divide(F.lit(window), 3)
    )
    return FrameStats(
        stats.count,
        F.when(has_min_periods, stats.mean),
        F.when(has_min_periods, stats.std),
    )


def _frame_order(series: BlockedSeries, window: Column | int) -> _Frame:
    if not isinstance(window, Column):
        return _Frame(series.window, window * series.step)
    # Frame bounds must be constants, so rescale each series' steps to give a fixed frame length.
    steps = integer_divide(F.col(TICK) - F.col(BLOCK), series.step) + series.before
    scaled_steps = integer_divide(steps * _FRAME_SCALE, window)
    return _Frame(Window.partitionBy(*series.group).orderBy(scaled_steps), _FRAME_SCALE)


def _stats_from_sliding_frames(
    series: BlockedSeries, value: str, frames: Sequence[_Frame]
) -> tuple[BlockedSeries, list[FrameStats]]:
    aggregates = {"_count": F.count, "_sum": F.sum, "_std": F.stddev_samp}
    columns = {
        "_latest": F.last(value, ignorenulls=True).over(
            cumulative_frame(frames[0].order)
        )
    }
    stats = []
    for index, (window_spec, frame_length) in enumerate(frames):
        frame = window_spec.rangeBetween(1 - frame_length, 0)
        frame_cols = {
            f"{name}_{index}": agg(value).over(frame)
            for name, agg in aggregates.items()
        }
        count, total, std = map(F.col, frame_cols)
        mean = F.when(std == 0, F.col("_latest")).otherwise(F.try_divide(total, count))
        stats.append(FrameStats(count, mean, std))
        columns |= frame_cols
    return series.with_columns(**columns), stats


def _stats_from_running_sums(
    series: BlockedSeries, value: str, frames: Sequence[_Frame]
) -> tuple[BlockedSeries, list[FrameStats]]:
    fixed = _to_fixed_point(f"`{value}`")
    parts = {
        "_high": F.expr(f"{fixed} div {_SPLIT_BASE}"),
        "_low": F.expr(f"{fixed} % {_SPLIT_BASE}"),
    }
    running_frame = cumulative_frame(frames[0].order)
    running = {
        name: F.expr(sql).over(running_frame)
        for name, sql in _RUNNING_AGGREGATES.items()
    }
    running["_latest"] = F.last(value, ignorenulls=True).over(running_frame)

    sum_type = "bigint" if series.before < _MAX_PLAIN_FRAME_SIZE else "decimal(19, 0)"
    frame_sums, stats = {}, []
    for index, (window_spec, frame_length) in enumerate(frames):
        expired_frame = window_spec.rangeBetween(
            Window.unboundedPreceding, -frame_length
        )
        aliases = {name: f"{name}_{index}" for name in _RUNNING_AGGREGATES}
        for name, alias in aliases.items():
            running[f"{alias}_expired"] = F.expr(_RUNNING_AGGREGATES[name]).over(
                expired_frame
            )
            frame_sums[alias] = F.expr(
                f"cast({name} - nvl({alias}_expired, 0) AS {sum_type})"
            )
        stats.append(_stats_from_moments(*aliases.values()))
    return (
        series.with_columns(**parts).with_columns(**running).with_columns(**frame_sums),
        stats,
    )


def _stats_from_moments(
    n: str, high: str, low: str, high_sq: str, cross: str, low_sq: str
) -> FrameStats:
    # n * sum(x**2) - sum(x)**2, expanded in powers of _SPLIT_BASE.
    variance_numerator = (
        f"({n} * {high_sq} - {high} * {high}) * {_SPLIT_BASE**2}D"
        f" + ({n} * {cross} - {high} * {low}) * {2 * _SPLIT_BASE}D"
        f" + ({n} * {low_sq} - {low} * {low})"
    )
    # Centring on the frame's last value makes the mean exact when all values are equal.
    offset = (
        f"double({high} * {_SPLIT_BASE} + {low} - {n} * {_to_fixed_point('_latest')})"
    )
    return FrameStats(
        F.expr(f"bigint({n})"),
        F.expr(f"if({n} > 0, _latest + {offset} / {n} / {_FIXED_POINT_SCALE}, NULL)"),
        F.expr(
            f"if({n} > 1, sqrt(abs({variance_numerator}) / {n} / ({n} - 1)) / {_FIXED_POINT_SCALE}, NULL)"
        ),
    )


def _to_fixed_point(value_sql: str) -> str:
    return f"bigint(rint({value_sql} * {_FIXED_POINT_SCALE}))"
