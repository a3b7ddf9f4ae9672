"""Block-wise gaps-and-islands detection: runs of consecutive rows and merging of nearby intervals.

Segments in the interior of a block are final. Only boundary segments, at most two per block, are
shuffled together by series to be merged across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.times import floor_to_multiple, to_micros
from dinwatch.plans.blocks import BLOCK, TICK, BlockedSeries
from dinwatch.plans.slices import cumulative_frame

_GAPS_PER_BLOCK = 256


class Measure(NamedTuple):
    """A per-row value and its aggregate function, which must also merge its own partial results."""

    combine: Callable[[Column | str], Column]
    value: Column


def collapse_runs(
    series: BlockedSeries,
    predicate: Column,
    measures: Mapping[str, Measure],
    run_filter: Column,
) -> DataFrame:
    """Return the keys and measures of each maximal run of consecutive ticks matching ``predicate``.

    ``run_filter`` is a condition on the measures. It is applied early to segments that are final.
    """
    matching_df = series.rows.filter(series.is_own & predicate)
    row_number = F.row_number().over(series.window).cast("long")
    segments = (
        matching_df.withColumn("_run", F.col(TICK) - row_number * series.step)
        .groupBy(*series.group, "_run")
        .agg(
            F.min(TICK).alias("_from"),
            F.max(TICK).alias("_to"),
            *(
                combine(value).alias(name)
                for name, (combine, value) in measures.items()
            ),
        )
    )
    return _merge_across_blocks(
        segments, series.keys, series.span, series.step, measures, run_filter
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Merge disjoint intervals that are at most ``max_gap`` microseconds apart."""
    block_span = max_gap * _GAPS_PER_BLOCK
    blocked_df = intervals.select(
        *keys,
        to_micros(start).alias("_from"),
        to_micros(end).alias("_to"),
        *(measure.value.alias(name) for name, measure in measures.items()),
    ).withColumn(BLOCK, floor_to_multiple("_from", block_span))
    segments = _merge_adjacent(blocked_df, [BLOCK, *keys], max_gap, measures)
    return _merge_across_blocks(
        segments, keys, block_span, max_gap, measures, F.lit(True)
    )


def _merge_across_blocks(
    segments: DataFrame,
    keys: Sequence[str],
    block_span: int,
    max_gap: int,
    measures: Mapping[str, Measure],
    run_filter: Column,
) -> DataFrame:
    block = F.col(BLOCK)
    is_interior = (F.col("_from") - max_gap >= block) & (
        F.col("_to") + max_gap < block + block_span
    )
    # Interior segments stay keyed by block, so one shuffle handles both them and boundary segments.
    keyed_df = segments.filter(~is_interior | run_filter).withColumn(
        "_lane", F.when(is_interior, block)
    )
    return (
        _merge_adjacent(keyed_df, ["_lane", *keys], max_gap, measures)
        .filter(run_filter)
        .select(*keys, *measures)
    )


def _merge_adjacent(
    segments: DataFrame,
    partition_cols: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("_from")
    starts_new_run = F.col("_from") - F.lag("_to").over(window) > max_gap
    return (
        segments.withColumn(
            "_chain", F.count_if(starts_new_run).over(cumulative_frame(window))
        )
        .groupBy(*partition_cols, "_chain")
        .agg(
            F.min("_from").alias("_from"),
            F.max("_to").alias("_to"),
            *(measure.combine(name).alias(name) for name, measure in measures.items()),
        )
    )
