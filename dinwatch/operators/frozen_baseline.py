"""A detector for sustained loud sounds that excludes exceedances from the baseline.

Each exceedance depends on the earlier ones, so blocks cannot be processed independently. Instead,
each block first estimates the exceedances just before it by warming up on its context rows. The
estimate is compared with the previous block's actual result, and mismatched blocks are recomputed
from that result. Once all boundaries agree, the output equals a sequential pass over the series.

Each block is packed into one row. Steps are relative to the block start, so context steps are
negative.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import MIN_WINDOW_SIZE, DetectorSettings
from dinwatch.functions.levels import TOLERANCE, is_finite
from dinwatch.functions.times import integer_divide
from dinwatch.operators.baseline_walk import BaselineRule, find_exceedances
from dinwatch.operators.detection import collapse_events
from dinwatch.operators.grid import Grid
from dinwatch.plans.blocks import BLOCK, TICK, BlockedSeries
from dinwatch.plans.lineage import checkpoint

STEADY_SOUND_SETTINGS = DetectorSettings(window=60, k_sigma=3.0)

_WARMUP_WINDOWS = 5


def events_with_frozen_baseline(
    grid: Grid, settings: DetectorSettings = STEADY_SOUND_SETTINGS
) -> DataFrame:
    """Detect events against a baseline of the previous ``window`` steps, excluding exceedances."""
    level = grid.columns.level
    series = grid.present(before=settings.window * _WARMUP_WINDOWS)
    exceedance_udf = _make_exceedance_udf(settings)

    null_hits = F.lit(None).cast("array<int>")
    blocks = _pack_blocks(series, level).withColumn(
        "hits", exceedance_udf("steps", "levels", null_hits)
    )
    blocks = checkpoint(blocks)

    results = blocks.select(*series.group, "hits")
    while not (
        mismatches := checkpoint(
            _find_boundary_mismatches(results, series, settings.window)
        )
    ).isEmpty():
        hits = exceedance_udf("steps", "levels", "handed_over").alias("hits")
        recomputed = blocks.join(mismatches, series.group).select(*series.group, hits)
        results = checkpoint(
            results.join(mismatches, series.group, "left_anti").unionByName(recomputed)
        )

    exceedances = _explode_exceedances(results, series, level)
    return collapse_events(exceedances, settings.min_duration_min, grid.columns)


def _pack_blocks(series: BlockedSeries, level: str) -> DataFrame:
    """Collect each block into one row with ``steps`` and ``levels`` arrays."""
    step = integer_divide(F.col(TICK) - F.col(BLOCK), series.step).cast("int")
    readings = F.collect_list(F.struct(step.alias("step"), F.col(level).alias("level")))
    blocks = series.rows.filter(is_finite(level)).groupBy(*series.group)
    return blocks.agg(
        readings["step"].alias("steps"), readings["level"].alias("levels")
    )


def _explode_exceedances(
    results: DataFrame, series: BlockedSeries, level: str
) -> BlockedSeries:
    """Explode per-block results into one row per exceedance."""
    hit = F.inline(F.arrays_zip("hits.step", "hits.level")).alias("_step", level)
    tick = F.col(BLOCK) + F.col("_step").cast("long") * series.step
    rows = results.select(*series.group, hit).withColumns(
        {TICK: tick, "exceeds": F.lit(True)}
    )
    return series.with_rows(rows)


def _find_boundary_mismatches(
    results: DataFrame, series: BlockedSeries, window: int
) -> DataFrame:
    """Find blocks whose context exceedances differ from the previous block's result."""
    context_hits = F.filter("hits.step", lambda step: step.between(-window, -1))
    trailing_hits = F.filter("hits.step", lambda step: step >= series.size - window)
    estimated = results.select(*series.group, context_hits.alias("guessed"))
    actual = results.select(
        (F.col(BLOCK) + series.span).alias(BLOCK),
        *series.keys,
        F.transform(trailing_hits, lambda step: step - series.size).alias(
            "handed_over"
        ),
    )
    joined = estimated.join(actual, series.group)
    return joined.filter(F.col("guessed") != F.col("handed_over")).drop("guessed")


def _make_exceedance_udf(settings: DetectorSettings) -> Callable[..., Column]:
    """Build an Arrow UDF that returns the steps and levels of a block's exceedances.

    The UDF takes the block's steps and levels, plus the known exceedance steps in its context, or
    null to compute those too.
    """
    min_periods = max(MIN_WINDOW_SIZE, settings.window // 3)
    rule = BaselineRule(settings.window, min_periods, settings.k_sigma, TOLERANCE)

    @F.arrow_udf("step array<int>, level array<double>")
    def exceedance_udf(
        steps: pa.Array, levels: pa.Array, known_hits: pa.Array
    ) -> pa.Array:
        return find_exceedances(steps, levels, known_hits, rule)

    return exceedance_udf
