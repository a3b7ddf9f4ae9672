"""Autocorrelation of each site's level at lags measured in grid steps.

A self-join on the next 1,440 rows would multiply the row count by that factor. Instead, each block
of the series is collected into one row, and an FFT computes its sums for all lags at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from dinwatch.functions.times import integer_divide
from dinwatch.operators.grid import Grid
from dinwatch.plans.blocks import BLOCK, TICK
from dinwatch.plans.slices import unbounded_frame, propagate_across_slices


def level_autocorrelation(
    grid: Grid, max_lag: int = 1440, min_pairs: int = 30
) -> DataFrame:
    """Compute ``n_pairs`` and ``autocorrelation`` per site and ``lag`` from 1 to ``max_lag`` steps.

    Levels are centered on the site's mean, and the lagged products are normalized by the site's
    total sum of squares. Gaps are not filled. The result is null for a site with a constant level.
    """
    site = grid.columns.site
    level = F.col(grid.columns.level)
    series = grid.present(before=max_lag)
    own_level = F.when(series.is_own, level)
    block_aggs = {
        "_sum": F.sum(own_level),
        "_count": F.count(own_level),
        "_lowest": F.min(level),
        "_highest": F.max(level),
    }

    def build_site_stats(block_window: WindowSpec) -> dict[str, Column]:
        frame = unbounded_frame(block_window)
        return {
            "_mean": F.sum("_sum").over(frame) / F.sum("_count").over(frame),
            "_varies": F.min("_lowest").over(frame) < F.max("_highest").over(frame),
        }

    rows = propagate_across_slices(
        series.rows.where(level.isNotNull()),
        [site],
        block_aggs,
        build_site_stats,
        BLOCK,
    )
    position = integer_divide(F.col(TICK) - F.col(BLOCK), series.step).alias("place")
    deviation = (
        F.when(F.col("_varies"), level - F.col("_mean"))
        .otherwise(0.0)
        .alias("deviation")
    )
    readings = F.collect_list(F.struct(position, deviation)).alias("readings")
    sums = _make_lagged_sums_udf(max_lag)("readings.place", "readings.deviation")
    by_lag = (
        rows.groupBy(*series.group)
        .agg(readings)
        .select(site, sums.alias("sums"))
        .select(site, F.inline(F.arrays_zip("sums.lag", "sums.pairs", "sums.product")))
        .groupBy(site, "lag")
        .agg(F.sum("pairs").alias("n_pairs"), F.sum("product").alias("product"))
    )
    sum_of_squares = F.expr(
        f"max(if(lag = 0, product, NULL)) OVER (PARTITION BY `{site}`)"
    )
    return (
        by_lag.withColumn("autocorrelation", F.try_divide("product", sum_of_squares))
        .where((F.col("lag") > 0) & (F.col("n_pairs") >= min_pairs))
        .drop("product")
    )


def _make_lagged_sums_udf(max_lag: int) -> Callable[..., Column]:
    """Build a pandas UDF that returns a block's pair count and sum of products per lag.

    A pair is counted only by the block that owns its later row.
    """

    def compute_block_sums(positions: np.ndarray, deviations: np.ndarray) -> tuple:
        offsets = positions - positions.min()
        fft_size = 2 << int(offsets.max()).bit_length()
        full_signal, own_signal = np.zeros((2, 2, fft_size))
        full_signal[:, offsets] = np.ones(len(positions)), deviations
        own_signal[:, offsets] = full_signal[:, offsets] * (positions >= 0)
        sums = np.fft.irfft(
            np.fft.rfft(own_signal) * np.fft.rfft(full_signal).conj(), fft_size
        )
        pair_counts = np.rint(sums[0, : min(max_lag, offsets.max()) + 1]).astype(
            np.int64
        )
        lags = np.flatnonzero(pair_counts)
        return lags, pair_counts[lags], sums[1, lags]

    @F.pandas_udf("lag array<int>, pairs array<bigint>, product array<double>")
    def lagged_sums(positions: pd.Series, deviations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_block_sums, positions, deviations),
            columns=["lag", "pairs", "product"],
        )

    return lagged_sums
