"""Tune detector settings and evaluate detected events against human labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns, validate_window
from dinwatch.functions.levels import exceeds_threshold
from dinwatch.functions.times import DAY
from dinwatch.operators.detection import collapse_events
from dinwatch.operators.districts import with_register_columns
from dinwatch.operators.grid import Grid
from dinwatch.plans.blocks import BlockedSeries
from dinwatch.plans.frames import with_frame_stats
from dinwatch.plans.intervals import CELL, join_on_keys, explode_to_cells
from dinwatch.plans.latest import top_per_group
from dinwatch.plans.lineage import checkpoint


def threshold_sweep(
    grid: Grid,
    windows: Sequence[int] = (15, 30, 60),
    k_sigmas: Sequence[float] = (1.5, 2.0, 2.5, 3.0),
    min_durations: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Compute event counts, total duration and mean peak for every combination of settings.

    The grid is shuffled and sorted once. A row is only replicated for the thresholds it exceeds,
    and a run for the minimum durations it meets.
    """
    windows = sorted(set(windows))
    min_durations = sorted(set(min_durations))
    k_sigmas = sorted(set(map(float, k_sigmas)))
    validate_window(windows[0])
    exceedances = _exceedances_by_setting(grid, windows, k_sigmas)
    runs = collapse_events(exceedances, min_durations[0], grid.columns)
    setting_cols = ["window_min", "k_sigma", "min_duration_min"]
    event_stats = (
        runs.withColumn("min_duration_min", F.explode(F.lit(min_durations)))
        .filter(F.col("duration_min") >= F.col("min_duration_min"))
        .groupBy(*setting_cols)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct(grid.columns.site).alias("n_sites"),
            F.sum("duration_min").alias("event_minutes"),
            F.avg(grid.columns.of_level("peak")).alias("mean_peak_db"),
        )
    )
    combinations = [
        F.struct(
            *(F.lit(value).alias(name) for value, name in zip(values, setting_cols))
        )
        for values in product(windows, k_sigmas, min_durations)
    ]
    param_grid = runs.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*combinations))
    )
    return param_grid.join(event_stats, setting_cols, "left").fillna(
        0, ["n_events", "n_sites", "event_minutes"]
    )


def recall_by_source(
    events: DataFrame, labels: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Compute the fraction of labelled intervals overlapping an event, per ``source_class``."""
    site = columns.site
    label_cols = [site, "heard_from", "heard_to", "source_class"]
    intervals = labels.select(site, "start_time", "end_time", "source_class").toDF(
        *label_cols
    )
    intervals = (
        intervals.dropna().filter(F.col("heard_from") <= F.col("heard_to")).distinct()
    )
    peaks = (
        _join_overlapping_events(intervals, checkpoint(events), site)
        .groupBy(*label_cols)
        .agg(F.max(columns.of_level("peak")).alias("peak"))
    )
    return (
        intervals.join(peaks, label_cols, "left")
        .groupBy("source_class")
        .agg(
            F.count("*").alias("n_labels"),
            F.count("peak").alias("n_found"),
            (F.count("peak") / F.count("*")).alias("found_share"),
            F.avg("peak").alias("mean_peak_db"),
        )
    )


def sample_events_for_review(
    events: DataFrame,
    sites: DataFrame,
    size: int = 20,
    seed: int = 0,
    columns: Columns = Columns(),
) -> DataFrame:
    """Sample ``size`` events uniformly from each area type.

    Events are ranked by hash, so the sample does not depend on row order or partitioning.
    """
    enriched = checkpoint(
        with_register_columns(events, sites, "area_type", columns=columns)
    )
    event_keys = [columns.site, "start_time"]
    sort_keys = [F.xxhash64(F.lit(seed), *event_keys), *event_keys]
    totals = enriched.groupBy("area_type").agg(F.count("*").alias("n_events"))
    sampled = top_per_group(enriched, ["area_type"], sort_keys, size, "pick_no").join(
        totals, "area_type"
    )
    detail_cols = [*event_keys, "duration_min", columns.of_level("peak")]
    return sampled.select("area_type", "pick_no", "n_events", *detail_cols)


def _join_overlapping_events(
    intervals: DataFrame, events: DataFrame, site: str
) -> DataFrame:
    """Join labelled intervals to overlapping events, with one row per pair and shared date."""
    # Clip to the site's event range so a very long interval doesn't explode into many empty dates.
    event_bounds = events.groupBy(site).agg(
        F.min("start_time").alias("since"), F.max("end_time").alias("until")
    )
    clipped = intervals.join(event_bounds, site).withColumns(
        {
            "since": F.greatest("since", "heard_from"),
            "until": F.least("until", "heard_to"),
        }
    )
    return join_on_keys(
        explode_to_cells(clipped, "since", "until", DAY),
        explode_to_cells(events, "start_time", "end_time", DAY),
        [CELL, site],
        (F.col("start_time") <= F.col("until")) & (F.col("end_time") >= F.col("since")),
    )


def _exceedances_by_setting(
    grid: Grid, windows: Sequence[int], k_sigmas: Sequence[float]
) -> BlockedSeries:
    """Build one series per site, window and ``k_sigma``, flagging rows above that threshold."""
    level = grid.columns.level
    series = grid.present(before=windows[-1] - 1)
    series, frame_stats = with_frame_stats(series, level, windows, grid.level_bound)
    stack_args = []
    for window, stats in zip(windows, frame_stats):
        stack_args += [F.lit(window), stats.mean, stats.std]
    per_window = F.stack(F.lit(len(windows)), *stack_args).alias(
        "window_min", "_mean", "_std"
    )
    rows = (
        series.rows.select("*", per_window)
        .filter(exceeds_threshold(level, F.col("_mean") + F.col("_std") * k_sigmas[0]))
        .withColumn("k_sigma", F.explode(F.lit(k_sigmas)))
        .withColumn(
            "exceeds",
            exceeds_threshold(level, F.col("_mean") + F.col("_std") * F.col("k_sigma")),
        )
    )
    return replace(series, rows=rows, keys=(*series.keys, "window_min", "k_sigma"))
