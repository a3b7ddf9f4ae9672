"""Tests for rolling statistics and smoothing against reference implementations."""

import random
import statistics
from datetime import timedelta

import pytest

from dinwatch import add_rolling_stats
from dinwatch.operators.smoothing import smooth_by_elapsed_time
from dinwatch.queries import inputs
from dinwatch.queries.series import smoothed_baseline
from tests.builders import (
    NAN,
    at,
    collect_by_site,
    make_minute_readings,
    reading,
    table,
)
from tests.comparing import assert_rows

HINT_COMBINATIONS = [
    {},
    {"step": "1min"},
    {"level_bound": 110},
    {"step": "1min", "level_bound": 110},
]


def compute_rolling_statistics(series, window=15, **hints):
    stats_df = add_rolling_stats(series, window, **hints)
    assert stats_df.columns[:-2] == series.columns
    return stats_df.select("ts", *stats_df.columns[-2:])


@pytest.mark.parametrize("hints", HINT_COMBINATIONS)
def test_missing_values_count_toward_window_size_but_not_statistics(spark, hints):
    series = table(
        spark, make_minute_readings([50, 52, None, 54, 56, 58, NAN, 70]), "readings"
    )
    null_rows = [(at(minute), None, None) for minute in range(8)]
    stats_rows = [
        (at(5), 54, 10**0.5),
        (at(6), 54, 10**0.5),
        (at(7), 170 / 3, (152 / 3) ** 0.5),
    ]
    assert_rows(compute_rolling_statistics(series, **hints), null_rows[:5] + stats_rows)
    assert_rows(
        compute_rolling_statistics(series, 3, **hints),
        [*null_rows[:5], (at(5), 56, 2), *null_rows[6:]],
    )


@pytest.mark.parametrize("hints", HINT_COMBINATIONS[1::2])
def test_constant_series_has_exact_mean_and_zero_stddev(spark, hints):
    levels = [tenths / 10 for tenths in range(200, 1101, 7)] + [200 / 3, 50.00005]
    rows = [
        row
        for level in levels
        for row in make_minute_readings([level] * 20, str(level))
    ]
    stats_df = add_rolling_stats(table(spark, rows, "readings"), **hints).dropna()
    assert stats_df.count() == 16 * len(levels)
    assert stats_df.filter(
        "laeq_roll_mean_15min <> laeq_db OR laeq_roll_std_15min <> 0"
    ).isEmpty()


@pytest.mark.parametrize(("window", "bound"), [(4, None), (40, 200), (1600, 200)])
def test_rolling_stats_match_reference_on_irregular_timestamps(
    spark, tiny_blocks, window, bound
):
    rng = random.Random(window)
    minutes = sorted(rng.sample(range(50_000), 1900))
    levels = [
        rng.choice([None, -199.5, *[rng.uniform(190, 200)] * 30]) for _ in minutes
    ]
    expected = []
    for i, minute in enumerate(minutes):
        values = [
            level
            for level in levels[max(0, i - window + 1) : i + 1]
            if level is not None
        ]
        has_min_samples = len(values) >= max(3, window // 3)
        stats = (
            (statistics.fmean(values), statistics.stdev(values))
            if has_min_samples
            else (None, None)
        )
        expected.append((at(minute), *stats))
    series = table(spark, list(map(reading, minutes, levels)), "readings")
    assert_rows(compute_rolling_statistics(series, window, level_bound=bound), expected)


def test_rejects_window_smaller_than_three(spark):
    with pytest.raises(ValueError, match="at least 3"):
        add_rolling_stats(table(spark, [], "readings"), 2)


def reference_ewma(usable_df, half_life):
    for site, rows in collect_by_site(usable_df).items():
        smoothed = rows[0].laeq_db
        previous_ts = rows[0].ts
        for row in rows:
            decay = 0.5 ** ((row.ts - previous_ts) / half_life)
            smoothed = decay * smoothed + (1 - decay) * row.laeq_db
            previous_ts = row.ts
            yield site, row.ts, row.laeq_db, smoothed


def test_smoothing_matches_reference_ewma(spark, awkward_dir, tiny_blocks):
    expected = reference_ewma(inputs.usable(spark, awkward_dir), timedelta(minutes=15))
    assert_rows(smoothed_baseline(spark, awkward_dir), expected)


@pytest.mark.parametrize("half_life", [timedelta(seconds=2), timedelta(days=3)])
def test_smoothing_supports_custom_half_life(spark, awkward_dir, half_life):
    usable_df = inputs.usable(spark, awkward_dir)
    smoothed_df = smooth_by_elapsed_time(usable_df, half_life)
    expected = reference_ewma(usable_df, half_life)
    assert_rows(smoothed_df.select("site", "ts", "laeq_db", "smoothed_db"), expected)
