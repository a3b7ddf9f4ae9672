"""Tests for fitted and iterative level profiles against reference implementations."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest

from dinwatch.operators.segmentation import detect_level_shifts
from dinwatch.operators.sigma_clipping import sigma_clipped_background
from dinwatch.plans import percentiles
from dinwatch.queries import cleaning, inputs, profiles
from tests.builders import (
    START,
    at,
    collect_by_site,
    make_minute_readings,
    reading,
    table,
)
from tests.comparing import assert_rows, data_dir


def iter_site_days(usable_df):
    for site, rows in collect_by_site(usable_df).items():
        for date, day_rows in itertools.groupby(rows, key=lambda row: row.ts.date()):
            yield site, date, list(day_rows)


def reference_sigma_clipping(usable_df):
    for site, date, rows in iter_site_days(usable_df):
        levels = np.array([row.laeq_db for row in rows])
        n_iterations = 0
        while len(levels) >= 5:
            inliers = levels[levels - (levels.mean() + 2 * levels.std(ddof=1)) <= 1e-9]
            if len(inliers) == len(levels):
                break
            levels, n_iterations = inliers, n_iterations + 1
        yield site, date, len(rows), n_iterations, len(
            levels
        ), levels.mean(), levels.max()


def test_sigma_clipping_matches_reference(spark, awkward_dir):
    iteration_counts = []
    for folder in (awkward_dir, data_dir("sf0.001")):
        expected = list(reference_sigma_clipping(inputs.usable(spark, folder)))
        assert_rows(profiles.sigma_clipped_background(spark, folder), expected)
        iteration_counts += [row[3] for row in expected]
    assert max(iteration_counts) > 5


@pytest.mark.parametrize("few_values", [True, False])
def test_both_sigma_clipping_strategies_match_reference(spark, monkeypatch, few_values):
    monkeypatch.setattr(percentiles, "FEW_VALUES", 1)
    levels_by_site = {
        "A": [50, 51] * 10 + [58, 70, 70, 100],
        "constant": [50.3] * 30,
        "few": [40, 40, 40, 99],
    }
    rows = [
        row
        for site, levels in levels_by_site.items()
        for row in make_minute_readings(levels, site)
    ]
    usable_df = table(spark, rows, "readings")
    assert_rows(
        sigma_clipped_background(usable_df, few_values=few_values),
        reference_sigma_clipping(usable_df),
    )


def test_autocorrelation_matches_pairwise_computation(spark, awkward_dir, tiny_blocks):
    expected = []
    clean_df = cleaning.clean_readings(spark, awkward_dir)
    for site, rows in collect_by_site(clean_df).items():
        levels = np.array([row.laeq_db for row in rows], float)
        is_present = ~np.isnan(levels)
        if is_present.sum() > 30:
            deviations = np.nan_to_num(levels - np.nanmean(levels))
            has_variance = np.nanmin(levels) < np.nanmax(levels)
            for lag in range(1, 1441):
                if (n_pairs := (is_present[lag:] & is_present[:-lag]).sum()) >= 30:
                    lagged_product = deviations[lag:] @ deviations[:-lag]
                    autocorrelation = (
                        lagged_product / (deviations @ deviations)
                        if has_variance
                        else None
                    )
                    expected.append((site, lag, n_pairs, autocorrelation))
    assert max(row[1] for row in expected) == 1440
    assert_rows(profiles.level_autocorrelation(spark, awkward_dir), expected)


def test_daily_cycle_matches_least_squares_fit(spark, awkward_dir):
    expected = []
    for site, rows in collect_by_site(inputs.usable(spark, awkward_dir)).items():
        if len({row.ts.hour for row in rows}) >= 12:
            day = timedelta(days=1)
            angles = np.array(
                [(row.ts - START) % day / day * 2 * np.pi for row in rows]
            )
            design_matrix = np.column_stack(
                [np.ones(len(rows)), np.sin(angles), np.cos(angles)]
            )
            coeffs, (sse,), *_ = np.linalg.lstsq(
                design_matrix, [row.laeq_db for row in rows]
            )
            expected.append(
                (
                    site,
                    len(rows),
                    *coeffs,
                    np.hypot(*coeffs[1:]),
                    (sse / len(rows)) ** 0.5,
                )
            )
    assert len(expected) == 2
    assert_rows(profiles.daily_cycle_fit(spark, awkward_dir), expected)


def reference_binary_segmentation(site, dates, levels):
    def compute_sse(split):
        return round(
            levels[:split].var() * split + levels[split:].var() * (len(levels) - split),
            6,
        )

    split = min(range(2, len(levels) - 1), key=compute_sse, default=None)
    if split and round(abs(levels[:split].mean() - levels[split:].mean()), 6) > 3:
        yield from reference_binary_segmentation(site, dates[:split], levels[:split])
        yield from reference_binary_segmentation(site, dates[split:], levels[split:])
    else:
        yield site, dates[0], dates[-1], len(dates), levels.mean()


def test_level_shifts_match_reference(spark):
    rng = random.Random(2)
    levels_by_site = {
        "steps": [50 + 5 * (day // 7 % 3) + rng.gauss(0, 1) for day in range(60)],
        "tie": [50, 50, 60, 60, 70, 70, 60, 60, 50, 50],
        "just 3": [50, 50, 53, 53],
        "short": [40, 80, 80],
    }
    rows, expected = [], []
    for site, levels in levels_by_site.items():
        for day, level in enumerate(levels):
            rows += [
                reading((2 * day * 24 + hour) * 60, level, site) for hour in range(20)
            ]
            rows += [
                reading((2 * day * 24 + 24 + hour) * 60, 99, site) for hour in range(19)
            ]
        dates = [at(2 * day * 1440).date() for day in range(len(levels))]
        expected += reference_binary_segmentation(site, dates, np.array(levels))
    assert len(expected) > 8
    assert_rows(detect_level_shifts(table(spark, rows, "readings")), expected)


def test_level_shifts_exclude_low_coverage_dates(spark, awkward_dir):
    expected = [
        (site, date, date, 1, np.mean([row.laeq_db for row in rows]))
        for site, date, rows in iter_site_days(inputs.usable(spark, awkward_dir))
        if len({row.ts.hour for row in rows}) >= 20
    ]
    assert len(expected) == 1
    assert_rows(profiles.level_shifts(spark, awkward_dir), expected)
