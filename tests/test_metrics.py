"""Tests for metrics aggregated by time bucket and calendar period."""

import random
import re
from datetime import datetime

import pandas as pd
import pytest

from dinwatch import METER_COLUMNS, clean_grid, grid_metrics, window_metrics
from dinwatch.operators.metrics import metrics_by_width
from dinwatch.queries import inputs
from tests.builders import at, table
from tests.comparing import assert_rows
from tests.test_plans import get_final_plan

SCHEMA = "ts timestamp_ntz, site string, laeq_db double, lamax_db double"
LEVELS = {
    10: (50, 55),
    20: (52, 57),
    30: (54, 59),
    40: (None, 80),
    59: (70, 75),
    120: (60, 65),
}
ALL_READINGS_METRICS = (57.2, 68, 80, 5, "A")


@pytest.fixture
def series(spark):
    return table(
        spark, [(at(minute), "A", *levels) for minute, levels in LEVELS.items()], SCHEMA
    )


@pytest.mark.parametrize("few_values", [True, False])
def test_hourly_metrics_include_empty_buckets(series, few_values):
    assert_rows(
        window_metrics(series, few_values=few_values),
        [
            (at(0), 56.5, 67.6, 80, 4, "A"),
            (at(60), None, None, None, 0, "A"),
            (at(120), 60, 60, 65, 1, "A"),
        ],
    )


@pytest.mark.parametrize(("width", "day"), [("5h", 1), ("W", 4), ("ME", 31)])
def test_bucket_labels(series, width, day):
    assert_rows(
        window_metrics(series, width), [(datetime(2026, 1, day), *ALL_READINGS_METRICS)]
    )


@pytest.fixture
def scattered(spark):
    rng = random.Random(3)
    minutes = rng.sample(range(-30_000, 9000), 150) + rng.sample(
        range(200_000, 200_300), 150
    )
    rows = [
        (at(minute), rng.choice("AB"), rng.choice([None, *range(40, 70)]), 80.0)
        for minute in minutes
    ]
    return table(spark, rows, SCHEMA)


def resample_with_pandas(df, width):
    expected = []
    for site, site_pdf in df.toArrow().to_pandas().set_index("ts").groupby("site"):
        levels = site_pdf.laeq_db.resample(width)
        maxima = site_pdf.lamax_db.resample(width)
        metrics = pd.concat(
            [levels.mean(), levels.quantile(0.95), maxima.max(), levels.count()], axis=1
        )
        expected += [
            (*(None if pd.isna(value) else value for value in row), site)
            for row in metrics.itertuples()
        ]
    return expected


@pytest.mark.parametrize(
    "width", ["47min", "30min", "7h", "2D", "W", "MS", "QS", "QE", "YS", "YE"]
)
def test_buckets_match_pandas(scattered, width):
    expected = resample_with_pandas(scattered, width)
    assert_rows(window_metrics(scattered, width, few_values=True), expected)


def test_compound_and_multiple_widths_match_pandas(scattered):
    widths = [
        "1h30min",
        "1D7h",
        "45min",
        "W-MON",
        "2W",
        "3W-WED",
        "2MS",
        "2ME",
        "2QS",
        "3QE",
    ]
    expected = [
        (row[-1], width, *row[:-1])
        for width in widths
        for row in resample_with_pandas(scattered, width)
    ]
    assert_rows(metrics_by_width(scattered, widths), expected)


def test_all_widths_share_one_shuffle_of_the_readings(spark, awkward_dir):
    current_df = inputs.current(spark, awkward_dir)
    plan = get_final_plan(
        metrics_by_width(current_df, ["1h30min", "W-MON", "2MS"], few_values=True)
    )
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(_slice#\d+, site#\d+, laeq_db", plan
            )
        )
        == 1
    )
    assert len(re.findall(r"FileScan parquet \[reading_id", plan)) == 1
    [generate_node] = re.findall(r"Generate inline.*", plan)
    assert "_weight" in generate_node


@pytest.mark.parametrize("width", ["", "0W", "W-SOON", "1h30", "fortnight", "-1h"])
def test_invalid_width_raises(series, width):
    with pytest.raises(ValueError, match="width"):
        metrics_by_width(series, [width])


def test_output_column_names_derive_from_input_names(series):
    renamed_df = series.toDF("timestamp", "site", "LAeq_dB", "LAmax_dB")
    names = window_metrics(renamed_df, columns=METER_COLUMNS).columns
    assert names == [
        "timestamp",
        "LAeq_mean",
        "LAeq_p95",
        "LAmax_max",
        "n_samples",
        "site",
    ]


@pytest.mark.parametrize("width", ["5h", "90s"])
def test_grid_metrics_rejects_misaligned_widths(series, width):
    with pytest.raises(ValueError):
        grid_metrics(clean_grid(series), width)
