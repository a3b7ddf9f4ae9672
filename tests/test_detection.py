"""Tests for the adaptive event detector and its variants."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dinwatch import (
    DetectorSettings,
    add_rolling_stats,
    clean_grid,
    clean_readings,
    detect_events,
    events_on_grid,
    mark_events,
)
from dinwatch.operators.areas import events_by_area
from dinwatch.operators.baseline_walk import BaselineRule, find_exceedances
from dinwatch.operators.detection import label_runs, summarize_runs
from dinwatch.operators.frozen_baseline import (
    STEADY_SOUND_SETTINGS,
    events_with_frozen_baseline,
)
from dinwatch.operators.tuning import sample_events_for_review
from dinwatch.queries import detection as queries
from dinwatch.queries import inputs
from tests.builders import (
    NAN,
    QUIET,
    RAMP,
    at,
    collect_by_site,
    make_minute_readings,
    table,
)
from tests.comparing import assert_rows, assert_same

FLAGGED_SCHEMA = "site string, ts timestamp_ntz, laeq_db double, exceeds boolean"

ENDINGS = {
    "ramp": [*RAMP, *QUIET],
    "open end": RAMP[:3],
    "too short": [*RAMP[:2], *QUIET],
    "flat step": [70.0] * 6 + QUIET,
    "split": [56, 60, None, 64, 68, *QUIET],
}


def test_detects_only_sustained_exceedances(spark):
    rows = [
        row
        for site, tail in ENDINGS.items()
        for row in make_minute_readings(QUIET + tail, site)
    ]
    raw = table(spark, rows + make_minute_readings([50.3] * 40, "stuck"), "readings")
    expected = [
        ("ramp", at(20), at(23), 4, 68, 62),
        ("open end", at(20), at(22), 3, 64, 60),
    ]
    assert_rows(events_on_grid(clean_grid(raw)), expected)
    assert_rows(detect_events(add_rolling_stats(clean_readings(raw))), expected)


def test_runs_use_consecutive_rows_and_durations_use_timestamps(spark, tiny_blocks):
    flags = {
        0: True,
        5: True,
        6: False,
        7: True,
        9.5: True,
        10: False,
        11: True,
        12.9: True,
    }
    flagged = table(
        spark,
        [("A", at(minute), 60, flag) for minute, flag in flags.items()],
        FLAGGED_SCHEMA,
    )
    assert_rows(
        summarize_runs(flagged),
        [("A", at(0), at(5), 6, 60, 60), ("A", at(7), at(9.5), 3, 60, 60)],
    )
    assert_rows(
        label_runs(flagged).select("ts", "run_no"),
        zip(map(at, flags), [1, 1, 2, 3, 3, 4, 5, 5]),
    )


@pytest.mark.parametrize("step", [None, "1min"])
def test_run_can_span_multiple_blocks(spark, tiny_blocks, step):
    flagged = table(
        spark,
        [("A", at(minute), minute, minute > 2) for minute in range(100)],
        FLAGGED_SCHEMA,
    )
    assert_rows(summarize_runs(flagged, step=step), [("A", at(3), at(99), 97, 99, 51)])


def test_staged_detection_matches_single_pass(spark, awkward_dir):
    raw = inputs.raw(spark, awkward_dir)
    settings = DetectorSettings(9, 1.25, 2)
    rolling = add_rolling_stats(clean_readings(raw), 9)
    rolling = rolling.withColumnRenamed("laeq_roll_mean_9min", "mean")
    events = detect_events(rolling, settings, statistics=("mean", "laeq_roll_std_9min"))
    assert_same(events, events_on_grid(clean_grid(raw.repartition(5)), settings))


def test_in_event_row_count_equals_total_event_duration(spark, awkward_dir):
    clean = clean_readings(inputs.raw(spark, awkward_dir))
    events = inputs.events(spark, awkward_dir)
    in_event_counts = Counter(
        mark_events(clean, events).toArrow()["in_event"].to_pylist()
    )
    assert in_event_counts.total() == clean.count()
    assert in_event_counts[True] == events.groupBy().sum("duration_min").first()[0] > 0


@pytest.mark.parametrize(
    ("setting", "value"),
    [("window_min", 2), ("k_sigma", NAN), ("lamax_min", NAN), ("laeq_min", 111.0)],
)
def test_invalid_area_settings_raise(spark, setting, value):
    column_names = table(spark, [], "area_settings").columns
    row = tuple(
        {"area_type": "park", setting: value}.get(name) for name in column_names
    )
    with pytest.raises(ValueError, match="park"):
        events_by_area(
            table(spark, [], "readings"),
            table(spark, [], "sites"),
            table(spark, [row], "area_settings"),
        )


def reference_frozen_baseline_events(clean, settings):
    for site, rows in collect_by_site(clean).items():
        baseline, flags = [], []
        for row in rows:
            values = [
                level for level in baseline[-settings.window :] if level is not None
            ]
            can_evaluate = row.laeq_db is not None and len(values) >= max(
                3, settings.window // 3
            )
            flags.append(
                can_evaluate
                and row.laeq_db
                - np.mean(values)
                - settings.k_sigma * np.std(values, ddof=1)
                > 1e-9
            )
            baseline.append(None if flags[-1] else row.laeq_db)
        for exceeds, pairs in itertools.groupby(
            zip(flags, rows), key=lambda pair: pair[0]
        ):
            run = [row for _, row in pairs]
            if exceeds and len(run) >= settings.min_duration_min:
                levels = [row.laeq_db for row in run]
                yield site, run[0].ts, run[-1].ts, len(run), max(levels), np.mean(
                    levels
                )


def test_frozen_baseline_detects_steady_sounds(spark):
    rows = make_minute_readings([50] * 60 + [70] * 10) + make_minute_readings(
        [50] * 60 + [70] * 99, "B"
    )
    events = events_with_frozen_baseline(clean_grid(table(spark, rows, "readings")))
    assert_rows(
        events, [("A", at(60), at(69), 10, 70, 70), ("B", at(60), at(100), 41, 70, 70)]
    )


def test_frozen_baseline_matches_sequential_reference(spark, awkward_dir, tiny_blocks):
    expected = list(
        reference_frozen_baseline_events(
            clean_readings(inputs.raw(spark, awkward_dir)), STEADY_SOUND_SETTINGS
        )
    )
    assert len(expected) > 10
    assert_rows(queries.detect_events_frozen_baseline(spark, awkward_dir), expected)


def test_frozen_baseline_corrects_wrong_warmup_state(spark, tiny_blocks):
    # On a steady ramp, flags always depend on the initial state, so warm-up estimates are wrong.
    raw = table(
        spark,
        make_minute_readings([30 + minute / 2 for minute in range(150)]),
        "readings",
    )
    settings = DetectorSettings(window=6, k_sigma=1.0)
    expected = list(reference_frozen_baseline_events(clean_readings(raw), settings))
    assert len(expected) > 10
    assert_rows(events_with_frozen_baseline(clean_grid(raw), settings), expected)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_frozen_baseline_scans_sequentially_only_near_exceedances(monkeypatch, scale):
    batch_sizes, is_above = [], BaselineRule.is_above
    monkeypatch.setattr(
        BaselineRule,
        "is_above",
        lambda *args: batch_sizes.append(len(args[1])) or is_above(*args),
    )
    levels = [scale * (70.0 if 2000 <= step < 2010 else 50.0) for step in range(3600)]
    steps = pa.array([list(range(3600))] * 5)
    blocks = steps, pa.array([levels] * 5), pa.nulls(5, steps.type)
    exceedances = find_exceedances(*blocks, BaselineRule(60, 20, 3.0, 1e-9))
    assert exceedances.field("step").to_pylist() == [list(range(2000, 2010))] * 5
    assert batch_sizes == [5 * 3600] + [5] * 70


def test_review_sample_has_expected_size_per_area(spark, awkward_dir):
    area_by_site = {
        row.site: row.area_type or "UNKNOWN"
        for row in inputs.sites(spark, awkward_dir).collect()
    }
    events = (
        inputs.events(spark, awkward_dir)
        .select("site", "start_time", "duration_min", "laeq_peak")
        .collect()
    )
    sample = queries.event_review_sample(spark, awkward_dir).collect()
    totals = Counter(area_by_site.get(event.site, "UNKNOWN") for event in events)
    assert min(totals.values()) < 20 < max(totals.values())
    assert sorted(row[:3] for row in sample) == sorted(
        (area, i + 1, total)
        for area, total in totals.items()
        for i in range(min(total, 20))
    )
    assert len({row[3:] for row in sample} & set(events)) == len(sample)


def test_review_sample_is_uniform_and_deterministic(spark):
    rows = [("AB"[minute % 4 == 0], at(minute), 3, 60.0) for minute in range(4000)]
    schema = (
        "site string, start_time timestamp_ntz, duration_min bigint, laeq_peak double"
    )
    sites = table(spark, [], "sites")
    sample = sample_events_for_review(table(spark, rows, schema), sites, size=1000)
    random.Random(0).shuffle(rows)
    assert_same(
        sample_events_for_review(
            table(spark, rows, schema).repartition(3), sites, size=1000
        ),
        sample,
    )
    assert sample.filter("site = 'B'").count() == pytest.approx(250, abs=45)
    assert sample.filter("day(start_time) = 1").count() == pytest.approx(360, abs=50)
