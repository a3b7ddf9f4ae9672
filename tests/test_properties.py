"""Property-based tests of cleaning and event detection against a row-by-row reference."""

import itertools
import math
import random
import statistics
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dinwatch import (
    CleaningRules,
    DetectorSettings,
    clean_grid,
    clean_readings,
    events_on_grid,
)
from dinwatch.operators.detection import readings_with_event_flag
from tests.builders import INF, NAN, START, table
from tests.comparing import assert_rows

RULES = st.builds(
    CleaningRules,
    laeq_max=st.sampled_from([70.0, 110.0, 1000.0]),
    outlier_strategy=st.sampled_from(["nan", "clip"]),
    step=st.sampled_from([timedelta(seconds=seconds) for seconds in (7.5, 60, 420)]),
)
SETTINGS = st.builds(
    DetectorSettings,
    window=st.integers(3, 40),
    k_sigma=st.sampled_from([-0.5, 0.0, 1.0, 2.0]),
    min_duration_min=st.sampled_from([0, 1.5, 3, 9]),
)


def generate_random_feed(seed, step):
    """Yield random-walk readings with gaps, duplicate or off-grid times, and bad levels or flags."""
    rng = random.Random(seed)

    def maybe_inject(anomalies, default):
        return rng.choice(anomalies) if rng.random() < 0.04 else default

    ids = iter(rng.sample(range(-5000, 5000), 1000))
    for site in ("A", "a", None):
        ts = START + rng.randrange(10**8) * timedelta(microseconds=1)
        level = 60.0
        for _ in range(150):
            ts += step * maybe_inject([0, 2, 50], 1)
            level = round(level + rng.choice([0, 0, -4, -0.3, 0.6, 4]), 1)
            levels = maybe_inject([None, NAN, INF, 5.0], level), maybe_inject(
                [None, 130.0], level + 5
            )
            flag = maybe_inject([None, "missing"], "OK")
            yield next(ids), maybe_inject(
                [None, ts + step / 3], ts
            ), site, *levels, flag, ts


def reference_clean_level(row, rules):
    laeq, lamax, flag = row[3:6]
    if laeq is None or math.isnan(laeq) or flag == "missing":
        return None
    if rules.clips:
        return min(max(laeq, rules.laeq_min), rules.laeq_max)
    lamax_is_valid = lamax is None or rules.lamax_min <= lamax <= rules.lamax_max
    return laeq if lamax_is_valid and rules.laeq_min <= laeq <= rules.laeq_max else None


def reference_clean_series(feed, site, rules):
    latest_by_ts = {
        row[1]: reference_clean_level(row, rules)
        for row in sorted(feed)
        if row[2] == site
    }
    latest_by_ts.pop(None, None)
    n_steps = (max(latest_by_ts) - min(latest_by_ts)) // rules.step + 1
    timestamps = [min(latest_by_ts) + i * rules.step for i in range(n_steps)]
    return {ts: latest_by_ts.get(ts) for ts in timestamps}


def reference_events(series, detector):
    timestamps = list(series)
    levels = list(series.values())

    def exceeds_threshold(i):
        frame = levels[max(0, i - detector.window + 1) : i + 1]
        values = [level for level in frame if level is not None]
        if levels[i] is None or len(values) < max(3, detector.window // 3):
            return False
        threshold = statistics.mean(values) + detector.k_sigma * statistics.stdev(
            values
        )
        return levels[i] - threshold > 1e-9

    for is_exceedance, run in itertools.groupby(
        range(len(timestamps)), exceeds_threshold
    ):
        indices = list(run)
        start = timestamps[indices[0]]
        end = timestamps[indices[-1]]
        duration_min = (end - start) / timedelta(minutes=1) + 1
        if is_exceedance and duration_min >= detector.min_duration_min:
            event_levels = [levels[i] for i in indices]
            yield start, end, int(duration_min), max(event_levels), statistics.mean(
                event_levels
            )


@settings(
    max_examples=12,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(seed=st.integers(0, 10**6), rules=RULES, detector=SETTINGS)
def test_pipeline_matches_reference(spark, tiny_blocks, seed, rules, detector):
    feed = list(generate_random_feed(seed, rules.step))
    series = {site: reference_clean_series(feed, site, rules) for site in "Aa"}
    expected_rows = [(site, *row) for site in series for row in series[site].items()]
    expected_events = [
        (site, *event)
        for site in series
        for event in reference_events(series[site], detector)
    ]
    expected_flags = [
        (
            site,
            ts,
            any(
                event_site == site and start <= ts <= end
                for event_site, start, end, *_ in expected_events
            ),
        )
        for site, ts, level in expected_rows
        if level is not None
    ]

    raw_df = table(spark, feed, "readings")
    grid = clean_grid(raw_df, rules)
    assert_rows(
        clean_readings(raw_df, rules).select("site", "ts", "laeq_db"), expected_rows
    )
    assert_rows(events_on_grid(grid, detector), expected_events)
    assert_rows(
        readings_with_event_flag(grid, detector).select("site", "ts", "in_event"),
        expected_flags,
    )
