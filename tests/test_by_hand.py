"""Query tests on small inputs with hand-computed results, covering both sides of each boundary."""

from datetime import date
from math import log10

import pyarrow.parquet as pq
import pytest

from dinwatch.queries.catalog import all_queries
from tests.awkward_tables import EVENTS_SCHEMA
from tests.builders import (
    NAN,
    QUIET,
    RAMP,
    make_arrow_table,
    at,
    make_minute_readings,
    reading,
)
from tests.comparing import assert_rows

MINUTES_PER_DAY = 1440
MICROSECOND = 1 / 60e6
# Twenty baseline rows followed by one four-row event with a peak of 68 and a mean of 62.
EVENT_LEVELS = QUIET + RAMP


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on the given readings and other tables."""

    def run_query(name, readings=(), **tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for table_name, rows in {"readings": readings, **tables}.items():
            schema = EVENTS_SCHEMA if table_name == "events" else table_name
            pq.write_table(
                make_arrow_table(rows, schema), input_dir / f"{table_name}.parquet"
            )
        return all_queries()[name].run(spark, str(input_dir))

    return run_query


def january(day):
    return date(2026, 1, day)


def make_event_readings(site, *starts):
    """Build readings with one event starting at each given minute offset."""
    return [
        row
        for start in starts
        for row in make_minute_readings(EVENT_LEVELS, site, start - len(QUIET))
    ]


def make_site_row(site, x=None, y=None, area_type=None, district=None):
    return site, district, area_type, x, y, None


def make_area_settings_row(area_type, **settings):
    setting_names = (
        *(
            "laeq_min",
            "laeq_max",
            "lamax_min",
            "lamax_max",
            "outlier_strategy",
            "window_min",
        ),
        *("k_sigma", "min_duration_min", "day_limit_db", "night_limit_db"),
    )
    return area_type, *map(settings.get, setting_names)


def total_energy(*levels):
    return sum(10 ** (level / 10) for level in levels)


def test_detect_events_applies_area_settings(run):
    areas = [
        make_area_settings_row("plain"),
        make_area_settings_row("four", min_duration_min=4),
        make_area_settings_row("five", min_duration_min=5),
        make_area_settings_row("deaf", k_sigma=3.0),
        make_area_settings_row("short", window_min=5),
        make_area_settings_row("blanked", laeq_max=64.0),
        make_area_settings_row("clipped", laeq_max=67.0, outlier_strategy="CLIP"),
    ]
    sites = [make_site_row(name, area_type=name) for name, *_ in areas]
    sites.append(make_site_row("cased", area_type="Deaf"))
    readings = [
        row for site, *_ in sites for row in make_event_readings(site, 20)
    ] + make_event_readings("unlisted", 20)
    assert_rows(
        run("detect_events_by_area", readings, sites=sites, area_settings=areas),
        [
            (site, at(20), at(23), 4, 68, 62)
            for site in ("plain", "four", "cased", "unlisted")
        ]
        + [
            ("blanked", at(20), at(22), 3, 64, 60),
            ("clipped", at(20), at(23), 4, 67, 61.75),
        ],
    )


def test_detects_events_in_irregular_series(run):
    tails = {
        "enough": [(20, 60), (22, 70)],
        "short": [(20, 60), (22 - MICROSECOND, 70)],
        "bridged": [(20, 60), (500.5, 70)],
        "split": [(20, 60), (21, None), (30, 70)],
    }
    rows = [row for site in tails for row in make_minute_readings(QUIET, site)]
    rows += [reading(*point, site) for site, tail in tails.items() for point in tail]
    assert_rows(
        run("detect_events_irregular", rows),
        [
            ("enough", at(20), at(22), 3, 70, 65),
            ("bridged", at(20), at(500.5), 481, 70, 65),
        ],
    )


def test_detects_events_in_non_acoustic_signal(run):
    # A step change has z-scores of 3.61, 2.46, 1.93, 1.60 and 1.37, giving four exceedances.
    values = ([0.0] * 15 + [900.0] * 5) * 2
    rows = [(n, at(n), "load", value) for n, value in enumerate(values)]
    rows += [
        (n, at(n), "broken", NAN if n == 17 else value)
        for n, value in enumerate(values[:19])
    ]
    assert_rows(
        run("detect_events_other_signal", events=rows),
        [
            ("load", 1, at(15), at(18), 4, 900, 900),
            ("load", 2, at(35), at(38), 4, 900, 900),
        ],
    )


def test_threshold_sweep_on_step_change(run):
    def count_exceedances(window, k_sigma):
        z_scores = [
            ((window - n) * (window - 1) / (window * n)) ** 0.5
            for n in range(1, window)
        ]
        return sum(z_score > k_sigma for z_score in z_scores)

    expected = []
    for window in (15, 30, 60):
        for k_sigma in (1.5, 2, 2.5, 3):
            duration = count_exceedances(window, k_sigma)
            for min_duration in (2, 3, 5):
                event_stats = (
                    (1, 1, duration, 70)
                    if duration >= min_duration
                    else (0, 0, 0, None)
                )
                expected.append((window, k_sigma, min_duration, *event_stats))
    assert_rows(
        run("threshold_sweep", make_minute_readings([50] * 60 + [70] * 30)), expected
    )


def test_recall_matches_labels_on_inclusive_event_bounds(run):
    spans = [
        (10, 20),
        (23, 30),
        (23, 30),
        (10, 20 - MICROSECOND),
        (23 + MICROSECOND, 30),
        (22, 21),
    ]
    labels = [
        (n, "A", at(a), at(b), "truck", None, None) for n, (a, b) in enumerate(spans)
    ]
    labels += [
        (8, "B", at(0), at(99), "siren", None, None),
        (9, "A", at(0), None, "x", None, None),
    ]
    assert_rows(
        run(
            "detector_recall_by_source",
            make_event_readings("A", 20),
            sound_labels=labels,
        ),
        [("truck", 4, 2, 0.5, 68), ("siren", 1, 0, 0, None)],
    )


def test_quality_summary_counts_invalid_rows_by_reason(run):
    rows = make_minute_readings([20, 110, 19.9, 110.1, None]) + [
        reading(7, 500, flag="missing")
    ]
    rows += [reading(0, 5, reading_id=-1), reading(5.5, 50), reading(0, None, "dead")]
    assert_rows(
        run("quality_summary", rows),
        [("A", 8, 2, 6, 2, 1, 2, 1), ("dead", 1, 0, 1, 0, 0, 0, 1)],
    )


def test_completeness_uses_45_row_hourly_minimum_and_7_day_window(run):
    rows = make_minute_readings([50] * 45) + make_minute_readings([50] * 44, first=60)
    assert_rows(
        run("daily_completeness", [*rows, reading(7 * MINUTES_PER_DAY, 50)]),
        [
            (
                "A",
                january(1),
                MINUTES_PER_DAY,
                89,
                1,
                89 / MINUTES_PER_DAY,
                89 / MINUTES_PER_DAY,
            )
        ]
        + [
            ("A", january(day), MINUTES_PER_DAY, 0, 0, 0, 89 / (day * MINUTES_PER_DAY))
            for day in range(2, 8)
        ]
        + [("A", january(8), 1, 1, 0, 1, 1 / (6 * MINUTES_PER_DAY + 1))],
    )


def test_duplicate_key_audit_counts_rows_messages_and_versions(run):
    versions = [(None, 1, 1), (None, 1, 1), (NAN, 2, 9), (50, 3, 2)]
    rows = [
        reading(0, level, reading_id=reading_id, delay=delay)
        for level, reading_id, delay in versions
    ]
    assert_rows(
        run("duplicate_key_audit", [*rows, reading(0, 50, "a"), reading(1, 50)]),
        [("A", at(0), 4, 3, 2, 3, at(9))],
    )


def test_grid_fit_audit_reports_timestamp_alignment(run):
    rows = [reading(minute, None) for minute in (0.5, 1.5, 1.5, 2, 4.25)] + [
        reading(0, 50, "B")
    ]
    assert_rows(
        run("grid_fit_audit", rows),
        [
            ("A", at(0.5), at(4.25), 4, 2, 2, 0.5, 135),
            ("B", at(0), at(0), 1, 1, 0, 1, None),
        ],
    )


def test_sampling_step_uses_later_reading_date_and_breaks_ties_by_shortest(run):
    rows = [reading(minute, 50) for minute in (-5, 0, 5, 6, 7, 7.5)]
    assert_rows(run("sampling_step_profile", rows), [("A", january(1), 5, 60, 1, 2)])


def test_site_register_audit_reports_mismatched_sites(run):
    rows = [
        reading(0, 50),
        reading(1, 50, "a "),
        reading(2, 50, "C"),
        reading(3, 50, "C"),
    ]
    assert_rows(
        run(
            "site_register_audit", rows, sites=[make_site_row("A"), make_site_row("B")]
        ),
        [
            ("a ", "misspelt", "A", 1, at(1)),
            ("B", "silent", None, 0, None),
            ("C", "unlisted", None, 2, at(3)),
        ],
    )


def test_arrival_delay_profile_counts_late_early_and_out_of_order_messages(run):
    delays = {0: 121, 1: 120, 2: 0, 200: -1, 201: 1}
    rows = [reading(minute, 50, delay=delay) for minute, delay in delays.items()]
    assert_rows(
        run("arrival_delay_profile", rows * 2), [("A", 5, 1, 1, 2, 60, 7257.6, 7260)]
    )


def test_outage_requires_five_consecutive_missing_rows(run):
    rows = make_minute_readings([50, *[None] * 4, 51]) + make_minute_readings(
        [52, *[None] * 5], first=11
    )
    assert_rows(
        run("data_outages", rows),
        [("A", at(6), at(10), 5, 51, 52), ("A", at(12), at(16), 5, 52, None)],
    )


def test_stuck_sensor_run_requires_ten_identical_levels(run):
    rows = make_minute_readings([50] * 9 + [51] * 5 + [None] + [51] * 4) + [
        reading(900, 51)
    ]
    assert_rows(
        run("stuck_sensor_runs", rows + rows[:9]), [("A", at(9), at(900), 51, 10)]
    )


def test_spike_requires_12_db_above_median_and_6_db_above_neighbours(run):
    cases = {"spike": [56, 62, 50], "low": [50, 61.9, 50], "wide": [50, 62, 56.1]}
    rows = [
        row
        for site, levels in cases.items()
        for row in make_minute_readings([50] * 4 + levels + [50] * 4, site)
    ]
    rows += make_minute_readings([50, 50, 90], "last")
    rows += make_minute_readings([30, 50, 50, 50, 30, 30, 62, 40], "five")
    assert_rows(
        run("isolated_spikes", rows),
        [("spike", at(5), 62, 50, False), ("five", at(6), 62, 45, False)],
    )


def test_interpolates_gaps_of_up_to_five_rows(run):
    rows = [reading(0, None), reading(1, 50), reading(7, 56), reading(14, 60)]
    states = {minute: (None, "missing") for minute in range(15)}
    states |= {minute: (49 + minute, "filled") for minute in range(2, 7)}
    states |= {1: (50, "measured"), 7: (56, "measured"), 14: (60, "measured")}
    assert_rows(
        run("fill_short_gaps", rows),
        [("A", at(m), *state) for m, state in states.items()],
    )


def test_resample_to_minutes_computes_arithmetic_and_energy_means(run):
    rows = [reading(0, 50), reading(1 - MICROSECOND, 60, reading_id=1), reading(1, 70)]
    assert_rows(
        run("resample_to_minutes", rows),
        [("A", at(0), 2, 55, 10 * log10(550_000), 65), ("A", at(1), 1, 70, 70, 75)],
    )


def test_chart_envelope_downsamples_to_500_bins(run):
    levels = {0: 50, 1: 70, 1.5: 70, 1.75: 40, 2: 55, 998: 60, 1000: 61}
    assert_rows(
        run("chart_series_envelope", [reading(*point) for point in levels.items()]),
        [
            ("A", 0, 4, at(0), at(1.75), 50, 40, 40, 70, at(1)),
            ("A", 1, 1, at(2), at(2), 55, 55, 55, 55, at(2)),
            ("A", 499, 2, at(998), at(1000), 60, 61, 60, 61, at(1000)),
        ],
    )


def test_day_evening_and_night_start_at_hours_7_19_and_23(run):
    levels = {
        419: 30,
        420: 60,
        1139: 60,
        1140: 65,
        1379: 65,
        1380: 40,
        MINUTES_PER_DAY + 419: 40,
    }
    lden = 10 * log10((12 * 1e6 + 4 * 1e7 + 8 * 1e5) / 24)
    assert_rows(
        run("day_evening_night_levels", [reading(*point) for point in levels.items()]),
        [
            ("A", date(2025, 12, 31), 1, None, None, 30, None),
            ("A", january(1), 6, 60, 65, 40, lden),
        ],
    )


def test_statistical_levels(run):
    energy_mean = 10 * log10(total_energy(*range(50, 61)) / 11)
    assert_rows(
        run("statistical_levels", make_minute_readings(range(50, 61))),
        [("A", january(1), 11, energy_mean, 59, 55, 51, 53)],
    )


def test_weekly_profile_groups_by_weekday_and_hour(run):
    rows = [
        reading(0, 50),
        reading(59, 60),
        reading(7 * MINUTES_PER_DAY, 70),
        reading(4 * MINUTES_PER_DAY - 1, 40),
    ]
    assert_rows(
        run("weekly_profile", rows),
        [("A", 4, 0, 3, 2, 60, 52, 60, 68), ("A", 7, 23, 1, 1, 40, 40, 40, 40)],
    )


def test_anomalous_hour_requires_over_5_db_deviation_and_3_of_28_baseline_days(run):
    latest_levels = {"loud": 55.1, "high": 55, "low": 45, "quiet": 44.9}
    rows = [
        reading(day * MINUTES_PER_DAY, 50, site)
        for site in [*latest_levels, "stale"]
        for day in (-28, -2, -1)
    ]
    rows += [reading(0, level, site) for site, level in latest_levels.items()]
    rows.append(reading(MINUTES_PER_DAY, 90, "stale"))
    labels = {"loud": "loud", "high": "usual", "low": "usual", "quiet": "quiet"}
    assert_rows(
        run("unusual_hours", rows).filter("year(ts) = 2026"),
        [
            (site, at(0), level, 3, 50, labels[site])
            for site, level in latest_levels.items()
        ]
        + [("stale", at(MINUTES_PER_DAY), 90, 2, None, "unknown")],
    )


def test_district_rollup_weights_site_hours_equally(run):
    rows = make_minute_readings([40, 50, 60]) + [
        reading(0, 70, "B"),
        reading(0, 90, "C"),
    ]
    sites = [
        make_site_row("A", area_type="park", district="D1"),
        make_site_row("B", district="D1"),
    ]
    assert_rows(
        run("district_rollup", rows, sites=sites),
        [
            (january(1), "area", "D1", "park", 1, 1, 50, 50, 65),
            (january(1), "area", "D1", "UNKNOWN", 1, 1, 70, 70, 75),
            (january(1), "area", "UNKNOWN", "UNKNOWN", 1, 1, 90, 90, 95),
            (january(1), "district", "D1", "ALL", 2, 2, 60, 69, 75),
            (january(1), "district", "UNKNOWN", "ALL", 1, 1, 90, 90, 95),
            (january(1), "network", "ALL", "ALL", 3, 3, 70, 88, 95),
        ],
    )


def test_peak_bin_includes_lower_bound(run):
    peaks = {"B": 69.9, "C": 70}
    rows = [
        row
        for site in peaks
        for row in make_minute_readings([*EVENT_LEVELS[:-1], peaks[site]], site)
    ]
    assert_rows(
        run("event_duration_peak_density", rows + make_event_readings("A", 20, 60)),
        [(4, 65, 3, 2, (68 + 68 + 69.9) / 3, 0.75), (4, 70, 1, 1, 70, 0.25)],
    )


def test_correlation_requires_sites_within_500_metres_and_30_overlapping_minutes(run):
    rising = list(range(40, 70))
    levels = {
        "A": rising,
        "B": rising[::-1],
        "flat": [50] * 30,
        "brief": rising[1:],
        "far": rising,
    }
    coords = {
        "A": (0, 0),
        "B": (300, 400),
        "flat": (0, -400),
        "brief": (1, 1),
        "far": (-500.1, 0),
    }
    rows = [row for site in levels for row in make_minute_readings(levels[site], site)]
    assert_rows(
        run(
            "neighbour_correlation",
            rows,
            sites=[make_site_row(site, *xy) for site, xy in coords.items()],
        ),
        [("A", "B", 500, 30, 54.5, 54.5, -1), ("A", "flat", 400, 30, 54.5, 50, None)],
    )


# A ends as B starts, and B overlaps C. D starts 1 microsecond after C ends; E is over 500 m from A.
EVENT_CHAIN_TABLES = {
    "readings": [
        row
        for site, start in zip("ABCDE", (57, 60, 61, 64 + MICROSECOND, 57))
        for row in make_event_readings(site, start)
    ],
    "sites": [
        make_site_row(site, x, 0)
        for site, x in zip("ABCDE", (0, 500, 1000, 1001, -500.1))
    ],
}


def test_coincident_events_use_inclusive_time_and_distance_bounds(run):
    assert_rows(
        run("coincident_events", **EVENT_CHAIN_TABLES),
        [
            ("A", at(57), "B", at(60), 68, 68, 500, 0),
            ("B", at(60), "C", at(61), 68, 68, 500, 120),
        ],
    )


def test_incidents_are_connected_components_of_coincident_events(run):
    connected_events = zip("ABC", (57, 60, 61))
    late_start = at(64 + MICROSECOND)
    assert_rows(
        run("incident_groups", **EVENT_CHAIN_TABLES),
        [
            (site, at(start), "A", at(57), at(64), 3, 3, 68)
            for site, start in connected_events
        ]
        + [("D", late_start, "D", late_start, at(67 + MICROSECOND), 1, 1, 68)]
        + [("E", at(57), "E", at(57), at(60), 1, 1, 68)],
    )


def test_noise_map_uses_inverse_distance_weighting_within_500_metres(run):
    sites = [
        make_site_row("A", 0, 0),
        make_site_row("B", 300, 0),
        make_site_row("lost", 2e9, 0),
    ]
    rows = [reading(0, 50), reading(1, 70), reading(0, 80, "B"), reading(0, 50, "lost")]
    x_axis_points = run("noise_map", rows, sites=sites).filter(
        "point_y_m = 0 AND point_x_m <= 100"
    )
    assert_rows(
        x_axis_points.select("point_x_m", "n_sites", "nearest_m", "level_db"),
        [(x, 1, -x, 60) for x in (-500, -400, -300)]
        + [(-200, 2, 200, (25 * 60 + 4 * 80) / 29), (-100, 2, 100, (16 * 60 + 80) / 17)]
        + [(0, 2, 0, (90_000 * 60 + 80) / 90_001), (100, 2, 100, 64)],
    )


def test_smoothed_baseline_stays_exactly_within_running_min_and_max(run):
    rows = [reading(minute * 7.3, 61.7) for minute in range(400)] + [reading(3000, 80)]
    smoothed = [
        row.smoothed_db
        for row in run("smoothed_baseline", rows).orderBy("ts").collect()
    ]
    assert smoothed[:-1] == [61.7] * 400 and 61.7 < smoothed[-1] < 80
