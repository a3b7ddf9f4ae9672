"""Tests for parsing mixed-format timestamps. The malformed values are synthetic."""

from datetime import datetime

import pytest

from dinwatch import CleaningRules, clean_readings
from dinwatch.operators.parsing import normalize_times
from tests.builders import at, table
from tests.comparing import assert_rows

ACCEPTED = {
    " 2026-01-01T00:01 ": (at(1), None),
    "2026/01/01 00:01:30Z": (at(1.5), 0),
    "02/01/2026 00:00+02:00": (at(22 * 60), 120),
    "2026-01-01 00:00:00-0330": (at(210), -210),
    "2026-01-01 18:00+18:00": (at(0), 1080),
    "2025-03-30 02:30:00.123456789": (datetime(2025, 3, 30, 2, 30, 0, 123456), None),
}
REJECTED = [
    *(
        None,
        "",
        "2026-01-01",
        "2026-02-30 00:00Z",
        "13/13/2026 00:00",
        "2026-01/01 00:00",
    ),
    *(
        "2026-01-01 24:00",
        "2026-01-01 00:00:60",
        "2026-01-01 00:00.5",
        "0000-01-01 00:00",
    ),
    *("2026-01-01 00:00:00.1234567890", "2026-01-01 00:00z", "2026-01-01t00:00"),
    *("2026-01-01 00:00+18:01", "2026-01-01 00:00+01:60", "2026-01-01 00:00+02"),
    "２026-01-01 00:00",
]


def test_normalizes_common_timestamp_formats(spark):
    text_df = table(spark, zip([*ACCEPTED, *REJECTED]), "text string")
    expected = {**ACCEPTED, **dict.fromkeys(REJECTED, (None, None))}
    assert_rows(
        normalize_times(text_df, "text"),
        [(text, *parsed) for text, parsed in expected.items()],
    )


def test_cleaning_uses_first_matching_time_format(spark):
    times = [
        "01.02.2026 01:00+01:00",
        "01.02.2026 00:01",
        "31.12.2025 23:59",
        "01x02x2026 00:00",
    ]
    raw_df = table(
        spark, [(0, time, time, "50", "55", None) for time in times], "csv_rows"
    )
    clean_df = clean_readings(
        raw_df, CleaningRules(time_format=("MM.DD.YYYY", "DD.MM.YYYY"))
    )
    assert_rows(clean_df.select("ts"), [(at(1440),), (at(1441),), (at(-1),)])
    with pytest.raises(ValueError, match="YYYY, MM and DD"):
        clean_readings(raw_df, CleaningRules(time_format=["YY-MM-DD"]))
