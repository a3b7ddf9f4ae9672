"""The level rules, repeated readings and the regular grid."""

import pytest
from pyspark.errors import PySparkException

from dinwatch import (
    METER_COLUMNS,
    CleaningRules,
    Columns,
    clean_grid,
    clean_readings,
    events_on_grid,
    grid_metrics,
)
from dinwatch.operators.audits import quality_counts
from dinwatch.operators.screening import screen_readings
from tests.builders import NAN, at, make_minute_readings, reading, table
from tests.comparing import assert_rows

METER_SCHEMA = "timestamp string, site string, LAeq_dB string, LAmax_dB string, quality_flag string"

# Synthetic dirty rows: time, levels and flag, then expected levels for the nan and clip strategies.
CASES = [
    ("00:00:00", "50", "55", "OK", (50, 55), (50, 55)),
    ("00:01:00", "20", "120", "OK", (20, 120), (20, 120)),
    ("00:02:00", "110.1", "115", "OK", (None, None), (110, 115)),
    ("00:03:00", "60", "125", "OK", (None, None), (60, 120)),
    ("00:04:00", "61", "66", "missing", (None, None), (None, None)),
    ("00:05:00", "abc", "70", "OK", (None, 70), (None, 70)),
    ("00:06:30", "52", "57", "OK", (None, None), (None, None)),
    ("00:07:00", "85", "90", "OUTLIER", (85, 90), (85, 90)),
    ("00:08:00", "19.9", None, "OK", (None, None), (20, None)),
    ("00:09:00", "53", "nan", " MISSING", (53, None), (53, None)),
]


@pytest.mark.parametrize(
    ("strategy", "place", "counts"), [("nan", 4, (10, 4, 6)), ("Clip", 5, (10, 7, 3))]
)
def test_applies_level_cleaning_rules(spark, strategy, place, counts):
    rows = [(f"2026-01-01 {case[0]}", "A", *case[1:4]) for case in reversed(CASES)]
    raw = table(spark, [*rows, ("garbage", "A", "50", "55", "OK")], METER_SCHEMA)
    clean = clean_readings(raw, CleaningRules(outlier_strategy=strategy), METER_COLUMNS)
    assert clean.columns == [*raw.columns, "data_quality"]
    expected = [(at(minute), *case[place]) for minute, case in enumerate(CASES)]
    assert_rows(clean.select("timestamp", "LAeq_dB", "LAmax_dB"), expected)
    assert tuple(clean.agg(*quality_counts()).first()) == counts


def test_grid_starts_at_first_reading_per_site(spark):
    rows = [
        reading(0.5, 50),
        reading(1, 51),
        reading(2.5, 52),
        reading(9, 53, "B"),
        reading(3, 54, None),
    ]
    clean = clean_readings(table(spark, rows, "readings"))
    expected = [
        ("A", at(0.5), 50),
        ("A", at(1.5), None),
        ("A", at(2.5), 52),
        ("B", at(9), 53),
    ]
    assert_rows(clean.select("site", "ts", "laeq_db"), expected)


def test_quality_flag_is_optional_and_extra_columns_pass_through(spark):
    schema = "site string, `temp.c` int, lamax_db float, laeq_db int, ts timestamp_ntz"
    raw = table(spark, [("A", 7, 55.0, 50, at(0)), ("A", 8, NAN, 51, at(1))], schema)
    clean = clean_readings(raw, CleaningRules(step="30s"))
    assert clean.columns == [
        "ts",
        "site",
        "temp.c",
        "lamax_db",
        "laeq_db",
        "data_quality",
    ]
    assert_rows(
        clean,
        [
            (at(0), "A", 7, 55, 50, "OK"),
            (at(0.5), "A", None, None, None, "MISSING_OR_OUTLIER"),
            (at(1), "A", 8, None, 51, "OK"),
        ],
    )


def test_missing_flag_is_case_insensitive(spark):
    is_null_by_flag = {
        "Missing": True,
        "mıssıng": True,
        "MISSING\n": False,
        "MISSINGS": False,
        None: False,
    }
    rows = [
        reading(minute, 50, flag=flag) for minute, flag in enumerate(is_null_by_flag)
    ]
    screened = screen_readings(table(spark, rows, "readings"))
    assert_rows(
        screened.selectExpr("quality_flag", "laeq_db IS NULL"), is_null_by_flag.items()
    )


def test_deduplication_keeps_highest_id_even_if_out_of_range(spark):
    rows = [
        reading(0, 50, reading_id=1),
        reading(0, 200, reading_id=2),
        reading(0, 50, reading_id=1),
    ]
    screened = screen_readings(table(spark, rows, "readings"))
    assert_rows(
        screened.select("reading_id", "laeq_db", "verdict"), [(2, None, "OUT_OF_RANGE")]
    )


@pytest.mark.parametrize("copies", [2, 100])
def test_duplicates_raise_in_strict_mode(spark, tiny_blocks, copies):
    raw = table(spark, [reading(0, 50)] * copies + [reading(1, 50)], "readings")
    with pytest.raises(PySparkException, match="repeated reading"):
        clean_readings(raw, CleaningRules(strict=True)).count()


def test_off_grid_duplicates_raise_in_strict_mode(spark):
    raw = table(spark, [reading(minute, 50) for minute in (0, 0.5, 0.5, 1)], "readings")
    grid = clean_grid(raw, CleaningRules(strict=True))
    for result in (grid.table(), grid_metrics(grid), events_on_grid(grid)):
        with pytest.raises(PySparkException, match="repeated reading"):
            result.collect()


def test_duplicates_raise_without_version_column(spark):
    unique = table(spark, make_minute_readings([50, 51]), "readings").drop("reading_id")
    assert clean_readings(unique).count() == 2
    with pytest.raises(PySparkException, match="repeated reading"):
        screen_readings(unique.union(unique)).count()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="lamax_db"):
        clean_readings(table(spark, [], "readings").drop("lamax_db"))


@pytest.mark.parametrize(
    "bad",
    [
        {"outlier_strategy": "drop"},
        {"laeq_min": 111},
        {"lamax_max": NAN},
        {"step": "soon"},
    ],
)
def test_invalid_rules_are_rejected(bad):
    with pytest.raises(ValueError):
        CleaningRules(**bad)


def test_column_mapping_rejects_dotted_names():
    with pytest.raises(ValueError, match="L.Aeq"):
        Columns(level="L.Aeq")
