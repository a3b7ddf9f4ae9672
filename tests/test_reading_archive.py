"""Tests for archiving old readings: hourly summaries, file retention and crash recovery."""

from datetime import date
from unittest.mock import patch

import pytest

from dinwatch.jobs import reading_archive
from dinwatch.jobs.reading_archive import ReadingArchive
from dinwatch.operators.screening import current_readings
from tests.builders import at, reading, table
from tests.comparing import assert_rows
from tests.stops import SimulatedCrash

LEVELS = {-1: 40.0, 0: 50.0, 1: 60.0, 59.5: None, 60: None, 1440: 70.0, 1441: None}
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)
ARCHIVED = [
    ("A", at(-60), "hour", 1, 40.0, 40.0, 45.0, 1),
    ("A", at(0), "hour", 3, 55.0, 59.5, 65.0, 2),
    ("A", at(60), "hour", 1, None, None, None, 0),
    ("A", at(1440), "reading", 1, 70.0, 70.0, 75.0, 1),
    ("A", at(1441), "reading", 1, None, None, None, 0),
]


@pytest.fixture
def store(spark, tmp_path):
    rows = [reading(minute, level) for minute, level in LEVELS.items()]
    archive = ReadingArchive(spark, tmp_path)
    for load_no, load_rows in [(1, rows[:2]), (11, rows[2:]), (11, rows[2:])]:
        archive.add_readings(
            current_readings(table(spark, load_rows, "readings")), load_no
        )
    return archive


def test_archive_is_idempotent_and_deletes_archived_readings(spark, tmp_path, store):
    for cutoff in (FIRST, SECOND, FIRST, SECOND):
        store.archive(cutoff)
    assert_rows(store.read(), ARCHIVED)
    assert spark.read.parquet(f"{tmp_path}/steps/*/readings").count() == 2


def test_archive_recovers_from_crash_and_retains_files_from_earlier_runs(
    spark, tmp_path, store
):
    with patch.object(
        reading_archive, "hourly_summaries", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        store.archive(SECOND)
    reopened_store = ReadingArchive(spark, tmp_path)
    assert reopened_store.readings().count() == len(LEVELS)
    reopened_store.archive(SECOND)
    assert_rows(reopened_store.read(), ARCHIVED)
    assert len(reopened_store.superseded_folders()) == 3
