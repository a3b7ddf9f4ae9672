"""Tests for reading and writing CSV. All malformed input is synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dinwatch import read_events_csv, read_raw_csv, read_series_csv, write_csv
from dinwatch.operators.detection import EVENT_SCHEMA
from dinwatch.session import session_settings
from dinwatch.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_lines
from tests.builders import INF, at, table
from tests.comparing import assert_rows, assert_same, read_output_lines

SCHEMA = "site string, ts timestamp_ntz, laeq_db double, lamax_db double"
HEADER = "site,ts,laeq_db,lamax_db\n"

ONE_LINE_SITES = [
    " padded ",
    'a "b", c',
    '"',
    '""',
    "back\\",
    '\\"',
    "#1",
    "NA",
    "屋上",
    "\t",
    "\ufeffP",
    "\0",
]
MULTILINE_SITES = ["two\nlines", "two\r\nlines", "two\rlines", "\n", "end\r"]


@pytest.mark.parametrize("sites", [ONE_LINE_SITES, ONE_LINE_SITES + MULTILINE_SITES])
def test_round_trip_preserves_values(spark, tmp_path, sites):
    times = [
        datetime(2025, 3, 30, 2, 30),
        datetime(1, 1, 1),
        datetime(1969, 1, 1, 0, 0, 0, 10),
    ]
    rows = [
        (site, time, 0.1 + 0.2, lamax)
        for site in sites
        for time, lamax in zip(times, (None, -INF, 1e-300))
    ]
    series = table(spark, rows, SCHEMA)
    write_csv(series, tmp_path / "series")
    assert_same(read_series_csv(spark, tmp_path / "series"), series)


def test_write_csv_sorts_rows_and_overwrites_previous_output(spark, tmp_path):
    path = tmp_path / "missing" / "folders"
    write_csv(table(spark, [("old", at(0), 1, 1)], SCHEMA), path)
    rows = [
        ("B", at(0), 50, None),
        ("A", at(1.0125), 51.25, 60),
        ("A", at(0), None, 55),
    ]
    write_csv(table(spark, rows, SCHEMA), path, ["site", "ts"])
    assert read_output_lines(path) == [
        HEADER.strip(),
        "A,2026-01-01 00:00:00,,55.0",
        "A,2026-01-01 00:01:00.75,51.25,60.0",
        "B,2026-01-01 00:00:00,50.0,",
    ]


def test_empty_table_round_trips(spark, tmp_path):
    write_csv(table(spark, [], EVENT_SCHEMA), tmp_path / "events", ["site"])
    assert_same(
        read_events_csv(spark, tmp_path / "events"), table(spark, [], EVENT_SCHEMA)
    )


@pytest.mark.parametrize("completed", [False, True])
def test_resolves_columns_by_name_with_bom_and_crlf(spark, tmp_path, completed):
    text = '\ufefflamax_db,ts,laeq_db,site\r\n55,2026-01-01,NA,A\r\n\r\n56,2026-01-01T00:01,50,"B"\r\n'
    (tmp_path / "in.csv").write_bytes(text.encode())
    if completed:
        (tmp_path / "_SUCCESS").touch()
    series = read_series_csv(spark, tmp_path)
    assert_rows(
        series.select("site", "ts", "laeq_db", "lamax_db"),
        [("A", at(0), None, 55), ("B", at(1), 50, 56)],
    )


@pytest.mark.parametrize(
    "line", ["A,soon,50,55", "A,,50,55", "A,2026-01-01 00:00:00,55d,55"]
)
def test_unparseable_value_raises(spark, tmp_path, line):
    (tmp_path / "in.csv").write_text(HEADER + line)
    with pytest.raises(PySparkException, match="unreadable"):
        read_series_csv(spark, tmp_path / "in.csv").collect()


def test_line_based_reader_preserves_values(spark, tmp_path):
    rows = [(site, site, None) for site in ONE_LINE_SITES]
    df = table(spark, rows, "a string, b string, c string")
    write_csv(df, tmp_path / "fields")
    assert_same(read_raw_csv(spark, tmp_path / "fields"), df)


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ('A,1,"2,', "UNCLOSED_QUOTE"),
        ('A,1,"2""', "UNCLOSED_QUOTE"),
        ("A,1,2,3,", "EXTRA_FIELDS"),
    ],
)
def test_malformed_line_raises_or_is_flagged_as_corrupt(spark, tmp_path, line, reason):
    (tmp_path / "in.csv").write_text(f'{HEADER}{line}\n5" disc,"x"y,2\n')
    with pytest.raises(PySparkException, match=reason):
        read_raw_csv(spark, tmp_path).count()
    lines = read_csv_lines(spark, tmp_path).select(
        "site", "ts", f"{CORRUPT_RECORD_COLUMN}.*"
    )
    assert_rows(lines, [("A", "1", reason, line), ('5" disc', "xy", None, None)])


def test_large_file_with_unclosed_quote_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text(HEADER + 'A,0,50,"55\n' + "A,1,50,55\n" * 5000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        partition_sizes = (
            read_csv_lines(spark, tmp_path)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) >= 4
        and sum(row["count"] for row in partition_sizes) == 5001
    )


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("site,ts\nA,1\n")
    (tmp_path / "b.csv").write_text("ts,site\n1,A\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_raw_csv(spark, tmp_path).collect()


@pytest.mark.parametrize("target", [".", "raw.csv"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "raw.csv").write_text(HEADER)
    with pytest.raises(FileExistsError, match="raw.csv"):
        write_csv(table(spark, [], SCHEMA), tmp_path / target)
    assert (tmp_path / "raw.csv").read_text() == HEADER
