"""Tests for parsing timestamps, numbers and CSV fields. All malformed input is synthetic."""

import csv
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dinwatch.functions.text import parse_number, parse_time, split_fields
from dinwatch.functions.times import from_micros, to_micros, duration_to_micros
from dinwatch.jobs.intake import ingest_logger_files, ingest_text_rows
from dinwatch.operators.parsing import (
    accepted_rows,
    quarantined_rows,
    validate_text_rows,
)
from dinwatch.sources.logger_files import parse_logger_files
from tests.builders import INF, at, table
from tests.comparing import assert_rows

HEADER = "timestamp,site,LAeq_dB,LAmax_dB,quality_flag"


def parse_cases(spark, parser, cases):
    text_df = table(spark, [(text,) for text in cases], "text string")
    return {
        row["text"]: row["value"]
        for row in text_df.withColumn("value", parser("text")).toArrow().to_pylist()
    }


def test_parse_time(spark):
    cases = {
        "2026-01-01 00:00:00": at(0),
        " 2026-01-01T00:05 ": at(5),
        "2026-01-01 00:00:00.000001": at(0) + timedelta(microseconds=1),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
        **dict.fromkeys(
            ["2026", "2026-01-01", "2026-1-1 00:00", "2026-02-29 00:00", "", None]
        ),
        **dict.fromkeys(
            ["2026-01-01 24:00", "2026-01-01 00:00:00Z", "2026-01-01 00:00:00\n"]
        ),
    }
    assert parse_cases(spark, parse_time, cases) == cases


def test_parse_time_with_explicit_format(spark):
    cases = {
        "30/03/2025 02:30": datetime(2025, 3, 30, 2, 30),
        **dict.fromkeys(
            ["31/02/2025 00:00", "2025-03-30 02:30:00", "30/03/2025 02:30 x", "", None]
        ),
    }
    assert (
        parse_cases(spark, lambda text: parse_time(text, "dd/MM/yyyy HH:mm"), cases)
        == cases
    )


def test_parse_number(spark):
    cases = {
        "55": 55.0,
        " +5.5e1 ": 55.0,
        "55.": 55.0,
        "-.5": -0.5,
        "INF": INF,
        "-Infinity": -INF,
    }
    cases |= dict.fromkeys(
        ["55d", "55f", "55,3", "nan", "0x1p3", "５５", "\t55", "9" * 5000 + "x"]
    )
    assert parse_cases(spark, parse_number, cases) == cases


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)
    lines = {"".join(rng.choices('a,", ', k=rng.randint(1, 12))) for _ in range(2000)}
    lines.add('"' + 'long, ""quoted"" ' * 5000 + '",end')
    assert parse_cases(spark, split_fields, lines) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_microseconds_round_trip(spark):
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 30, 2, 30),
    ]
    df = table(spark, [(time,) for time in times], "ts timestamp_ntz")
    micros = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]
    result = df.select(to_micros("ts").alias("micros")).withColumn(
        "ts", from_micros("micros")
    )
    assert_rows(result, zip(micros, times))


def test_duration_to_micros():
    assert (
        duration_to_micros("1min")
        == duration_to_micros("60s")
        == duration_to_micros(timedelta(minutes=1))
    )
    assert duration_to_micros("1.5h") == 90 * duration_to_micros("min")
    for invalid_duration in ("0min", "-1h", "1 fortnight", "5", timedelta(0)):
        with pytest.raises(ValueError):
            duration_to_micros(invalid_duration)


def test_rejected_rows_preserve_raw_text(spark):
    rows = [
        (1, "2026-01-01 00:00", " A", "junk", "55", "N/A"),
        (2, "clock not set", "NA", " 50 ", "55", "OK"),
        (3, "2026-01-01 00:00", "null", "50", "55", "OK"),
    ]
    validated_df = validate_text_rows(table(spark, rows, "csv_rows"))
    assert_rows(accepted_rows(validated_df), [(1, at(0), " A", None, 55.0, None)])
    assert_rows(
        quarantined_rows(validated_df), [(*rows[1], "BAD_TIME"), (*rows[2], "NO_SITE")]
    )


def test_each_logger_file_is_parsed_with_its_own_header(spark):
    contents = [
        f"\ufeff{HEADER}\r\n2026-01-01 00:00,A,50,55,OK\r\n\r\n{HEADER}\r\n2026-01-01 00:01,A,5",
        'LAmax_dB,volts,site,LAeq_dB,timestamp\n55,3.1,"B, east",50,2026-01-01 00:00\n1,2,3,4,5,6',
        "timestamp,site,LAeq_dB\n2026-01-01 00:00,A,50",
        None,
        HEADER,
    ]
    files_df = table(
        spark, list(enumerate(contents)), "file_id bigint, csv_text string"
    )
    null_fields = (None,) * 5
    assert_rows(
        parse_logger_files(files_df).withColumn(
            "raw_line", F.substring("raw_line", 1, 9)
        ),
        [
            (0, 2, at(0), "A", 50.0, 55.0, "OK", None, None),
            (0, 4, None, "site", None, None, "quality_flag", "BAD_TIME", "timestamp"),
            (0, 5, at(1), "A", 5.0, None, None, None, None),
            (1, 2, at(0), "B, east", 50.0, 55.0, None, None, None),
            (1, 3, *null_fields, "EXTRA_FIELDS", "1,2,3,4,5"),
            (2, 1, *null_fields, "BAD_HEADER", "timestamp"),
            (3, 1, *null_fields, "BAD_HEADER", ""),
        ],
    )


def test_ingestion_quarantines_rejected_rows(spark, tmp_path):
    rows = [
        (1, "2026-01-01 00:00", "A", "50", "55", "OK"),
        (2, "soon", "A", " 50", "NA", None),
    ]
    typed_df = ingest_text_rows(table(spark, rows, "csv_rows"), tmp_path / "rows")
    assert_rows(
        typed_df.select("row_id", "reject_reason"), [(1, None), (2, "BAD_TIME")]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "rows")), [(*rows[1], "BAD_TIME")])

    file_rows = [(1, f"{HEADER}\n2026-01-01 00:00,A\n2026-01-01 00:01,"), (2, "notes")]
    files_df = table(spark, file_rows, "file_id bigint, csv_text string")
    assert ingest_logger_files(files_df, tmp_path / "lines").count() == 3
    assert_rows(
        spark.read.parquet(str(tmp_path / "lines")),
        [(1, 3, "NO_SITE", "2026-01-01 00:01,"), (2, 1, "BAD_HEADER", "notes")],
    )
