"""Tests for the file-based pipeline stages, from raw CSV to chart tables."""

import pytest

from dinwatch import Columns, run_all_stages
from dinwatch.jobs import file_stages
from dinwatch.jobs.all_stages import RunReport, site_report
from dinwatch.jobs.file_stages import CleanReport, read_chart_table
from dinwatch.jobs.salvage import OUTCOMES, salvage_file
from dinwatch.sources.csv_files import read_saved_csv
from tests.builders import QUIET, RAMP, at
from tests.comparing import assert_rows, read_output_lines, read_all_output_lines
from tests.costs import rows_read

COLUMNS = Columns(version="row_id")
ROLLING_HEADER = "ts,site,laeq_db,lamax_db,laeq_roll_mean_15min,laeq_roll_std_15min\n"
EVENTS_HEADER = "site,start_time,end_time,duration_min,laeq_peak,laeq_mean\n"


@pytest.fixture
def raw_csv(tmp_path):
    """Write a CSV with one event at each of two sites and a few synthetic bad rows."""
    lines = [
        f"{site},{at(minute)},{level},{level + 5},{100 + minute}"
        for site in ("P2", "P1")
        for minute, level in enumerate(QUIET + RAMP)
    ]
    lines += [
        f"P2,{at(125)},40,45,1",
        f"P1,{at(0)},99,99,99",
        "P1,clock not set,50,55,2",
        f"NA,{at(0)},50,55,3",
    ]
    path = tmp_path / "raw.csv"
    path.write_text("\n".join(["site,ts,laeq_db,lamax_db,row_id", *lines]))
    return path


def test_clean_file_reports_rejected_and_superseded_rows(spark, raw_csv, tmp_path):
    report = file_stages.clean_file(
        spark,
        raw_csv,
        tmp_path / "clean",
        columns=COLUMNS,
        quarantine_csv=tmp_path / "bad",
    )
    assert report == CleanReport(
        n_rows=150, n_ok=49, n_not_ok=101, n_rejected=2, n_superseded=1
    )
    lines = read_output_lines(tmp_path / "clean")
    assert lines[:2] == [
        "ts,site,laeq_db,lamax_db,row_id,data_quality",
        "2026-01-01 00:00:00,P1,50.0,55.0,100,OK",
    ]
    assert lines[1:] == sorted(lines[1:], key=lambda line: line.split(",")[1::-1])
    assert sorted(read_output_lines(tmp_path / "bad")[1:]) == [
        f"NA,{at(0)},50,55,3,NO_SITE,",
        "P1,clock not set,50,55,2,BAD_TIME,",
    ]


@pytest.fixture
def damaged_csv(tmp_path):
    """Write 100 readings with an injected unclosed quote and decimal comma, plus four bad rows."""
    lines = [f"{minute},{at(minute)},P1,50,55,OK" for minute in range(100)]
    lines[2] = lines[2].replace("OK", '"OK')
    lines[7] = f"7,{at(7)},P1,55,30,60.1,MISSING"
    lines += [
        f"-1,{at(0)},P1,60,65,OK",
        f"100,{at(0.5)},P1,60,65,OK",
        "101,?,P1",
        f"102,{at(0)}",
    ]
    path = tmp_path / "damaged.csv"
    path.write_text("\n".join(["row_id,ts,site,laeq_db,lamax_db,quality_flag", *lines]))
    return path


def test_malformed_lines_do_not_affect_other_rows(spark, damaged_csv, tmp_path):
    report = file_stages.clean_file(
        spark,
        damaged_csv,
        tmp_path / "clean",
        columns=COLUMNS,
        quarantine_csv=tmp_path / "bad",
    )
    assert report == CleanReport(
        n_rows=100, n_ok=98, n_not_ok=2, n_rejected=4, n_superseded=1
    )
    assert_rows(
        read_saved_csv(spark, tmp_path / "bad").select(
            "row_id", "reject_reason", "raw_line"
        ),
        [
            ("2", "UNCLOSED_QUOTE", f'2,{at(2)},P1,50,55,"OK'),
            ("7", "EXTRA_FIELDS", f"7,{at(7)},P1,55,30,60.1,MISSING"),
            ("101", "BAD_TIME", None),
            ("102", "NO_SITE", None),
        ],
    )


def test_salvage_accounts_for_every_line(spark, damaged_csv, tmp_path):
    counts = salvage_file(spark, damaged_csv, tmp_path / "out", columns=COLUMNS)
    assert counts == {**dict.fromkeys(OUTCOMES, 1), "KEPT": 98}
    assert len(read_output_lines(tmp_path / "out" / "clean")) == 101
    with pytest.raises(Exception, match="UNCLOSED_QUOTE"):
        salvage_file(
            spark, damaged_csv, tmp_path / "again", columns=COLUMNS, fail_on_damage=True
        )


def test_pipeline_runs_end_to_end_and_resumes_idempotently(spark, raw_csv, tmp_path):
    output = tmp_path / "out"
    report = run_all_stages(spark, raw_csv, output, columns=COLUMNS)
    assert report == RunReport(150, 49, 101, 2, n_rejected=2, n_superseded=1)
    assert len(read_output_lines(output / "quarantine")) == 3
    assert_rows(
        site_report(spark, output),
        [
            ("P1", 24, 24, 20, 1, 63.4, 1, 4, 68, 24, 1),
            ("P2", 126, 25, 30, 3, 63.4, 1, 4, 68, 0, 0),
        ],
    )
    charts_dir = output / "charts"
    assert_rows(
        read_chart_table(spark, charts_dir, "scatter"), [("P1", 4, 68), ("P2", 4, 68)]
    )
    assert_rows(
        read_chart_table(spark, charts_dir, "heatmap"),
        [("P1", at(0).date(), 52, *[None] * 23)],
    )
    in_event_df = read_chart_table(spark, charts_dir, "series").filter("in_event")
    assert_rows(
        in_event_df.select("ts", "start_time", "end_time"),
        [(at(minute), at(20), at(23)) for minute in range(20, 24)],
    )

    first_run_output = read_all_output_lines(output)
    report = run_all_stages(
        spark, "not needed", output, columns=COLUMNS, start_at="metrics"
    )
    assert report == RunReport(150, 49, 101, 2)
    assert read_all_output_lines(output) == first_run_output


def test_quarantine_write_scans_only_rejected_rows(spark, tmp_path):
    # Synthetic invalid lines, each duplicated.
    invalid = [f"1,{at(0)},,50,55", "2,,P1,50,55", f"3,{at(0)},P1,50,55,60", '4,"'] * 2
    valid = [f"{minute},{at(minute)},P1,50,55" for minute in range(100)] * 2
    (tmp_path / "raw.csv").write_text(
        "\n".join(["row_id,ts,site,laeq_db,lamax_db", *invalid, *valid])
    )
    with rows_read(spark) as rows_per_stage:
        report = run_all_stages(
            spark, tmp_path / "raw.csv", tmp_path / "out", columns=COLUMNS
        )
    assert report == RunReport(100, 100, 0, 0, n_rejected=8, n_superseded=100)
    assert len(read_output_lines(tmp_path / "out" / "quarantine")) == 1 + len(invalid)
    assert len(invalid) in rows_per_stage
    assert rows_per_stage.count(len(invalid) + len(valid)) == 2


def test_resume_fails_on_incomplete_upstream_output(spark, tmp_path):
    (tmp_path / "clean").mkdir()
    with pytest.raises(FileNotFoundError, match="clean"):
        run_all_stages(spark, "not needed", tmp_path, start_at="metrics")


@pytest.mark.parametrize(
    "text", ["", "ts,site,laeq_db,lamax_db\n", "ts,site,laeq_db,lamax_db\n?,A,1,2"]
)
def test_empty_input_produces_empty_tables(spark, tmp_path, text):
    (tmp_path / "raw.csv").write_text(text)
    report = run_all_stages(spark, tmp_path / "raw.csv", tmp_path / "out")
    assert report == RunReport(0, 0, 0, 0, n_rejected=text.count("?"), n_superseded=0)
    assert all(
        len(lines) == 1 for lines in read_all_output_lines(tmp_path / "out").values()
    )
    assert site_report(spark, tmp_path / "out").isEmpty()


def test_rejected_rows_are_counted_when_no_valid_rows_remain(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("ts,site,laeq_db,lamax_db\n?,A,1,2")
    report = file_stages.clean_file(spark, tmp_path / "raw.csv", tmp_path / "clean")
    assert report == CleanReport(0, 0, 0, 1, 0)


def test_extra_columns_pass_through_regardless_of_name(spark, tmp_path):
    extra_columns = "raw,window,count,Wind (m/s),v1.2"
    line = f"7,{at(0)},A,50,55,a,b,c,d,e"
    (tmp_path / "raw.csv").write_text(
        f",ts,site,laeq_db,lamax_db,{extra_columns}\n{line}"
    )
    file_stages.clean_file(spark, tmp_path / "raw.csv", tmp_path / "clean")
    assert read_output_lines(tmp_path / "clean") == [
        f"ts,_c0,site,laeq_db,lamax_db,{extra_columns},data_quality",
        f"{at(0)},7,A,50.0,55.0,a,b,c,d,e,OK",
    ]
    file_stages.metrics_files(
        spark, *(tmp_path / name for name in ("clean", "rolling", "metrics"))
    )
    assert (
        read_output_lines(tmp_path / "rolling")[1]
        == f"{at(0)},7,A,50.0,55.0,a,b,c,d,e,OK,,"
    )


def test_unparseable_timestamp_fails_all_downstream_stages(spark, tmp_path):
    rolling_csv = tmp_path / "rolling.csv"
    events_csv = tmp_path / "events.csv"
    rolling_csv.write_text(
        f"{ROLLING_HEADER}{at(0)},P1,50,55,50,1\nsoon,P2,50,55,50,1\n"
    )
    events_csv.write_text(EVENTS_HEADER)
    for stage, paths in [
        (file_stages.metrics_files, (tmp_path / "a", tmp_path / "b")),
        (file_stages.detect_events_file, (tmp_path / "c",)),
        (file_stages.chart_tables_files, (events_csv, tmp_path / "d")),
    ]:
        with pytest.raises(Exception, match="unreadable ts: soon"):
            stage(spark, rolling_csv, *paths)
    with pytest.raises(Exception, match="unreadable ts: soon"):
        file_stages.detect_events_file(spark, rolling_csv, tmp_path / "e", step="1min")
