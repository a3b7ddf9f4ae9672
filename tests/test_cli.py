"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

import dinwatch
from dinwatch import METER_COLUMNS, read_series_csv, write_csv
from dinwatch.cli import main
from dinwatch.jobs.daily_metrics_store import DailyMetricsStore
from dinwatch.jobs.event_store import EventStore
from dinwatch.queries.catalog import all_queries
from tests.builders import (
    QUIET,
    RAMP,
    make_arrow_table,
    at,
    make_minute_readings,
    reading,
    table,
)
from tests.comparing import assert_rows, data_dir, read_all_output_lines
from tests.simulator import synthesize_readings


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return its parsed JSON report."""

    def run_command(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def tables(spark, tmp_path):
    """Write input tables with one event at site A and one reading at site B two days later."""
    rows_by_table = {
        "readings": [*make_minute_readings(QUIET + RAMP), reading(3000, 50, "B")],
        "corrections": [(1, at(23), "A", None, None, None, True, at(4000))],
        "sites": [("A", None, "park", None, None, None)],
        "area_settings": [("park", *[None] * 8, 70.0, 45.0)],
    }
    for name, rows in rows_by_table.items():
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(rows, name), tmp_path / f"{name}.parquet" / "0.parquet"
        )
    return tmp_path


def test_individual_commands_match_full_pipeline(spark, run, tmp_path):
    raw_dir = tmp_path / "raw"
    pipeline_dir = tmp_path / "whole"
    stages_dir = tmp_path / "parts"
    sites = table(spark, [("P1",), ("P2",)], "site string")
    write_csv(
        synthesize_readings(sites, columns=METER_COLUMNS),
        str(raw_dir),
        ["site", "timestamp"],
    )
    report = run("all", raw_dir, pipeline_dir, "--window", 20)
    assert (
        run("clean", raw_dir, stages_dir / "clean")["n_rows"]
        == report["n_rows"]
        == 2880
    )
    run(
        "metrics",
        stages_dir / "clean",
        stages_dir / "rolling",
        stages_dir / "hourly_metrics",
        "--window",
        20,
    )
    assert (
        run("events", stages_dir / "rolling", stages_dir / "events", "--window", 20)[
            "n_events"
        ]
        == report["n_events"]
        > 0
    )
    run(
        "charts",
        stages_dir / "rolling",
        stages_dir / "events",
        stages_dir / "charts",
        "--window",
        20,
    )

    pipeline_output = read_all_output_lines(pipeline_dir)
    stages_output = read_all_output_lines(stages_dir)
    assert pipeline_output["events"] == stages_output["events"]
    assert list(map(len, pipeline_output.values())) == list(
        map(len, stages_output.values())
    )
    assert (
        pipeline_output["events"][0]
        == "site,start_time,end_time,duration_min,LAeq_peak,LAeq_mean"
    )
    assert pipeline_output["rolling"][0].endswith(
        "data_quality,LAeq_roll_mean_20min,LAeq_roll_std_20min"
    )


def test_trial_data_is_derived_from_input_readings(spark, run, tables):
    run("trial", tables / "readings.parquet", tables / "raw")
    trial_rows = read_series_csv(spark, str(tables / "raw"), METER_COLUMNS).collect()
    input_levels = {("A", at(n)): level for n, level in enumerate(QUIET + RAMP)} | {
        ("B", at(3000)): 50
    }
    assert sorted((row.site, row.timestamp) for row in trial_rows) == sorted(
        input_levels
    )
    deltas = [
        row.LAeq_dB - input_levels[row.site, row.timestamp]
        for row in trial_rows
        if row.LAeq_dB
    ]
    assert min(deltas) == 0 < max(deltas)
    assert not hasattr(dinwatch, "synthesize_readings")


def test_query_command_writes_parquet_result(spark, run, tmp_path):
    run("query", "quality_totals", data_dir("sf0.001"), tmp_path / "totals")
    totals = spark.read.parquet(str(tmp_path / "totals")).first()
    assert totals.n_rows == totals.n_ok + totals.n_not_ok > 0


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_publish_writes_only_selected_dates(spark, run, tables):
    run(
        "publish",
        tables / "readings.parquet",
        tables / "store",
        "--dates",
        "2026-01-03",
    )
    stored = spark.read.parquet(str(tables / "store"))
    assert_rows(stored.select("site", "ts"), [("B", at(3000))])


def test_load_daily_stores_metrics(spark, run, tables):
    report = run("load-daily", tables / "readings.parquet", tables / "store", 7)
    assert report == {"finished_loads": [7]}
    metrics = DailyMetricsStore(spark, tables / "store").read()
    assert_rows(metrics.select("site", "laeq_mean"), [("A", 52), ("B", 50)])


def test_correction_shortens_stored_event(spark, run, tables):
    store = tables / "store"
    assert run("load-readings", tables / "readings.parquet", store, 1) == {
        "events": {"added": 1}
    }
    assert run("correct", tables / "corrections.parquet", store, 2) == {
        "events": {"changed": 1}
    }
    assert_rows(EventStore(spark, store).read(), [("A", at(20), at(22), 3, 64, 60)])


@pytest.mark.parametrize(
    ("command", "saved_table", "n_rows"),
    [
        ("live-hourly", "hourly_metrics", 1),
        ("live-sliding", "sliding_levels", 7),
        ("live-events", "events/loads", 1),
        ("live-limits", "limit_episodes", 1),
        ("live-silence", "alerts/loads", 1),
        ("live-status", "status/loads", 2),
    ],
)
def test_streaming_command_processes_backlog_and_exits(
    spark, run, tables, command, saved_table, n_rows
):
    extra_args = [tables] if command == "live-limits" else []
    run(command, tables / "readings.parquet", tables / "out", *extra_args)
    assert spark.read.parquet(str(tables / "out" / saved_table)).count() == n_rows


def test_live_uploads_ingests_csv(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1_0.csv").write_text(
        f"timestamp,site,LAeq_dB,LAmax_dB\n{at(0)},A,50,55"
    )
    run("live-uploads", tmp_path / "in", tmp_path / "out")
    stored = spark.read.parquet(str(tmp_path / "out" / "readings" / "loads"))
    assert_rows(stored.select("site", "ts", "laeq_db"), [("A", at(0), 50)])
