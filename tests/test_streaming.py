"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import os
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from dinwatch import clean_grid, events_on_grid, window_metrics
from dinwatch.operators.screening import current_readings
from dinwatch.queries import inputs
from dinwatch.session import session_settings
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.streaming.events import start_event_detection
from dinwatch.streaming.feed import create_heartbeat, read_feed
from dinwatch.streaming.levels import start_hourly_metrics, start_sliding_levels
from dinwatch.streaming.limits import start_limit_episodes
from dinwatch.streaming.running import BatchStateStore
from dinwatch.streaming.silence import start_silence_alerts
from dinwatch.streaming.status import start_site_status
from dinwatch.streaming.uploads import start_upload_ingest
from tests.builders import (
    QUIET,
    RAMP,
    make_arrow_table,
    at,
    make_minute_readings,
    reading,
    table,
)
from tests.comparing import assert_rows, assert_same
from tests.stops import stop_before

ON_TIME_PREDICATE = "received_at BETWEEN ts AND ts + INTERVAL 2 HOURS"


class FeedHarness:
    """Run streaming jobs against temporary input and output folders, one file per delivery."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "feed"
        self.output = str(base_dir / "out")
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table(rows, "readings") if isinstance(rows, list) else rows, path
        )
        os.utime(path, (10**9 + file_index,) * 2)

    def close(self):
        self.deliver(create_heartbeat(self.spark, datetime(2030, 1, 1)).toArrow())

    def run(self, start, *tables, **options):
        """Start or restart the job and process all new files, one per micro-batch."""
        return start(
            read_feed(self.spark, self.folder, 1), *tables, self.output, **options
        ).wait()


@pytest.fixture
def feed(spark, tmp_path):
    return FeedHarness(spark, tmp_path)


def replay_with_restarts(feed, awkward_dir, start):
    rows = pq.read_table(f"{awkward_dir}/readings.parquet").sort_by("received_at")
    for batch_start, batch_end in pairwise([0, 1500, 2600, rows.num_rows]):
        feed.deliver(rows.slice(batch_start, batch_end - batch_start))
        if batch_end == 2600:
            assert not feed.run(start).table().isEmpty()
    feed.close()
    return feed.run(start)


def count_state_rows(feed, job):
    """Return the peak row count in Spark's state store plus the rows in the job's state files."""
    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for query in job.queries
        for progress in query.recentProgress
    ]
    state_files = Path(feed.output).glob("*state/*/part-*")
    return max(state_row_counts) + sum(
        pq.read_metadata(part_file).num_rows for part_file in state_files
    )


def test_hourly_metrics_evict_closed_windows_and_recover_without_duplicates(feed):
    feed.deliver(make_minute_readings([50] * 1200))
    assert count_state_rows(feed, feed.run(start_hourly_metrics)) <= 180

    feed.deliver([reading(1080, 110, reading_id=10**9, delay=120), reading(1300, 50)])
    with pytest.raises(StreamingQueryException), stop_before(
        BatchStateStore, "leave", "state"
    ):
        feed.run(start_hourly_metrics)
    feed.close()
    feed.deliver([reading(5, 99)])
    job = feed.run(start_hourly_metrics)
    full_hours = [(at(60 * hour), 51 if hour == 18 else 50, 60) for hour in range(20)]
    assert_rows(
        job.table()["ts", "laeq_mean", "n_samples"], [*full_hours, (at(1260), 50, 1)]
    )
    assert_rows(job.set_aside().select("ts", "reject_reason"), [(at(5), "TOO_LATE")])


def test_hourly_metrics_match_batch_result(spark, feed, awkward_dir):
    job = replay_with_restarts(feed, awkward_dir, start_hourly_metrics)
    raw_df = inputs.raw(spark, awkward_dir)
    on_time_df = current_readings(raw_df.filter(ON_TIME_PREDICATE))
    hours_df = on_time_df.selectExpr("site", "window(ts, '1 hour').start AS ts")
    expected_df = window_metrics(on_time_df, few_values=True).join(
        hours_df, ["site", "ts"], "left_semi"
    )
    assert_same(job.table(), expected_df.select(job.table().columns))
    assert_same(
        job.set_aside().drop("reject_reason"), raw_df.filter(f"NOT {ON_TIME_PREDICATE}")
    )


def test_events_match_batch_result(spark, feed, awkward_dir):
    job = replay_with_restarts(feed, awkward_dir, start_event_detection)
    raw_df = inputs.raw(spark, awkward_dir)
    assert_same(
        job.table(), events_on_grid(clean_grid(raw_df.filter(ON_TIME_PREDICATE)))
    )
    assert_same(
        job.set_aside().drop("reject_reason"), raw_df.filter(f"NOT {ON_TIME_PREDICATE}")
    )


def test_detector_handles_batch_boundaries_crashes_and_data_gaps(feed):
    def run_job():
        return feed.run(start_event_detection, max_delay="2min")

    rows = make_minute_readings([*QUIET, *RAMP, 78, *QUIET])
    for batch_start, batch_end in pairwise([0, 23, 26]):
        feed.deliver(rows[batch_start:batch_end])
    assert run_job().table().isEmpty()

    feed.deliver([reading(24, 80, reading_id=10**9, delay=2), *rows[26:]])
    with pytest.raises(StreamingQueryException), stop_before(
        BatchStateStore, "leave", "state"
    ):
        run_job()
    # After a day-long gap, the first ramp is off the site's time grid and the second is on it.
    feed.deliver([reading(1000, 50, "B")])
    feed.deliver(
        [
            *make_minute_readings(QUIET + RAMP, first=1400.5),
            *make_minute_readings(QUIET + RAMP, first=1500),
            reading(5, 99),
        ]
    )
    feed.close()
    job = run_job()
    assert_rows(
        job.table(),
        [("A", at(20), at(24), 5, 80, 65.6), ("A", at(1520), at(1523), 4, 68, 62)],
    )
    assert_rows(job.set_aside().select("ts", "reject_reason"), [(at(5), "TOO_LATE")])


def test_detector_does_not_write_full_batch_to_disk(spark, feed, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    feed.deliver(make_minute_readings([*QUIET, *RAMP, *QUIET * 100]))
    assert_rows(
        feed.run(start_event_detection).table(), [("A", at(20), at(23), 4, 68, 62)]
    )
    assert 120 < max(row_counts) < 140


def test_detector_scans_batch_three_times(feed):
    rows = make_minute_readings([*QUIET, *RAMP, *QUIET * 20])
    feed.deliver(rows)
    job = feed.run(start_event_detection)
    assert_rows(job.table(), [("A", at(20), at(23), 4, 68, 62)])
    assert sum(
        progress.numInputRows for progress in job.queries[0].recentProgress
    ) == 3 * len(rows)


def test_invalid_rows_advance_watermark_without_shifting_grid(feed, tiny_blocks):
    def make_null_ts_reading(minute):
        return minute, None, "A", 50.0, 55.0, "OK", at(minute)

    feed.deliver([])
    feed.deliver([make_null_ts_reading(120)])
    rows = make_minute_readings([*QUIET, *RAMP, *QUIET])
    early_or_late_rows = [
        reading(-0.5, 50),
        reading(-7.5, 50, delay=-1),
        reading(3, 50, None, delay=130),
    ]
    feed.deliver(
        [
            *rows * 3,
            *early_or_late_rows,
            *make_minute_readings(QUIET + RAMP, None),
            make_null_ts_reading(300),
        ]
    )
    job = feed.run(start_event_detection)
    assert_rows(job.table(), [("A", at(20), at(23), 4, 68, 62)])
    assert_rows(
        job.set_aside().select("ts", "reject_reason"),
        [(at(-7.5), "TOO_EARLY"), (at(-0.5), "TOO_LATE"), (at(3), "TOO_LATE")],
    )


def test_sliding_windows_accept_resends_within_allowed_lateness(feed):
    feed.deliver(
        [
            reading(0, 99, reading_id=1),
            *make_minute_readings([50.3] * 4, first=1),
            reading(5, 60),
        ]
    )
    feed.deliver([reading(120, 50, "B", flag="MISSING", delay=0)])
    feed.run(start_sliding_levels)
    feed.deliver(
        [
            reading(0, 50.3, reading_id=2, delay=120),
            reading(1, 70, reading_id=10**9, delay=121),
        ]
    )
    feed.close()
    all_readings_stats = (6, 60, 311.5 / 6, 9.7 / 6**0.5)
    assert_rows(
        feed.run(start_sliding_levels).table(),
        [
            ("A", at(-10), 5, 50.3, 50.3, 0),
            ("A", at(-5), *all_readings_stats),
            ("A", at(0), *all_readings_stats),
            ("A", at(5), 1, 60, None, None),
        ],
    )


def test_sliding_levels_evict_closed_windows_and_recover_without_data_loss(feed):
    feed.deliver(make_minute_readings([50] * 1200))
    assert count_state_rows(feed, feed.run(start_sliding_levels)) <= 135

    feed.close()
    with pytest.raises(StreamingQueryException), stop_before(
        IncrementalTable, "add_load", "levels"
    ):
        feed.run(start_sliding_levels)
    assert_rows(
        feed.run(start_sliding_levels).table().select("window_start", "n_samples"),
        [
            (at(start), min(start + 15, 1200) - max(start, 0))
            for start in range(-10, 1200, 5)
        ],
    )


def test_constant_levels_have_zero_stddev_in_windows_spanning_hour_boundary(
    spark, feed
):
    levels = [tenths / 10 for tenths in range(400, 600)]
    feed.deliver(
        [
            row
            for level in levels
            for row in make_minute_readings([level] * 9, str(level), 57)
        ]
    )
    feed.close()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        windows_df = feed.run(start_sliding_levels).table()
    assert windows_df.filter("n_samples >= 5").select(
        "laeq_std"
    ).distinct().collect() == [(0.0,)]


def test_detects_limit_exceedance_episodes(spark, feed):
    sites_df = table(
        spark, [(site, None, "park", None, None, None) for site in "ABC"], "sites"
    )
    settings_df = table(spark, [("park", *[None] * 8, 70.0, 55.0)], "area_settings")
    breaches = [
        reading(minute, 60, site)
        for minute in (0, 5, 10)
        for site in ("A", "B", "unlisted")
    ]
    feed.deliver(
        [*breaches, reading(0, 60, "C"), reading(5, 60, "C"), reading(10.0001, 60, "C")]
    )
    assert feed.run(start_limit_episodes, sites_df, settings_df).table().isEmpty()
    feed.deliver(
        [
            reading(14, 66, delay=100),
            reading(5, 55, "B", 10**9, delay=110),
            *make_minute_readings([60] * 30, first=411),
        ]
    )
    feed.close()
    assert_rows(
        feed.run(start_limit_episodes, sites_df, settings_df).table(),
        [("A", at(0), at(14), 4, 66)],
    )


def test_multi_day_episode_uses_one_state_row_and_recovers_from_crash(spark, feed):
    sites_df = table(spark, [("A", None, "park", None, None, None)], "sites")
    settings_df = table(spark, [("park", *[None] * 8, 55.0, 55.0)], "area_settings")

    def run_job():
        return feed.run(start_limit_episodes, sites_df, settings_df)

    rows = make_minute_readings([60] * 4000 + [50] * 200)
    feed.deliver(rows[:3900])
    assert count_state_rows(feed, run_job()) <= 122

    feed.deliver(rows[3900:])
    with pytest.raises(StreamingQueryException), stop_before(
        BatchStateStore, "leave", "spell_state"
    ):
        run_job()
    feed.close()
    assert_rows(run_job().table(), [("A", at(0), at(3999), 4000, 60)])


def test_silence_alert_opens_during_outage_and_closes_when_data_resumes(feed):
    feed.deliver([reading(-1, 50), reading(14, 50, "B"), reading(500, 50, None)])
    assert feed.run(start_silence_alerts).table().isEmpty()
    feed.deliver([reading(15, None, "B")])
    assert_rows(feed.run(start_silence_alerts).table(), [("A", at(0), None, None)])

    feed.deliver(
        [reading(30, 50, "B"), reading(39.5, 50), reading(39.5, 50), reading(50, 50)]
    )
    with pytest.raises(StreamingQueryException), stop_before(
        BatchStateStore, "leave", "state"
    ):
        feed.run(start_silence_alerts)
    feed.close()
    assert_rows(
        feed.run(start_silence_alerts).table(),
        [("A", at(0), at(40.5), 2430), ("B", at(31), None, None)],
    )


def test_older_reading_does_not_overwrite_latest_status(feed):
    feed.deliver([reading(10, 50, reading_id=5), reading(3, 200, "B")])
    feed.run(start_site_status)
    feed.deliver(
        [
            reading(10, 51, reading_id=6),
            reading(10, 52, reading_id=4),
            reading(0, 50, None),
        ]
    )
    feed.deliver([reading(2, 53, reading_id=7, delay=500)])
    assert_rows(
        feed.run(start_site_status).table(),
        [
            ("A", at(2), at(10), at(502), 51, 56, "OK"),
            ("B", at(3), at(3), at(4), None, None, "MISSING_OR_OUTLIER"),
        ],
    )


def test_valid_uploads_are_upserted_and_invalid_uploads_quarantined(spark, feed):
    def write_upload(name, *lines):
        (feed.folder / name).write_text("\n".join(lines))

    def run_job():
        return start_upload_ingest(
            spark, feed.folder, feed.output, files_per_batch=2
        ).wait()

    # The malformed files and lines are synthetic test data.
    header = "timestamp,site,LAeq_dB,LAmax_dB"
    write_upload("1_2000.csv", header, f"{at(0)},A,50,55", f"{at(0)},A,51,55", "junk")
    write_upload("2_2000.csv")
    write_upload("notes ä.txt", header, f"{at(9)},A,50,55")
    run_job()
    write_upload(
        "3_1000.csv",
        "site,LAmax_dB,LAeq_dB,timestamp",
        f"A,99,90,{at(0)}",
        f"A,130,60,{at(1)}",
    )
    os.utime(feed.folder / "3_1000.csv", (10**9, 10**9))
    with pytest.raises(StreamingQueryException), stop_before(
        IncrementalTable, "add_load", "readings"
    ):
        run_job()
    job = run_job()
    assert_rows(
        job.table(),
        [
            ("A", at(0), 51, 55, "OK", 1, 3),
            ("A", at(1), None, None, "MISSING_OR_OUTLIER", 3, 3),
        ],
    )
    assert_rows(
        job.set_aside(),
        [
            ("1_2000.csv", 1, 4, "BAD_TIME", "junk"),
            ("2_2000.csv", 2, 1, "BAD_HEADER", ""),
            ("notes ä.txt", None, 1, "BAD_NAME", ""),
        ],
    )


def test_empty_upload_in_later_batch_is_quarantined(spark, feed):
    log_compaction_conf = {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    with session_settings(spark, log_compaction_conf):
        job = start_upload_ingest(spark, feed.folder, feed.output, every="0 seconds")
    try:
        for name in ("1_1.csv", "2_2.csv", "3_3.csv"):
            (feed.folder / name).touch()
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_rows(
        job.set_aside(), [(f"{n}_{n}.csv", n, 1, "BAD_HEADER", "") for n in (1, 2, 3)]
    )
