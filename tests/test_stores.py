"""Tests for incrementally loaded tables: results and crash recovery."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinwatch import clean_grid, clean_readings, events_on_grid
from dinwatch.jobs.clean_store import publish_clean, read_clean_store
from dinwatch.jobs.consolidation import consolidate_sources
from dinwatch.jobs.daily_metrics_store import DailyMetricsStore
from dinwatch.jobs.event_store import EventStore
from dinwatch.jobs.reading_store import ReadingStore
from dinwatch.operators.corrections import merge_corrections
from dinwatch.operators.metrics import daily_metrics
from dinwatch.operators.reach import CorrectionScope
from dinwatch.operators.screening import current_readings
from dinwatch.plans import lookups
from dinwatch.queries import inputs
from dinwatch.queries.stores import APPLY_CORRECTIONS_SQL
from dinwatch.session import session_settings
from dinwatch.sources.loaded_table import IncrementalTable
from dinwatch.sources.tables import read_table
from tests.builders import QUIET, RAMP, at, make_minute_readings, reading, table
from tests.comparing import assert_matches_sql, assert_rows, assert_same
from tests.costs import rows_read
from tests.stops import SimulatedCrash, stop_before
from tests.test_plans import get_final_plan

SCHEMA = "key string, value int"


def test_loads_upsert_by_key_and_incomplete_loads_are_ignored(spark, tmp_path):
    target = IncrementalTable(spark, str(tmp_path), SCHEMA, ("key",))
    assert_rows(target.read(), [])
    target.add_load(table(spark, [("a", 1), ("b", 1)], SCHEMA), 9)
    target.add_load(table(spark, [("b", 2)], SCHEMA), 10)
    (tmp_path / "loads" / "load_no=11").mkdir()
    (tmp_path / "loads" / "load_no=11" / "part-0.parquet").write_text(
        "cut short by a stop"
    )
    assert target.finished_loads() == [9, 10]
    assert_rows(target.read(), [("a", 1), ("b", 2)])

    target.compact()
    target.add_load(table(spark, [("a", 3)], SCHEMA), 11)
    target.add_load(table(spark, [("a", 4)], SCHEMA), 11)
    assert_rows(target.unmerged(), [("a", 1, 10), ("b", 2, 10), ("a", 3, 11)])
    assert_rows(target.read(), [("a", 3), ("b", 2)])
    with pytest.raises(ValueError, match="older"):
        target.add_load(table(spark, [], SCHEMA), 8)


@pytest.mark.parametrize("full_filter", [False, True])
def test_large_incremental_loads_avoid_shuffle_joins(
    spark, tmp_path, monkeypatch, full_filter
):
    if full_filter:
        monkeypatch.setattr(lookups, "_FILTER_WORDS", 4)
    first_load = {f"key {i}": 1 for i in range(2000)}
    second_load = {f"key {i}": 2 for i in range(1900, 2100)}
    target = IncrementalTable(spark, str(tmp_path), SCHEMA, ("key",))
    target.add_load(table(spark, [*first_load.items(), (None, 1)], SCHEMA), 0)
    target.add_load(table(spark, [*second_load.items(), (None, 2)], SCHEMA), 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            target.read(), [*(first_load | second_load).items(), (None, 1), (None, 2)]
        )
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", get_final_plan(target.read())
        )
    candidates_df, _ = lookups.split_by_keys(target.load(0), target.load(1), ["key"])
    assert (candidates_df.count() > 100) == full_filter


def test_publishing_one_date_overwrites_only_that_partition(spark, tmp_path):
    rows = make_minute_readings([50] * 4, "B", 1438) + make_minute_readings(
        [50] * 4, "A", 1438
    )
    clean_df = clean_readings(table(spark, rows, "readings"))
    publish_clean(clean_df, tmp_path)
    first_day_files = sorted((tmp_path / "obs_date=2026-01-01").glob("part-*"))
    publish_clean(
        clean_df.withColumn("laeq_db", F.lit(60.0)), tmp_path, [at(1440).date()]
    )

    counts_df = read_clean_store(spark, tmp_path).groupBy("obs_date", "laeq_db").count()
    assert_rows(counts_df, [(at(0).date(), 50, 4), (at(1440).date(), 60, 4)])
    stored_keys = [
        (row["site"], row["ts"])
        for part_file in first_day_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    assert stored_keys == [
        (site, at(minute)) for site in "AB" for minute in (1438, 1439)
    ]


def test_merge_corrections_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    corrections_df = read_table(spark, awkward_dir, "corrections")
    later_df = corrections_df.filter("day(issued_at) > 1")
    earlier_df = corrections_df.filter("day(issued_at) = 1")
    store = ReadingStore(spark, str(tmp_path))
    store.merge_corrections(later_df, 0)
    store.versions.compact()
    store.add_readings(inputs.raw(spark, awkward_dir), 1)
    with pytest.raises(SimulatedCrash), stop_before(
        IncrementalTable, "add_load", "readings"
    ):
        store.merge_corrections(earlier_df, 2)
    store.merge_corrections(earlier_df, 2)
    rejected_df = corrections_df.filter("site IS NULL OR ts IS NULL")
    assert not rejected_df.isEmpty()
    assert_same(store.quarantine.read().drop("reject_reason"), rejected_df)
    store.merge_corrections(earlier_df, 3)
    assert_matches_sql(store.read(), APPLY_CORRECTIONS_SQL, awkward_dir)


def test_event_refresh_recovers_from_crash(spark, awkward_dir, tmp_path):
    corrections_df = read_table(spark, awkward_dir, "corrections")
    corrected_df = merge_corrections(inputs.raw(spark, awkward_dir), corrections_df)
    store = EventStore(spark, str(tmp_path))
    store.add_events(inputs.events(spark, awkward_dir), 0)
    with pytest.raises(SimulatedCrash), stop_before(
        IncrementalTable, "add_load", "events"
    ):
        store.refresh(corrected_df, corrections_df, 1)
    changes_df = store.refresh(corrected_df, corrections_df, 1)
    assert {row.change_kind for row in changes_df.collect()} == {
        "added",
        "removed",
        "changed",
    }
    assert_same(store.read(), events_on_grid(clean_grid(corrected_df)))
    assert_same(store.refresh(corrected_df, corrections_df, 1), changes_df)
    assert store.refresh(corrected_df, corrections_df, 2).isEmpty()


@pytest.mark.parametrize(
    ("minute", "level", "most_redone"),
    [(1199, 50.0, 360), (-0.5, 50.0, None), (0, None, None)],
)
def test_refresh_reprocesses_only_affected_readings(
    spark, tmp_path, minute, level, most_redone
):
    raw_df = table(
        spark, make_minute_readings([50.0] * 2 + (QUIET + RAMP) * 100), "readings"
    )
    correction = (1, at(minute), "A", level, level, None, level is None, at(9000))
    corrections_df = table(spark, [correction], "corrections")
    corrected_df = merge_corrections(raw_df, corrections_df)
    store = EventStore(spark, str(tmp_path))
    store.add_events(events_on_grid(clean_grid(raw_df)), 0)

    scope = CorrectionScope.of(
        corrections_df, corrected_df, store.rules, store.settings
    )
    n_reprocessed = scope.readings_to_redo(
        corrected_df, scope.events_within(store.read())
    ).count()
    assert (
        n_reprocessed <= most_redone
        if most_redone
        else n_reprocessed == corrected_df.count()
    )
    store.refresh(corrected_df, corrections_df, 1)
    assert_same(store.read(), events_on_grid(clean_grid(corrected_df)))


def test_auto_compaction_handles_nonconsecutive_load_numbers(spark, tmp_path):
    target = IncrementalTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for load_no in (1, 3, 7):
        target.add_load(table(spark, [("a", load_no)], SCHEMA), load_no)
    assert_rows(target.read(), [("a", 1), ("a", 3), ("a", 7)])
    folders = {"/".join(path.split("/")[-3:-1]) for path in target.read().inputFiles()}
    assert folders == {"snapshots/load_no=3", "loads/load_no=7"}


def test_consolidation_selects_highest_priority_source_with_non_null_level(
    spark, tmp_path
):
    feed_df = table(
        spark, [*make_minute_readings([50, 51]), reading(0, 50, None, 9)], "readings"
    )
    upload_csv = f"timestamp,site,LAeq_dB,LAmax_dB\n{at(0)},A,53,60\n{at(1)},A,54,60\nmade-up junk"
    files_df = table(spark, [(4, "card.csv", at(9), upload_csv)], "logger_files")
    csv_rows = [
        (1, str(at(0)), "A", "57", "61", "OK"),
        (2, str(at(1)), "A", "57", "61", "MISSING"),
    ]
    sources = feed_df, files_df, table(spark, csv_rows, "csv_rows")
    assert_rows(
        consolidate_sources(*sources, tmp_path, ("export", "upload", "feed")),
        [
            ("A", at(0), 57, 61, "export", 1, 3, 7),
            ("A", at(1), 54, 60, "upload", 4, 3, 3),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).filter(
        "raw_text IS NOT NULL"
    )
    assert_rows(
        quarantine_df.drop("raw_text"),
        [("feed", 9, None, "NO_SITE"), ("upload", 4, 4, "BAD_TIME")],
    )


def test_quarantine_does_not_rescan_accepted_rows(spark, tmp_path):
    csv_rows = [
        (n, str(at(n)), "A" if n else None, "57", "61", "OK") for n in range(300)
    ]
    empty_sources = table(spark, [], "readings"), table(spark, [], "logger_files")
    with rows_read(spark) as rows_per_stage:
        history_df = consolidate_sources(
            *empty_sources, table(spark, csv_rows, "csv_rows"), tmp_path
        )
    assert sum(rows_per_stage) == 300
    assert history_df.count() == 299


def test_consolidation_handles_duplicates_null_levels_and_empty_input(spark, tmp_path):
    feed_rows = [
        reading(0, 50, reading_id=1),
        reading(0, None, reading_id=2),
        reading(1, 50, None, 3),
    ]
    header = "timestamp,site,LAeq_dB,LAmax_dB"
    files = [
        (4, "late.csv", at(9), f"{header}\n{at(1)},A,54,60\n{at(1)},A,53,"),
        (5, "early.csv", at(8), f"{header}\n{at(1)},A,70,75"),
        (6, "empty.csv", at(8), None),
    ]
    csv_rows = [
        (7, str(at(0)), "A", None, "61", None),
        (8, None, None, None, None, None),
    ]
    tables = {"readings": feed_rows * 2, "logger_files": files, "csv_rows": csv_rows}
    sources = [table(spark, rows, name) for name, rows in tables.items()]
    assert_rows(
        consolidate_sources(*sources, tmp_path),
        [
            ("A", at(0), None, None, "feed", 2, 2, None),
            ("A", at(1), 53, None, "upload", 4, 1, None),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "source_id", "reject_reason"
        ),
        [(3, "NO_SITE"), (3, "NO_SITE"), (6, "BAD_HEADER"), (8, "BAD_TIME")],
    )
    assert consolidate_sources(
        *(df.limit(0) for df in sources), tmp_path / "none"
    ).isEmpty()


def test_incremental_daily_metrics_match_full_recompute(spark, awkward_dir, tmp_path):
    raw_df = inputs.raw(spark, awkward_dir)
    store = DailyMetricsStore(spark, str(tmp_path), compact_every=2)
    load_no_col = F.pmod("reading_id", F.lit(3))
    for load_no in range(3):
        store.load(raw_df.filter(load_no_col == load_no), load_no)
        assert_same(
            store.read(),
            daily_metrics(current_readings(raw_df.filter(load_no_col <= load_no))),
        )


def test_load_updates_only_affected_days_and_recovers_from_crash(spark, tmp_path):
    store = DailyMetricsStore(spark, str(tmp_path))
    initial_rows = [
        reading(0, 90, reading_id=1),
        reading(1, 50),
        reading(1440, 50),
        reading(0, 50, "B"),
    ]
    resent_df = table(spark, [reading(0, 60, reading_id=2)], "readings")
    store.load(table(spark, initial_rows, "readings"), 1)
    with pytest.raises(SimulatedCrash), stop_before(
        IncrementalTable, "add_load", "metrics"
    ):
        store.load(resent_df, 2)
    assert store.finished_loads() == [1]
    with pytest.raises(ValueError, match="load 2 was stopped"):
        store.load(resent_df, 3)
    store.load(resent_df, 2)
    store.load(resent_df, 2)
    store.load(resent_df.limit(0), 3)
    assert_rows(store.metrics.load(2), [("A", at(0).date(), 2, 55, 59.5, 65, 2)])
    assert store.read().count() == 3
    with pytest.raises(ValueError, match="comes after"):
        store.load(resent_df, 0)
