"""Queries that write a table to a new temporary directory and read their result back from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dinwatch.jobs import consolidation
from dinwatch.jobs.clean_store import (
    publish_clean,
    read_clean_store,
    summarize_partitions,
)
from dinwatch.jobs.event_store import EventStore
from dinwatch.jobs.reading_archive import ReadingArchive
from dinwatch.jobs.reading_store import ReadingStore
from dinwatch.operators.corrections import merge_corrections
from dinwatch.plans.lineage import scratch_folder
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import (
    BLANKED_LEVELS_SQL,
    CLEAN_READINGS_SQL,
    CURRENT_READINGS_SQL,
    LATEST_READINGS_SQL,
    ON_GRID_SQL,
    PARSE_CSV_ROWS_SQL,
    READ_LOGGER_FILES_SQL,
    clean_readings,
)
from dinwatch.queries.detection import DETECT_EVENTS_SQL, EVENTS_OF_SERIES_SQL
from dinwatch.queries.metrics import LEVEL_METRICS_SQL
from dinwatch.sources.tables import read_repartitioned, read_table


def publish_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean series partitioned by date and return a summary of each partition."""
    clean_df = clean_readings(spark, data_dir)
    path = scratch_folder(spark, "clean-store")
    publish_clean(clean_df, path)
    return summarize_partitions(read_clean_store(spark, path, clean_df.schema))


PUBLISH_CLEAN_STORE_SQL = f"""
SELECT ts::DATE AS obs_date, count(*) AS n_rows, count(laeq_db) AS n_ok,
       count(DISTINCT site) AS n_sites, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(laeq_db) AS laeq_mean, max(lamax_db) AS lamax_max
FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
"""


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a store, merge the corrections, and return the resulting table."""
    store = ReadingStore(spark, scratch_folder(spark, "reading-store"))
    store.add_readings(inputs.raw(spark, data_dir), load_no=0)
    store.merge_corrections(read_table(spark, data_dir, "corrections"), load_no=1)
    return store.read()


APPLY_CORRECTIONS_SQL = f"""
WITH stored AS ({LATEST_READINGS_SQL}), edits AS (
    SELECT * FROM corrections WHERE site IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, ts ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT site, ts, laeq_db, lamax_db, quality_flag, 'reading' AS origin
FROM stored ANTI JOIN edits USING (site, ts)
UNION ALL
SELECT site, ts, nullif(e.laeq_db, 'NaN'), nullif(e.lamax_db, 'NaN'), e.quality_flag,
       if(reading_id IS NULL, 'inserted', 'updated')
FROM edits e LEFT JOIN stored USING (site, ts) WHERE NOT is_delete
"""


def refresh_events_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events, refresh them after applying corrections, and return the changes."""
    corrections = read_table(spark, data_dir, "corrections")
    store = EventStore(spark, scratch_folder(spark, "event-store"))
    store.add_events(inputs.events(spark, data_dir), load_no=0)
    corrected_df = merge_corrections(inputs.raw(spark, data_dir), corrections)
    return store.refresh(corrected_df, corrections, load_no=1)


CORRECTED_SERIES_SQL = ON_GRID_SQL.format(
    rows=f"SELECT site, ts, {BLANKED_LEVELS_SQL} FROM ({APPLY_CORRECTIONS_SQL})",
    minutes=1,
)
REFRESH_EVENTS_AFTER_CORRECTIONS_SQL = f"""
SELECT site, start_time,
       CASE WHEN o.end_time IS NULL THEN 'added' WHEN n.end_time IS NULL THEN 'removed'
            WHEN o.end_time <> n.end_time OR abs(o.laeq_peak - n.laeq_peak) > 1e-9
                 OR abs(o.laeq_mean - n.laeq_mean) > 1e-9 THEN 'changed' END AS change_kind,
       o.end_time AS old_end_time, n.end_time AS new_end_time,
       o.laeq_peak AS old_laeq_peak, n.laeq_peak AS new_laeq_peak,
       o.laeq_mean AS old_laeq_mean, n.laeq_mean AS new_laeq_mean
FROM ({DETECT_EVENTS_SQL}) o
FULL JOIN ({EVENTS_OF_SERIES_SQL.format(rows=CORRECTED_SERIES_SQL)}) n USING (site, start_time)
WHERE change_kind IS NOT NULL
"""


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, uploads and export into one history table with each reading's source."""
    files_df = read_repartitioned(spark, data_dir, "logger_files")
    sources = (
        inputs.raw(spark, data_dir),
        files_df,
        read_table(spark, data_dir, "csv_rows"),
    )
    return consolidation.consolidate_sources(*sources, scratch_folder(spark, "history"))


CONSOLIDATE_SOURCES_SQL = f"""
WITH candidates AS (
    SELECT site, ts, laeq_db, lamax_db, 'feed' AS source, reading_id AS source_id, 1 AS choice
    FROM ({CURRENT_READINGS_SQL})
    UNION ALL (
        SELECT site, ts, {BLANKED_LEVELS_SQL}, 'upload', file_id, 2
        FROM ({READ_LOGGER_FILES_SQL}) JOIN logger_files USING (file_id) WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY site, ts ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1)
    UNION ALL (
        SELECT site, ts, {BLANKED_LEVELS_SQL}, 'export', row_id, 3
        FROM ({PARSE_CSV_ROWS_SQL}) WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY row_id DESC) = 1))
SELECT * EXCLUDE (choice), count(*) OVER w AS n_sources,
       if(count(laeq_db) OVER w > 1, max(laeq_db) OVER w - min(laeq_db) OVER w, NULL) AS spread_db
FROM candidates WINDOW w AS (PARTITION BY site, ts)
QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY laeq_db IS NULL, choice) = 1
"""


def archive_old_readings(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = (date(2024, 12, 31), date(2025, 1, 1)),
) -> DataFrame:
    """Store the screened readings, roll up the old ones by hour, and return the full archive."""
    store = ReadingArchive(spark, scratch_folder(spark, "archive"))
    store.add_readings(inputs.current(spark, data_dir), load_no=0)
    for cutoff in cutoffs:
        store.archive(cutoff)
    return store.read()


ARCHIVE_OLD_READINGS_SQL = f"""
SELECT site, if(ts < DATE '2025-01-01', date_trunc('hour', ts), ts) AS ts,
       if(ts < DATE '2025-01-01', 'hour', 'reading') AS tier, count(*) AS n_readings,
       {LEVEL_METRICS_SQL}
FROM ({CURRENT_READINGS_SQL}) GROUP BY ALL
"""
