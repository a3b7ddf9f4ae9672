"""Queries for adaptive-threshold event detection, including its stages and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns, DetectorSettings
from dinwatch.operators import areas, detection, frozen_baseline, rolling, tuning
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.slices import with_positions
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import (
    CLEAN_READINGS_SQL,
    CURRENT_READINGS_SQL,
    FLAGGED_SQL,
    REGULARIZE_GRID_SQL,
)
from dinwatch.queries.series import ROLLING_STATS_SQL, WITH_ROLLING_STATS_SQL
from dinwatch.sources.tables import read_table

# SQL templates for the detection stages. Each takes the previous stage's query as {rows}.
WITH_EXCEEDANCES_SQL = """
SELECT *, laeq_roll_mean_15min + 2 * laeq_roll_std_15min AS threshold_db,
       coalesce(laeq_db - threshold_db > 1e-9, false) AS exceeds
FROM ({rows})
"""
WITH_RUN_NUMBERS_SQL = """
SELECT * EXCLUDE (opens), count(*) FILTER (opens) OVER (PARTITION BY site ORDER BY ts) AS run_no
FROM (SELECT *, exceeds IS DISTINCT FROM lag(exceeds) OVER (PARTITION BY site ORDER BY ts) AS opens
      FROM ({rows}))
"""
EXCEEDING_RUNS_SQL = f"""
SELECT site, min(ts) AS start_time, max(ts) AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 + 1 AS duration_min,
       max(laeq_db) AS laeq_peak, avg(laeq_db) AS laeq_mean
FROM ({WITH_RUN_NUMBERS_SQL}) WHERE exceeds GROUP BY site, run_no
"""
EVENTS_OF_SERIES_SQL = f"""
SELECT *
FROM ({EXCEEDING_RUNS_SQL.format(rows=WITH_EXCEEDANCES_SQL.format(rows=WITH_ROLLING_STATS_SQL))})
WHERE duration_min >= 3
"""


def flag_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling statistics with each row's threshold and exceedance flag."""
    return detection.flag_exceedances(
        rolling.rolling_stats(inputs.grid(spark, data_dir))
    )


FLAG_EXCEEDANCES_SQL = WITH_EXCEEDANCES_SQL.format(rows=ROLLING_STATS_SQL)


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site-minute with its threshold, exceedance flag and run number."""
    return detection.detector_view(inputs.grid(spark, data_dir))


LABEL_RUNS_SQL = WITH_RUN_NUMBERS_SQL.format(
    rows=f"SELECT site, ts, laeq_db, threshold_db, exceeds FROM ({FLAG_EXCEEDANCES_SQL})"
)


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all exceedance runs, including those below the minimum event duration."""
    return detection.summarize_runs(flag_exceedances(spark, data_dir), 1, step="1min")


SUMMARIZE_RUNS_SQL = EXCEEDING_RUNS_SQL.format(rows=FLAG_EXCEEDANCES_SQL)


def detect_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events of at least 3 minutes above the rolling mean plus 2 standard deviations."""
    return inputs.events(spark, data_dir)


DETECT_EVENTS_SQL = EVENTS_OF_SERIES_SQL.format(rows=CLEAN_READINGS_SQL)


def detect_events_irregular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events at each meter's native sampling rate, without grid alignment."""
    readings_df = inputs.current(spark, data_dir)
    level_bound = CleaningRules().level_bound
    return detection.detect_events_at_native_rate(readings_df, level_bound=level_bound)


DETECT_EVENTS_IRREGULAR_SQL = EVENTS_OF_SERIES_SQL.format(rows=CURRENT_READINGS_SQL)


def detect_events_other_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on a non-acoustic signal: ``value`` per ``event_type``."""
    episodes = detection.detect_events_at_native_rate(
        read_table(spark, data_dir, "events").select(
            "event_type", "ts", "event_id", "value"
        ),
        DetectorSettings(k_sigma=1.5),
        Columns(site="event_type", level="value"),
        tie_breakers=["event_id", "value"],
    )
    # Episodes last minutes and never overlap, so start_time is a unique sort key within a series.
    return with_positions(
        checkpoint(episodes), ["event_type"], "start_time", "position"
    ).select(
        "event_type",
        (F.col("position") + 1).alias("episode_no"),
        *("start_time", "end_time", "duration_min", "value_peak", "value_mean"),
    )


DETECT_EVENTS_OTHER_SIGNAL_SQL = """
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, v NULLS FIRST) AS n
    FROM (SELECT event_type, ts, event_id, if(isfinite(value), value, NULL) AS v FROM events
          WHERE event_type IS NOT NULL AND ts IS NOT NULL)
), flagged AS (
    SELECT *, count(v) OVER w >= 5
              AND v - (avg(v) OVER w + 1.5 * stddev_samp(v) OVER w) > 1e-9 AS exceeds
    FROM series WINDOW w AS (PARTITION BY event_type ORDER BY n ROWS 14 PRECEDING)
), runs AS (
    SELECT event_type, min(n) AS first_row, min(ts) AS start_time, max(ts) AS end_time,
           (epoch_us(end_time) - epoch_us(start_time)) // 60000000 + 1 AS duration_min,
           max(v) AS value_peak, avg(v) AS value_mean
    FROM (SELECT *, n - row_number() OVER (PARTITION BY event_type ORDER BY n) AS run
          FROM flagged WHERE exceeds)
    GROUP BY event_type, run)
SELECT event_type, row_number() OVER (PARTITION BY event_type ORDER BY first_row) AS episode_no,
       * EXCLUDE (event_type, first_row)
FROM runs WHERE duration_min >= 3
"""


def detect_events_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events using the cleaning and detector settings for each site's area type."""
    area_settings_df = read_table(spark, data_dir, "area_settings")
    return areas.events_by_area(
        inputs.raw(spark, data_dir), inputs.sites(spark, data_dir), area_settings_df
    )


SITE_SETTINGS_SQL = "SELECT * FROM sites JOIN area_settings USING (area_type)"
EXCEEDANCES_BY_AREA_SQL = f"""
WITH ranged AS (
    SELECT site, ts, if({FLAGGED_SQL}, NULL, laeq_db) AS level,
           coalesce(laeq_min, 20) AS low, coalesce(laeq_max, 110) AS high,
           lamax_db NOT BETWEEN coalesce(lamax_min, 20) AND coalesce(lamax_max, 120) AS bad_maximum,
           lower(outlier_strategy) = 'clip' AS clips,
           coalesce(window_min, 15) AS frame, coalesce(k_sigma, 2) AS k
    FROM ({REGULARIZE_GRID_SQL}) LEFT JOIN ({SITE_SETTINGS_SQL}) USING (site)
), cleaned AS (
    SELECT site, ts, frame, k,
           CASE WHEN clips AND level < low THEN low WHEN clips AND level > high THEN high
                WHEN clips THEN level WHEN level < low OR level > high OR bad_maximum THEN NULL
                ELSE level END AS laeq_db
    FROM ranged)
SELECT site, ts, laeq_db,
       coalesce(count(laeq_db) OVER w >= greatest(3, frame // 3)
                AND laeq_db - (avg(laeq_db) OVER w + k * stddev_samp(laeq_db) OVER w) > 1e-9,
                false) AS exceeds
FROM cleaned WINDOW w AS (PARTITION BY site ORDER BY ts ROWS frame - 1 PRECEDING)
"""
DETECT_EVENTS_BY_AREA_SQL = f"""
SELECT runs.* FROM ({EXCEEDING_RUNS_SQL.format(rows=EXCEEDANCES_BY_AREA_SQL)}) runs
LEFT JOIN ({SITE_SETTINGS_SQL}) USING (site) WHERE duration_min >= coalesce(min_duration_min, 3)
"""


def detect_events_frozen_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained noise events by excluding exceedances from the threshold baseline."""
    return frozen_baseline.events_with_frozen_baseline(inputs.grid(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events for 36 combinations of window size, sigma factor and minimum duration."""
    return tuning.threshold_sweep(inputs.grid(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH tried AS (
    SELECT *, unnest([2, 3, 5]) AS min_duration_min
    FROM (SELECT *, unnest([1.5, 2, 2.5, 3]::DOUBLE[]) AS k_sigma
          FROM (SELECT unnest([15, 30, 60]) AS window_min))
), frames AS (
    SELECT *, count(laeq_db) OVER w AS n, avg(laeq_db) OVER w AS mean,
           stddev_samp(laeq_db) OVER w AS std
    FROM (SELECT site, ts, laeq_db, unnest([15, 30, 60]) AS window_min FROM ({CLEAN_READINGS_SQL}))
    WINDOW w AS (PARTITION BY site, window_min ORDER BY ts ROWS window_min - 1 PRECEDING)
), hits AS (
    SELECT *, ts - to_minutes(row_number() OVER (
        PARTITION BY site, window_min, k_sigma, min_duration_min ORDER BY ts)) AS run
    FROM frames JOIN tried USING (window_min)
    WHERE n >= window_min // 3 AND laeq_db - (mean + k_sigma * std) > 1e-9
), found AS (
    SELECT window_min, k_sigma, min_duration_min, site, run, count(*) AS minutes,
           max(laeq_db) AS peak
    FROM hits GROUP BY ALL HAVING minutes >= min_duration_min)
SELECT window_min, k_sigma, min_duration_min, count(site) AS n_events,
       count(DISTINCT site) AS n_sites, coalesce(sum(minutes), 0)::BIGINT AS event_minutes,
       avg(peak) AS mean_peak_db
FROM tried LEFT JOIN found USING (window_min, k_sigma, min_duration_min) GROUP BY ALL
"""


def detector_recall_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detector recall against the manually labelled intervals, per source class."""
    labels_df = read_table(spark, data_dir, "sound_labels")
    return tuning.recall_by_source(inputs.events(spark, data_dir), labels_df)


DETECTOR_RECALL_BY_SOURCE_SQL = f"""
SELECT source_class, count(*) AS n_labels, count(peak) AS n_found,
       n_found / n_labels AS found_share, avg(peak) AS mean_peak_db
FROM (SELECT l.site, l.start_time, l.end_time, source_class, max(laeq_peak) AS peak
      FROM sound_labels l LEFT JOIN ({DETECT_EVENTS_SQL}) e
        ON e.site = l.site AND e.start_time <= l.end_time AND e.end_time >= l.start_time
      WHERE source_class IS NOT NULL AND l.end_time >= l.start_time GROUP BY ALL)
GROUP BY source_class
"""


def event_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 events per area type for manual review."""
    return tuning.sample_events_for_review(
        inputs.events(spark, data_dir), inputs.sites(spark, data_dir)
    )
