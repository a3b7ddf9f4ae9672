"""Rolling statistics, smoothing and gap filling, with one output row per time series row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.config import CleaningRules, Columns
from dinwatch.operators import gaps, rolling, smoothing
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import CLEAN_READINGS_SQL, CURRENT_READINGS_SQL

# SQL template that adds per-site statistics over a trailing 15-row window to the subquery {rows}.
WITH_ROLLING_STATS_SQL = """
SELECT *, if(count(laeq_db) OVER w >= 5, avg(laeq_db) OVER w, NULL) AS laeq_roll_mean_15min,
       if(count(laeq_db) OVER w >= 5, stddev_samp(laeq_db) OVER w, NULL) AS laeq_roll_std_15min
FROM ({rows}) WINDOW w AS (PARTITION BY site ORDER BY ts ROWS 14 PRECEDING)
"""


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 15-row rolling mean and standard deviation to the cleaned series."""
    return rolling.rolling_stats(inputs.grid(spark, data_dir))


ROLLING_STATS_SQL = WITH_ROLLING_STATS_SQL.format(
    rows=f"SELECT site, ts, laeq_db FROM ({CLEAN_READINGS_SQL})"
)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 15-row rolling mean to the cleaned series."""
    return rolling_stats(spark, data_dir).drop("laeq_roll_std_15min")


ROLLING_MEAN_SQL = f"SELECT * EXCLUDE (laeq_roll_std_15min) FROM ({ROLLING_STATS_SQL})"


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 15-row rolling sample standard deviation to the cleaned series."""
    return rolling_stats(spark, data_dir).drop("laeq_roll_mean_15min")


ROLLING_STD_SQL = f"SELECT * EXCLUDE (laeq_roll_mean_15min) FROM ({ROLLING_STATS_SQL})"


def rolling_stats_long_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling baseline statistics over 1,440 readings at each meter's native rate."""
    readings_df = inputs.current(spark, data_dir)
    bound = CleaningRules().level_bound
    stats_df = rolling.add_rolling_stats(
        readings_df, 1440, level_bound=bound, count_as="n_values"
    )
    column_renames = dict(
        zip(Columns().rolling(1440), ("laeq_roll_mean", "laeq_roll_std"))
    )
    selected_df = stats_df.select("site", "ts", "laeq_db", "n_values", *column_renames)
    return selected_df.withColumnsRenamed(column_renames)


ROLLING_STATS_LONG_WINDOW_SQL = f"""
SELECT site, ts, laeq_db, count(laeq_db) OVER w AS n_values,
       if(n_values >= 480, avg(laeq_db) OVER w, NULL) AS laeq_roll_mean,
       if(n_values >= 480, stddev_samp(laeq_db) OVER w, NULL) AS laeq_roll_std
FROM ({CURRENT_READINGS_SQL}) WINDOW w AS (PARTITION BY site ORDER BY ts ROWS 1439 PRECEDING)
"""


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponential moving average with a 15-minute half-life to the usable readings."""
    smoothed_df = smoothing.smooth_by_elapsed_time(inputs.usable(spark, data_dir))
    return smoothed_df.select("site", "ts", "laeq_db", "smoothed_db")


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to five minutes in the cleaned series by linear interpolation."""
    return gaps.fill_short_gaps(inputs.grid(spark, data_dir))


FILL_SHORT_GAPS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), known AS (SELECT * FROM clean WHERE laeq_db IS NOT NULL)
SELECT site, ts, coalesce(measured, bridged) AS laeq_db,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN bridged IS NOT NULL THEN 'filled'
            ELSE 'missing' END AS fill_state
FROM (SELECT c.site, c.ts, c.laeq_db AS measured,
             if(epoch(b.ts - a.ts) BETWEEN 1 AND 360,
                a.laeq_db + (b.laeq_db - a.laeq_db) * epoch(c.ts - a.ts) / epoch(b.ts - a.ts),
                NULL) AS bridged
      FROM clean c
      ASOF LEFT JOIN known a ON c.site = a.site AND c.ts >= a.ts
      ASOF LEFT JOIN known b ON c.site = b.site AND c.ts <= b.ts)
"""
