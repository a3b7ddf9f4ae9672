"""Daily, weekly and long-term sound level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import (
    autocorrelation,
    districts,
    profiles,
    segmentation,
    sigma_clipping,
)
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import USABLE_READINGS_SQL

SITE_HOURS_SQL = f"""
SELECT site, date_trunc('hour', ts) AS ts, avg(laeq_db) AS level, max(lamax_db) AS largest
FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
"""


def day_evening_night_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy-averaged day, evening and night levels and Lden per site and date."""
    return profiles.day_evening_night_levels(inputs.usable(spark, data_dir))


DAY_EVENING_NIGHT_LEVELS_SQL = f"""
SELECT site, obs_date, count(*) AS n_samples,
       10 * log10(avg(energy) FILTER (hour BETWEEN 7 AND 18)) AS day_db,
       10 * log10(avg(energy) FILTER (hour BETWEEN 19 AND 22)) AS evening_db,
       10 * log10(avg(energy) FILTER (hour NOT BETWEEN 7 AND 22)) AS night_db,
       10 * log10((12 * 10 ** (day_db / 10) + 4 * 10 ** ((evening_db + 5) / 10)
                   + 8 * 10 ** ((night_db + 10) / 10)) / 24) AS lden_db
FROM (SELECT site, (ts - INTERVAL 7 HOUR)::DATE AS obs_date, hour(ts) AS hour,
             10 ** (laeq_db / 10) AS energy
      FROM ({USABLE_READINGS_SQL}))
GROUP BY site, obs_date
"""


def statistical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily Leq, L10, L50, L90 and traffic noise index."""
    low_cardinality = inputs.has_low_cardinality_levels(spark, data_dir)
    return profiles.statistical_levels(
        inputs.usable(spark, data_dir), few_values=low_cardinality
    )


STATISTICAL_LEVELS_SQL = f"""
SELECT site, ts::DATE AS obs_date, count(*) AS n_samples,
       10 * log10(avg(10 ** (laeq_db / 10))) AS leq_db, quantile_cont(laeq_db, 0.9) AS l10_db,
       median(laeq_db) AS l50_db, quantile_cont(laeq_db, 0.1) AS l90_db,
       4 * (l10_db - l90_db) + l90_db - 30 AS tni_db
FROM ({USABLE_READINGS_SQL}) GROUP BY site, obs_date
"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, p10, p50 and p90 level per site, day of week and hour."""
    low_cardinality = inputs.has_low_cardinality_levels(spark, data_dir)
    return profiles.weekly_profile(
        inputs.usable(spark, data_dir), few_values=low_cardinality
    )


WEEKLY_PROFILE_SQL = f"""
SELECT site, isodow(ts)::INT AS day_of_week, hour(ts)::INT AS hour_of_day, count(*) AS n_samples,
       count(DISTINCT ts::DATE) AS n_dates, avg(laeq_db) AS laeq_mean,
       quantile_cont(laeq_db, 0.1) AS laeq_p10, quantile_cont(laeq_db, 0.5) AS laeq_p50,
       quantile_cont(laeq_db, 0.9) AS laeq_p90
FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
"""


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site-hour against the median for that hour over the previous 28 days."""
    return profiles.unusual_hours(inputs.usable(spark, data_dir))


UNUSUAL_HOURS_SQL = f"""
SELECT site, ts, level AS laeq_mean, count(*) OVER w AS n_history,
       if(n_history >= 3, median(level) OVER w, NULL) AS usual_db,
       CASE WHEN usual_db IS NULL THEN 'unknown' WHEN round(level - usual_db, 6) > 5 THEN 'loud'
            WHEN round(level - usual_db, 6) < -5 THEN 'quiet' ELSE 'usual' END AS verdict
FROM ({SITE_HOURS_SQL})
WINDOW w AS (PARTITION BY site, hour(ts) ORDER BY ts
             RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly levels by area type within district, by district and network-wide."""
    return districts.district_rollup(
        inputs.usable(spark, data_dir), inputs.sites(spark, data_dir)
    )


DISTRICT_ROLLUP_SQL = f"""
SELECT month_start,
       CASE grouping(place, kind) WHEN 0 THEN 'area' WHEN 1 THEN 'district' ELSE 'network' END
           AS grain,
       coalesce(place, 'ALL') AS district, coalesce(kind, 'ALL') AS area_type,
       count(DISTINCT site) AS n_sites, count(*) AS n_site_hours, avg(level) AS laeq_mean,
       quantile_cont(level, 0.95) AS laeq_p95, max(largest) AS lamax_max
FROM (SELECT date_trunc('month', ts)::DATE AS month_start, site, level, largest,
             coalesce(district, 'UNKNOWN') AS place, coalesce(area_type, 'UNKNOWN') AS kind
      FROM ({SITE_HOURS_SQL}) LEFT JOIN sites USING (site))
GROUP BY month_start, ROLLUP (place, kind)
"""


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 24-hour sinusoid per site and return its baseline, amplitude and residual spread."""
    return profiles.fit_daily_cycle(inputs.usable(spark, data_dir))


def sigma_clipped_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's daily background level by iteratively sigma-clipping high readings."""
    readings_df = inputs.usable(spark, data_dir)
    low_cardinality = inputs.has_low_cardinality_levels(spark, data_dir)
    return sigma_clipping.sigma_clipped_background(
        readings_df, few_values=low_cardinality
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each site's history at change points in its daily level."""
    return segmentation.detect_level_shifts(inputs.usable(spark, data_dir))


def level_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's level autocorrelation at lags from one minute to one day."""
    autocorrelation_df = autocorrelation.level_autocorrelation(
        inputs.grid(spark, data_dir)
    )
    return autocorrelation_df.withColumnRenamed("lag", "lag_min")
