"""Queries that prepare chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import charts
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import (
    CLEAN_READINGS_SQL,
    USABLE_READINGS_SQL,
    clean_readings,
)
from dinwatch.queries.detection import DETECT_EVENTS_SQL
from dinwatch.queries.series import ROLLING_STATS_SQL, rolling_stats


def select_site(spark: SparkSession, data_dir: str, site: str = "P1") -> DataFrame:
    """Return one site's rolling statistics. The filter is pushed down to the readings scan."""
    return charts.select_site(rolling_stats(spark, data_dir), site)


SELECT_SITE_SQL = f"SELECT * FROM ({ROLLING_STATS_SQL}) WHERE site = 'P1'"


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series sorted by site and timestamp."""
    return clean_readings(spark, data_dir, ordered=True)


ORDER_SERIES_SQL = f"SELECT * FROM ({CLEAN_READINGS_SQL}) ORDER BY site, ts"


def series_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site-minute with its rolling mean and overlapping event, if any."""
    return charts.series_with_events(inputs.grid(spark, data_dir))


SERIES_WITH_EVENTS_SQL = f"""
SELECT r.site, ts, laeq_db, laeq_roll_mean_15min, start_time IS NOT NULL AS in_event,
       start_time, end_time, laeq_peak
FROM ({ROLLING_STATS_SQL}) r LEFT JOIN ({DETECT_EVENTS_SQL}) e
  ON r.site = e.site AND ts BETWEEN start_time AND end_time
"""


def hour_day_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean levels per site and date, pivoted by hour."""
    return charts.grid_heatmap(inputs.grid(spark, data_dir))


HOUR_DAY_HEATMAP_SQL = f"""
SELECT site, ts::DATE AS obs_date,
       {", ".join(f"avg(laeq_db) FILTER (hour(ts) = {h}) AS h{h:02d}" for h in range(24))}
FROM ({CLEAN_READINGS_SQL}) WHERE data_quality = 'OK' GROUP BY ALL
"""


def event_duration_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's duration and peak level for a scatter plot."""
    return charts.event_duration_peak(inputs.events(spark, data_dir))


EVENT_DURATION_PEAK_SQL = (
    f"SELECT site, duration_min, laeq_peak FROM ({DETECT_EVENTS_SQL})"
)


def event_duration_peak_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of events by duration and 5 dB peak level bin."""
    return charts.duration_peak_density(inputs.events(spark, data_dir))


EVENT_DURATION_PEAK_DENSITY_SQL = f"""
SELECT *, n_events / sum(n_events) OVER () AS event_share
FROM (SELECT duration_min, (floor(laeq_peak / 5) * 5)::INT AS peak_band_db, count(*) AS n_events,
             count(DISTINCT site) AS n_sites, avg(laeq_peak) AS mean_peak_db
      FROM ({DETECT_EVENTS_SQL}) GROUP BY ALL)
"""


def chart_series_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each site's series to at most 500 chart points, preserving peaks."""
    return charts.series_envelope(inputs.usable(spark, data_dir))


CHART_SERIES_ENVELOPE_SQL = f"""
SELECT site, least(499, 500 * elapsed // greatest(span, 1))::INT AS bin_no, count(*) AS n_samples,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_min(laeq_db, ts) AS first_db,
       arg_max(laeq_db, ts) AS last_db, min(laeq_db) AS min_db, max(laeq_db) AS max_db,
       first(ts ORDER BY laeq_db DESC, ts) AS peak_ts
FROM (SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER w))::HUGEINT AS elapsed,
             epoch_us(max(ts) OVER w) - epoch_us(min(ts) OVER w) AS span
      FROM ({USABLE_READINGS_SQL}) WINDOW w AS (PARTITION BY site))
GROUP BY ALL
"""
