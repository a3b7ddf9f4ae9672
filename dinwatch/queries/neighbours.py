"""Spatial queries over sites within 500 metres of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import neighbours
from dinwatch.operators import noise_map as maps
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import USABLE_READINGS_SQL
from dinwatch.queries.detection import DETECT_EVENTS_SQL
from dinwatch.queries.metrics import RESAMPLE_TO_MINUTES_SQL

NEIGHBOUR_PAIRS_SQL = """
WITH placed AS (SELECT * FROM sites WHERE isfinite(x_m) AND isfinite(y_m))
SELECT a.site AS site_a, b.site AS site_b,
       sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) AS distance_m
FROM placed a JOIN placed b ON b.x_m BETWEEN a.x_m - 501 AND a.x_m + 501
WHERE a.site < b.site AND distance_m <= 500
"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the levels of neighbouring sites."""
    readings_df = inputs.usable(spark, data_dir)
    sites_df = inputs.sites(spark, data_dir)
    return neighbours.neighbour_correlation(readings_df, sites_df)


NEIGHBOUR_CORRELATION_SQL = f"""
WITH minutes AS (SELECT site, ts, laeq_mean AS level FROM ({RESAMPLE_TO_MINUTES_SQL}))
SELECT site_a, site_b, distance_m, count(*) AS n_minutes, avg(a.level) AS mean_a_db,
       avg(b.level) AS mean_b_db,
       if(least(max(a.level) - min(a.level), max(b.level) - min(b.level)) < 1e-9, NULL,
          corr(a.level, b.level)) AS correlation
FROM ({NEIGHBOUR_PAIRS_SQL}) JOIN minutes a ON a.site = site_a
JOIN minutes b ON b.site = site_b AND b.ts = a.ts
GROUP BY site_a, site_b, distance_m HAVING n_minutes >= 30
"""


def coincident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of events that overlap in time at neighbouring sites."""
    events_df = inputs.events(spark, data_dir)
    sites_df = inputs.sites(spark, data_dir)
    return neighbours.coincident_events(events_df, sites_df)


COINCIDENT_EVENTS_SQL = f"""
WITH detected AS ({DETECT_EVENTS_SQL})
SELECT site_a, a.start_time AS start_a, site_b, b.start_time AS start_b, a.laeq_peak AS peak_a_db,
       b.laeq_peak AS peak_b_db, distance_m,
       epoch(least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time)) AS overlap_s
FROM ({NEIGHBOUR_PAIRS_SQL}) JOIN detected a ON a.site = site_a
JOIN detected b ON b.site = site_b AND a.start_time <= b.end_time AND b.start_time <= a.end_time
"""


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to an incident, a connected component of coincident events."""
    return neighbours.incident_groups(
        inputs.events(spark, data_dir), inputs.sites(spark, data_dir)
    )


INCIDENT_GROUPS_SQL = f"""
WITH RECURSIVE members AS ({DETECT_EVENTS_SQL}), pairs AS ({COINCIDENT_EVENTS_SQL}), links AS (
    SELECT site_a, start_a, site_b, start_b FROM pairs
    UNION ALL SELECT site_b, start_b, site_a, start_a FROM pairs
), reach AS (
    SELECT site, start_time, site AS other_site, start_time AS other_start FROM members
    UNION SELECT site, start_time, site_b, start_b
    FROM reach JOIN links ON site_a = other_site AND start_a = other_start)
SELECT r.site, r.start_time, first(m.site ORDER BY m.start_time, m.site) AS incident_site,
       min(m.start_time) AS incident_start, max(m.end_time) AS incident_end, count(*) AS n_events,
       count(DISTINCT m.site) AS n_sites, max(m.laeq_peak) AS incident_peak_db
FROM reach r JOIN members m ON m.site = other_site AND m.start_time = other_start GROUP BY ALL
"""


def noise_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly levels from nearby sites onto a 100-metre spatial grid."""
    return maps.noise_map(inputs.usable(spark, data_dir), inputs.sites(spark, data_dir))


NOISE_MAP_SQL = f"""
WITH levels AS (
    SELECT site, date_trunc('month', ts)::DATE AS month_start, avg(laeq_db) AS level
    FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
), placed AS MATERIALIZED (
    SELECT * FROM sites WHERE abs(x_m) <= 1e9 AND abs(y_m) <= 1e9
), reached AS (
    SELECT site, (round(x_m / 100)::BIGINT + east) * 100 AS point_x_m,
           (round(y_m / 100)::BIGINT + north) * 100 AS point_y_m,
           sqrt((point_x_m - x_m) ** 2 + (point_y_m - y_m) ** 2) AS distance,
           1 / greatest(distance ** 2, 1) AS weight
    FROM placed, range(-6, 7) e(east), range(-6, 7) n(north))
SELECT month_start, point_x_m, point_y_m, count(*) AS n_sites, min(distance) AS nearest_m,
       sum(weight * level) / sum(weight) AS level_db
FROM levels JOIN reached USING (site) WHERE distance <= 500 GROUP BY ALL
"""
