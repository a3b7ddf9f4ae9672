"""Data quality and meter health queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dinwatch.functions.levels import flag_equals
from dinwatch.operators import arrivals, audits, faults, gaps
from dinwatch.operators.grid import screened_grid
from dinwatch.plans.lineage import checkpoint
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import (
    CLEAN_READINGS_SQL,
    LATEST_READINGS_SQL,
    ON_GRID_SQL,
    SCREEN_READINGS_SQL,
    USABLE_READINGS_SQL,
    WITHOUT_NAN_SQL,
)

log = logging.getLogger(__name__)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's usable rows after cleaning and its unusable rows by cause; log totals."""
    summary = checkpoint(
        audits.quality_summary(screened_grid(inputs.raw(spark, data_dir)))
    )
    log.info(
        "%d clean rows: %d usable, %d not", *audits.quality_totals(summary).first()
    )
    return summary


QUALITY_SUMMARY_SQL = f"""
SELECT site, count(*) AS n_rows, count(*) FILTER (verdict = 'OK') AS n_ok,
       n_rows - n_ok AS n_not_ok, count(*) FILTER (verdict IS NULL) AS n_gap,
       count(*) FILTER (verdict = 'FLAGGED_MISSING') AS n_flagged,
       count(*) FILTER (verdict = 'OUT_OF_RANGE') AS n_out_of_range,
       count(*) FILTER (verdict = 'NO_LEVEL') AS n_no_level
FROM ({ON_GRID_SQL.format(rows=SCREEN_READINGS_SQL, minutes=1)}) GROUP BY site
"""


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, usable and unusable rows across the network after cleaning."""
    return audits.quality_totals(
        audits.quality_summary(screened_grid(inputs.raw(spark, data_dir)))
    )


QUALITY_TOTALS_SQL = f"""
SELECT count(*) AS n_rows, count(laeq_db) AS n_ok, n_rows - n_ok AS n_not_ok
FROM ({CLEAN_READINGS_SQL})
"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (site, timestamp) keys and whether their rows conflict."""
    return audits.duplicate_key_audit(inputs.raw(spark, data_dir))


DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT site, ts, count(*) AS n_rows, count(DISTINCT reading_id) AS n_messages,
       count(DISTINCT (laeq_db, lamax_db, quality_flag)) AS n_versions,
       max(reading_id) AS kept_reading_id, max(received_at) AS last_received_at
FROM ({WITHOUT_NAN_SQL}) WHERE site IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""


def grid_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each site's minute grid and how many off-grid readings it will drop."""
    return audits.grid_fit_audit(inputs.raw(spark, data_dir))


READING_INTERVALS_SQL = f"""
SELECT site, ts, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS micros,
       epoch_us(ts) - epoch_us(first(ts) OVER w) AS elapsed
FROM ({LATEST_READINGS_SQL}) WINDOW w AS (PARTITION BY site ORDER BY ts)
"""
GRID_FIT_AUDIT_SQL = f"""
SELECT site, min(ts) AS first_ts, max(ts) AS last_ts, max(elapsed) // 60000000 + 1 AS n_steps,
       count(*) FILTER (elapsed % 60000000 = 0) AS n_on_grid, count(*) - n_on_grid AS n_off_grid,
       n_on_grid / n_steps AS fill_share, max(micros) / 1e6 AS longest_gap_s
FROM ({READING_INTERVALS_SQL}) GROUP BY site
"""


def sampling_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed sampling interval per meter and date."""
    return audits.sampling_step_profile(inputs.raw(spark, data_dir))


SAMPLING_STEP_PROFILE_SQL = f"""
WITH intervals AS (
    SELECT site, ts::DATE AS obs_date, micros,
           count(*) OVER (PARTITION BY site, ts::DATE, micros) AS frequency
    FROM ({READING_INTERVALS_SQL}) WHERE micros IS NOT NULL)
SELECT site, obs_date, count(*) AS n_intervals, max(usual) / 1e6 AS usual_step_s,
       count(*) FILTER (micros < usual) AS n_shorter, count(*) FILTER (micros > usual) AS n_longer
FROM (SELECT *, first(micros) OVER (
          PARTITION BY site, obs_date ORDER BY frequency DESC, micros) AS usual
      FROM intervals)
GROUP BY ALL
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order message counts per site."""
    return arrivals.arrival_delay_profile(inputs.raw(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = """
WITH messages AS (
    SELECT site, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
           max(ts) OVER (PARTITION BY site ORDER BY epoch_us(received_at)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts AS overtaken
    FROM (SELECT DISTINCT ON (reading_id) * FROM readings
          WHERE site IS NOT NULL AND ts IS NOT NULL))
SELECT site, count(*) AS n_messages, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 7200) AS n_late, count(*) FILTER (overtaken) AS n_out_of_order,
       quantile_cont(delay, 0.5) AS delay_p50_s, quantile_cont(delay, 0.99) AS delay_p99_s,
       max(delay) AS delay_max_s
FROM messages GROUP BY site
"""


def site_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registered sites with no readings, and unregistered or misspelt sites in the feed."""
    return audits.register_audit(
        inputs.raw(spark, data_dir), inputs.sites(spark, data_dir)
    )


SITE_REGISTER_AUDIT_SQL = """
WITH strangers AS (
    SELECT site, count(*) AS n_rows, max(ts) AS last_ts,
           (SELECT min(s.site) FROM sites s
            WHERE upper(trim(s.site, ' ')) = upper(trim(r.site, ' '))) AS meant_site
    FROM readings r ANTI JOIN sites USING (site) WHERE site IS NOT NULL GROUP BY site)
SELECT site, if(meant_site IS NULL, 'unlisted', 'misspelt') AS finding, meant_site, n_rows, last_ts
FROM strangers
UNION ALL
SELECT site, 'silent', NULL, 0, NULL FROM sites ANTI JOIN readings USING (site)
"""


def data_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five minutes or more in which a site has no usable level."""
    return gaps.data_outages(inputs.grid(spark, data_dir))


DATA_OUTAGES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), outages AS (
    SELECT site, min(ts) AS start_time, max(ts) AS end_time, count(*) AS duration_min
    FROM (SELECT *, count(laeq_db) OVER (PARTITION BY site ORDER BY ts) AS run FROM clean)
    WHERE laeq_db IS NULL GROUP BY site, run HAVING duration_min >= 5)
SELECT o.*, b.laeq_db AS laeq_before, a.laeq_db AS laeq_after FROM outages o
LEFT JOIN clean b ON b.site = o.site AND b.ts = start_time - INTERVAL 1 MINUTE
LEFT JOIN clean a ON a.site = o.site AND a.ts = end_time + INTERVAL 1 MINUTE
"""


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day data completeness per site."""
    return audits.daily_completeness(inputs.grid(spark, data_dir))


DAILY_COMPLETENESS_SQL = f"""
WITH hours AS (
    SELECT site, ts::DATE AS obs_date, hour(ts), count(*) AS steps, count(laeq_db) AS ok
    FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
), days AS (
    SELECT site, obs_date, sum(steps)::BIGINT AS n_rows, sum(ok)::BIGINT AS n_ok,
           count(*) FILTER (ok >= 45) AS n_full_hours
    FROM hours GROUP BY ALL)
SELECT *, n_ok / n_rows AS ok_share, sum(n_ok) OVER w / sum(n_rows) OVER w AS ok_share_7d
FROM days WINDOW w AS (PARTITION BY site ORDER BY obs_date ROWS 6 PRECEDING)
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive readings in which a meter reported the same level."""
    return faults.stuck_sensor_runs(inputs.usable(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
SELECT site, min(ts) AS start_time, max(ts) AS end_time, laeq_db, count(*) AS n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY ts)
                - row_number() OVER (PARTITION BY site, laeq_db ORDER BY ts) AS run
      FROM ({USABLE_READINGS_SQL}))
GROUP BY site, laeq_db, run HAVING n_readings >= 10
"""


def isolated_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings far above their neighbours and report whether the meter flagged them."""
    spikes = faults.isolated_spikes(inputs.usable(spark, data_dir))
    is_flagged = flag_equals("quality_flag", "OUTLIER").alias("flagged_outlier")
    return spikes.select("site", "ts", "laeq_db", "local_median_db", is_flagged)


ISOLATED_SPIKES_SQL = f"""
SELECT site, ts, laeq_db,
       median(laeq_db) OVER (
           w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS local_median_db,
       coalesce(upper(quality_flag) = 'OUTLIER', false) AS flagged_outlier
FROM ({USABLE_READINGS_SQL}) WINDOW w AS (PARTITION BY site ORDER BY ts)
QUALIFY round(laeq_db - local_median_db, 6) >= 12
    AND round(laeq_db - lag(laeq_db) OVER w, 6) >= 6
    AND round(laeq_db - lead(laeq_db) OVER w, 6) >= 6
"""
