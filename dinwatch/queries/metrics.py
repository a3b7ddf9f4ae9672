"""Sound level metrics aggregated by site and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import metrics
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import (
    CLEAN_READINGS_SQL,
    CURRENT_READINGS_SQL,
    USABLE_READINGS_SQL,
)

LEVEL_METRICS_SQL = """
avg(laeq_db) AS laeq_mean, quantile_cont(laeq_db, 0.95) AS laeq_p95, max(lamax_db) AS lamax_max,
count(laeq_db) AS n_samples
"""

# SQL template that aggregates the subquery {rows} by site and hour. Hours with no rows are omitted.
HOURLY_METRICS_SQL = f"""
SELECT date_trunc('hour', ts) AS ts, {LEVEL_METRICS_SQL}, site FROM ({{rows}}) GROUP BY ALL
"""


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per site from the cleaned series, including empty hours."""
    return metrics.grid_metrics(inputs.grid(spark, data_dir))


WINDOW_METRICS_SQL = HOURLY_METRICS_SQL.format(rows=CLEAN_READINGS_SQL)


def window_metrics_5h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics in five-hour buckets, anchored at midnight on each site's first date."""
    low_cardinality = inputs.has_low_cardinality_levels(spark, data_dir)
    return metrics.window_metrics(
        inputs.current(spark, data_dir), "5h", few_values=low_cardinality
    )


WINDOW_METRICS_5H_SQL = f"""
WITH bucketed AS (
    SELECT site, laeq_db, lamax_db,
           time_bucket(INTERVAL 5 HOUR, ts,
                       date_trunc('day', min(ts) OVER (PARTITION BY site))::TIMESTAMP) AS ts
    FROM ({CURRENT_READINGS_SQL})
), buckets AS (
    SELECT site, unnest(generate_series(min(ts), max(ts), INTERVAL 5 HOUR)) AS ts
    FROM bucketed GROUP BY site)
SELECT ts, {LEVEL_METRICS_SQL}, site FROM buckets LEFT JOIN bucketed USING (site, ts) GROUP BY ALL
"""


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per week, month, quarter and year, including empty periods."""
    return metrics.calendar_metrics(inputs.current(spark, data_dir))


CALENDAR_METRICS_SQL = f"""
WITH members AS (
    SELECT site, period_kind, date_trunc(period_kind, ts)::TIMESTAMP AS start, laeq_db, lamax_db
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period_kind
          FROM ({CURRENT_READINGS_SQL}))
), periods AS (
    SELECT site, period_kind, ('1 ' || period_kind)::INTERVAL AS length,
           unnest(generate_series(min(start), max(start), length)) AS start
    FROM members GROUP BY site, period_kind)
SELECT site, period_kind, start::DATE AS period_start, (start + length)::DATE - 1 AS period_end,
       {LEVEL_METRICS_SQL}
FROM periods LEFT JOIN members USING (site, period_kind, start) GROUP BY ALL
"""


def metrics_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics in 90-minute, weekly (ending Monday), two-week and two-month buckets."""
    widths = ("1h30min", "W-MON", "2W", "2MS")
    low_cardinality = inputs.has_low_cardinality_levels(spark, data_dir)
    return metrics.metrics_by_width(
        inputs.current(spark, data_dir), widths, few_values=low_cardinality
    )


def resample_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's usable readings to one-minute intervals."""
    return metrics.resample(inputs.usable(spark, data_dir))


RESAMPLE_TO_MINUTES_SQL = f"""
SELECT site, date_trunc('minute', ts) AS ts, count(*) AS n_samples, avg(laeq_db) AS laeq_mean,
       10 * log10(avg(10 ** (laeq_db / 10))) AS laeq_energy, max(lamax_db) AS lamax_max
FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
"""
