"""Hourly means per site, and window specs shared by the hourly level models.

Each model starts from a site's typical level for an hour of the day: the median over nearby dates.
The windows run over hourly means, so a site adds at most 24 rows a day regardless of sampling rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.functions.levels import clamp
from dinwatch.functions.times import HOUR, bucket_start_time, to_micros, integer_divide

# Larger deviations are transient events. They are clipped to limit their influence on a fit.
MAX_DEVIATION_DB = 4.0


def aggregate_site_hours(readings: DataFrame) -> DataFrame:
    """Compute the mean level ``actual_db`` per site and ``hour`` (hours since the Unix epoch)."""
    return (
        readings.groupBy("site", bucket_start_time("ts", HOUR).alias("ts"))
        .agg(
            F.avg("laeq_db").alias("actual_db"), F.min("reading_id").alias("lowest_id")
        )
        .withColumn("hour", integer_divide(to_micros("ts"), HOUR))
    )


def site_time_window() -> WindowSpec:
    """Return a window partitioned by site and ordered by hour."""
    return Window.partitionBy("site").orderBy("hour")


def same_hour_window(start_day: int, end_day: int) -> WindowSpec:
    """Return a window over the same site and hour of the day, between two inclusive day offsets."""
    window = Window.partitionBy("site", F.hour("ts")).orderBy("hour")
    return window.rangeBetween(start_day * 24, end_day * 24)


def levels_on_other_dates(level: Column | str, days: int) -> Column:
    """Collect an array of the site's levels at the same hour on other dates within ``days``."""
    windows = (same_hour_window(-days, -1), same_hour_window(1, days))
    return F.concat(*(F.collect_list(level).over(window) for window in windows))


def clip_deviation(deviation: Column) -> Column:
    """Clip a deviation to +/- ``MAX_DEVIATION_DB`` to limit the effect of transient events."""
    return clamp(deviation, -MAX_DEVIATION_DB, MAX_DEVIATION_DB)
