"""Fixed day and night noise limits per area type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns, DetectorSettings
from dinwatch.functions.levels import nan_to_null
from dinwatch.operators.detection import readings_with_event_flag
from dinwatch.operators.grid import Grid

# The first and last hour of the day (inclusive) in which the day limit applies.
DAY_HOURS = (7, 22)


def site_limits(
    sites: DataFrame, area_settings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Return day and night limits for sites whose area type has settings. Null means no limit."""
    limits = [
        nan_to_null(name).alias(name) for name in ("day_limit_db", "night_limit_db")
    ]
    return sites.join(area_settings, "area_type").select(columns.site, *limits)


def applicable_limit(time_col: str) -> Column:
    """Select the day or night limit based on ``time_col``. Requires the ``site_limits`` columns."""
    return F.when(_is_day(time_col), F.col("day_limit_db")).otherwise(
        F.col("night_limit_db")
    )


def adaptive_vs_fixed_limit(
    grid: Grid,
    sites: DataFrame,
    area_settings: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Count steps that exceed the fixed limit, fall in an event, or both, per site and day part."""
    columns = grid.columns
    grid_with_limits = grid.with_site_columns(
        site_limits(sites, area_settings, columns), "inner"
    )
    exceeds_limit = F.col(columns.level) > F.col("limit_db")
    in_event = F.col("in_event")
    return (
        readings_with_event_flag(grid_with_limits, settings)
        .withColumn("day_part", F.when(_is_day(columns.time), "day").otherwise("night"))
        .withColumn("limit_db", applicable_limit(columns.time))
        .filter(F.col("limit_db").isNotNull())
        .groupBy(columns.site, "day_part", "limit_db")
        .agg(
            F.count("*").alias("n_minutes"),
            F.count_if(exceeds_limit & in_event).alias("n_both"),
            F.count_if(exceeds_limit & ~in_event).alias("n_limit_only"),
            F.count_if(~exceeds_limit & in_event).alias("n_event_only"),
        )
    )


def _is_day(time_col: str) -> Column:
    return F.hour(time_col).between(*DAY_HOURS)
