"""Imputation of hourly levels that are missing because of outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.levels import clamp, array_median
from dinwatch.functions.times import HOUR, from_micros
from dinwatch.learning.linear import fit_linear, with_features
from dinwatch.learning.site_hours import (
    MAX_DEVIATION_DB,
    site_time_window,
    levels_on_other_dates,
    aggregate_site_hours,
    clip_deviation,
)
from dinwatch.plans.intervals import insert_missing_rows
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.slices import preceding_frame

_NEARBY_DAYS = 14
_NEARBY_HOURS = 8
# The weight of a neighbouring hour's deviation decays by a factor of e over this many hours.
_DECAY_HOURS = 12.0


def estimate_missing_hours(
    readings: DataFrame,
    hide_one_in: int | None = 10,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Impute each site's missing hours, plus a holdout set of measured hours for evaluation.

    An hour is held out if its lowest reading ID is divisible by ``hide_one_in``. The model is
    trained to predict each observed hour from the others: it starts from the typical level and adds
    a distance-weighted correction from the nearest observed hours. ``baseline_db`` is a forward
    fill of the last observed hour.
    """
    features = _features()
    output_cols = ["site", "ts", "actual_db", "baseline_db"]
    hourly_df = with_features(
        _with_interpolation_context(_build_hourly_grid(readings, hide_one_in)), features
    )
    hourly_df = checkpoint(
        hourly_df.select(*output_cols, "known_db", "start_db", *features)
    )

    is_observed = F.col("known_db").isNotNull()
    residual = F.least(F.col("known_db") - F.col("start_db"), F.lit(MAX_DEVIATION_DB))
    correction = fit_linear(hourly_df.filter(is_observed), list(features), residual)
    estimate = clamp(F.col("start_db") + correction, *rules.ranges[0])
    return hourly_df.filter(~is_observed).select(
        *output_cols, estimate.alias("estimate_db")
    )


def _build_hourly_grid(readings: DataFrame, hide_one_in: int | None) -> DataFrame:
    """Return every hour in each site's range, with a null ``known_db`` if missing or held out."""
    is_holdout = F.col("lowest_id") % hide_one_in == 0 if hide_one_in else F.lit(False)
    measured_df = aggregate_site_hours(readings).withColumn(
        "known_db", F.when(~is_holdout, F.col("actual_db"))
    )
    hourly_df = insert_missing_rows(measured_df, ["site"], "hour", 1)
    return hourly_df.withColumn("ts", from_micros(F.col("hour") * HOUR))


def _with_interpolation_context(hourly_df: DataFrame) -> DataFrame:
    """Add the typical level, the previous and next observations, and their linear interpolation.

    At either end of a series, the available neighbour is used for both sides.
    """
    known_level = F.col("known_db")
    typical_level = F.col("usual_db")
    observation = F.when(
        known_level.isNotNull(),
        F.struct("hour", known_level, (known_level - typical_level).alias("deviation")),
    )
    prev_obs = F.last("visible", ignorenulls=True).over(
        preceding_frame(site_time_window())
    )
    next_obs = F.expr("lead(visible) IGNORE NULLS").over(site_time_window())
    gap_fraction = F.expr(
        "nvl(try_divide(hour - earlier.hour, later.hour - earlier.hour), 0)"
    )
    level_change = F.col("later.known_db") - F.col("earlier.known_db")
    return (
        hourly_df.withColumn("others", levels_on_other_dates(known_level, _NEARBY_DAYS))
        .withColumn("usual_db", array_median(F.col("others")))
        .withColumn("visible", observation)
        .withColumns(
            {
                "earlier": F.coalesce(prev_obs, next_obs),
                "later": F.coalesce(next_obs, prev_obs),
            }
        )
        .filter(F.col("earlier").isNotNull())
        .withColumn("baseline_db", F.col("earlier.known_db"))
        .withColumn("line_db", F.col("baseline_db") + level_change * gap_fraction)
        .withColumn("start_db", F.coalesce(typical_level, "line_db"))
    )


def _features() -> dict[str, Column]:
    """Return predictors of the deviation from the typical level, based on nearby observed hours."""
    prev_deviation = F.col("earlier.deviation")
    next_deviation = F.col("later.deviation")
    prev_weight = _proximity_weight("earlier")
    next_weight = _proximity_weight("later")
    mean_deviation = F.avg(clip_deviation(F.col("visible.deviation")))
    # Linear interpolation only approximates the daily cycle across short gaps.
    interpolation_offset = (F.col("line_db") - F.col("usual_db")) * F.pow(
        prev_weight * next_weight, 3
    )
    return {
        "adjacent": clip_deviation(prev_deviation) * prev_weight
        + clip_deviation(next_deviation) * next_weight,
        "shared": F.least(prev_deviation * prev_weight, next_deviation * next_weight),
        "before": mean_deviation.over(
            site_time_window().rangeBetween(-_NEARBY_HOURS, -1)
        ),
        "after": mean_deviation.over(site_time_window().rangeBetween(1, _NEARBY_HOURS)),
        "to_line": clip_deviation(interpolation_offset),
        "to_line_if_new": F.least(interpolation_offset, F.lit(0.0))
        / F.greatest(F.size("others"), F.lit(1)),
    }


def _proximity_weight(neighbour_col: str) -> Column:
    """Return a weight that is 1 for an adjacent hour and decays exponentially with distance."""
    distance = F.abs(F.col("hour") - F.col(f"{neighbour_col}.hour"))
    return F.exp((1 - distance) / _DECAY_HOURS)
