"""Day-ahead forecasts of each site's hourly sound level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.levels import clamp, array_median
from dinwatch.functions.times import date_of
from dinwatch.learning.linear import fit_linear, with_features
from dinwatch.learning.site_hours import (
    site_time_window,
    same_hour_window,
    aggregate_site_hours,
    clip_deviation,
)
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.slices import unbounded_frame

_HOLDOUT_HOURS = 24
_MIN_EVAL_SPAN_HOURS = 47
_HISTORY_DAYS = 28
_SATURDAY = 5


def forecast_hourly_level(
    readings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Hold out and forecast the last 24 hours of each site with at least two days of history.

    A regression fitted on the training hours of all sites predicts the deviation from the typical
    level, using the adjacent hours, the previous day's deviation and the change in day type.
    ``baseline_db``, the mean of the site's training hours, is included for comparison.
    """
    features = _features()
    hourly_df = _with_baseline_levels(
        _hold_out_last_day(aggregate_site_hours(readings))
    )
    hourly_df = checkpoint(with_features(hourly_df, features))

    deviation = clip_deviation(F.col("known_db") - F.col("usual_db"))
    correction = fit_linear(
        hourly_df.filter(deviation.isNotNull()), list(features), deviation
    )
    forecast = clamp(
        F.coalesce("usual_db", "baseline_db") + correction, *rules.ranges[0]
    )
    holdout_df = hourly_df.filter(F.col("known_db").isNull())
    return holdout_df.select(
        "site", "ts", "actual_db", "baseline_db", forecast.alias("forecast_db")
    )


def _hold_out_last_day(hourly_df: DataFrame) -> DataFrame:
    """Add ``known_db``, the only level available to the model. It is null for holdout hours."""
    first_hour = F.min("hour").over(unbounded_frame(site_time_window()))
    last_hour = F.max("hour").over(unbounded_frame(site_time_window()))
    has_enough_history = last_hour - first_hour >= _MIN_EVAL_SPAN_HOURS
    is_holdout = has_enough_history & (last_hour - F.col("hour") < _HOLDOUT_HOURS)
    return hourly_df.withColumn("known_db", F.when(~is_holdout, F.col("actual_db")))


def _with_baseline_levels(hourly_df: DataFrame) -> DataFrame:
    history_window = same_hour_window(-_HISTORY_DAYS, -1)
    mean_level_cols = {
        "baseline_db": F.avg("known_db").over(unbounded_frame(site_time_window())),
        "smooth_db": F.avg("known_db").over(site_time_window().rangeBetween(-1, 1)),
    }
    history_cols = {
        "usual_db": array_median(F.collect_list("known_db").over(history_window)),
        "usual_smooth_db": array_median(
            F.collect_list("smooth_db").over(history_window)
        ),
        "usual_weekend": F.avg(_is_weekend()).over(history_window),
    }
    return hourly_df.withColumns(mean_level_cols).withColumns(history_cols)


def _features() -> dict[str, Column]:
    """Return predictors of the deviation from the typical level, all available a day ahead."""
    known_level = F.col("known_db")
    typical_level = F.col("usual_db")
    previous_day_window = site_time_window().rangeBetween(-47, -24)
    smoothing_residual = typical_level - F.col("usual_smooth_db")
    return {
        "bump": smoothing_residual,
        "steady_bump": clamp(smoothing_residual, -1.0, 1.0),
        "swing": typical_level - F.avg(known_level).over(previous_day_window),
        "drift": F.avg(clip_deviation(known_level - typical_level)).over(
            previous_day_window
        ),
        "day_type": _is_weekend() - F.col("usual_weekend"),
    }


def _is_weekend() -> Column:
    return (F.weekday(date_of("ts")) >= _SATURDAY).cast("double")
