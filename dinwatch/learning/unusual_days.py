"""Anomaly scores for each site's daily 24-hour level profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.levels import round_for_comparison, array_median
from dinwatch.functions.times import date_of
from dinwatch.learning.site_hours import levels_on_other_dates, aggregate_site_hours
from dinwatch.plans.lineage import checkpoint

_NEARBY_DAYS = 28
_MIN_COVERAGE_HOURS = 20
_NETWORK_PRIOR_DAYS = 0.5
# The prior standard deviation for sites with little history, and the prior's weight in hours.
_PRIOR_SCATTER_DB = 1.5
_PRIOR_HOURS = 24
# Converts a median absolute deviation to a standard deviation for normally distributed data.
_MAD_TO_STD = 1.4826


def unusual_day_scores(
    readings: DataFrame, min_hours: int = 6, score_threshold: float = 2.5
) -> DataFrame:
    """Score each site and date by how far its 24-hour profile deviates from the site's typical day.

    Each hour is compared with the same hour on other dates within four weeks. If the site has none,
    the fallback is the network-wide profile shifted to the site's level. The day's median
    difference, ``offset_db``, is subtracted so that a uniformly louder day is not an anomaly.
    ``score`` is the RMS of the residuals in units of the site's robust standard deviation: about 1
    on a normal day, and 0 for a day with a single hour, which has no profile.

    ``confidence`` ranges from 0 for a single hour to 1 for a full day in which every hour has
    history. ``n_compared`` counts the hours with history. ``verdict`` is ``unknown`` for days with
    fewer than ``min_hours`` hours, and otherwise ``normal`` or ``unusual``.
    """
    residual = F.col("shape_db")
    n_hours = F.col("n_hours")
    ranking_key = F.struct(round_for_comparison(F.abs(residual)), -F.col("hour"))
    confidence = (n_hours - 1) / 23 * (1 + F.col("n_compared") / n_hours) / 2
    verdict = F.when(n_hours < min_hours, "unknown").when(
        F.col("score") > score_threshold, "unusual"
    )
    hourly_df = checkpoint(
        aggregate_site_hours(readings).withColumn("obs_date", date_of("ts"))
    )
    return (
        _with_shape_residual(_with_network_shape(hourly_df).repartition("site"))
        .withColumn("surprise", _anomaly_score())
        .groupBy("site", "obs_date")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(F.size("others") > 0).alias("n_compared"),
            F.max("offset_db").alias("offset_db"),
            F.sqrt(F.avg(F.col("surprise") ** 2)).alias("score"),
            F.max_by(F.hour("ts"), ranking_key).alias("strangest_hour"),
            F.max_by(residual, ranking_key).alias("strangest_db"),
        )
        .withColumns({"confidence": confidence, "verdict": verdict.otherwise("normal")})
    )


def _with_network_shape(hourly_df: DataFrame) -> DataFrame:
    """Add ``network_db``, each hour of the day's mean offset from the daily mean on well-covered days."""
    day_window = Window.partitionBy("site", "obs_date")
    is_covered = F.count("*").over(day_window) >= _MIN_COVERAGE_HOURS
    above_mean = F.when(
        is_covered, F.col("actual_db") - F.avg("actual_db").over(day_window)
    )
    hour_of_day_df = hourly_df.withColumn("hour_of_day", F.hour("ts"))
    network_profile = (
        hour_of_day_df.withColumn("above_mean", above_mean)
        .groupBy("hour_of_day")
        .agg(
            round_for_comparison(F.zeroifnull(F.avg("above_mean"))).alias("network_db")
        )
    )
    return hour_of_day_df.join(F.broadcast(network_profile), "hour_of_day")


def _with_shape_residual(hourly_df: DataFrame) -> DataFrame:
    """Add ``shape_db``, each hour's deviation from its typical level minus the daily offset."""
    day_window = Window.partitionBy("site", "obs_date")
    actual = F.col("actual_db")
    network_offset = F.col("network_db")
    fallback_level = network_offset + F.median(actual - network_offset).over(
        Window.partitionBy("site")
    )
    return (
        hourly_df.withColumn("others", levels_on_other_dates("actual_db", _NEARBY_DAYS))
        .withColumn(
            "difference",
            actual - F.coalesce(array_median(F.col("others")), fallback_level),
        )
        .withColumn("offset_db", F.median("difference").over(day_window))
        .withColumn("shape_db", F.col("difference") - F.col("offset_db"))
    )


def _anomaly_score() -> Column:
    """Return the magnitude of ``shape_db`` in units of the site's robust standard deviation."""
    site_window = Window.partitionBy("site")
    # A median over few dates has high variance, which inflates the residuals.
    n_dates = F.greatest(F.size("others"), F.lit(_NETWORK_PRIOR_DAYS))
    adjusted_residual = F.abs("shape_db") / F.sqrt(1 + 1 / n_dates)
    history_residual = F.when(F.size("others") > 0, adjusted_residual)
    n_hours = F.count(history_residual).over(site_window)
    site_std = F.zeroifnull(F.median(history_residual).over(site_window)) * _MAD_TO_STD
    site_weight = n_hours / (n_hours + _PRIOR_HOURS)
    return adjusted_residual / (
        site_std * site_weight + _PRIOR_SCATTER_DB * (1 - site_weight)
    )
