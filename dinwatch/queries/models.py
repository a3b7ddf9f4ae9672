"""Queries that train and apply machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.learning import (
    clusters,
    forecast,
    missing_hours,
    patterns,
    sound_sources,
    spike_flags,
    unusual_days,
)
from dinwatch.operators.frozen_baseline import events_with_frozen_baseline
from dinwatch.queries import inputs
from dinwatch.sources.tables import read_table


def cluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to one of three clusters by duration and peak level."""
    return clusters.cluster_events(inputs.events(spark, data_dir))


def cluster_site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site to one of four clusters by the shape of its daily level profile."""
    return clusters.cluster_site_profiles(inputs.usable(spark, data_dir))


def forecast_hourly_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly levels for each site's last day."""
    return forecast.forecast_hourly_level(inputs.usable(spark, data_dir))


def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute levels for hours lost to outages and for a 10% holdout of measured hours."""
    return missing_hours.estimate_missing_hours(inputs.usable(spark, data_dir))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for the 24-hour profile of each site and date."""
    return unusual_days.unusual_day_scores(inputs.usable(spark, data_dir))


def classify_sound_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sound source for unclassified intervals and a 20% holdout of classified ones."""
    labels_df = read_table(spark, data_dir, "sound_labels")
    return sound_sources.classify_sound_source(
        inputs.usable(spark, data_dir), labels_df
    )


def predict_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reading in the 20% holdout is a spurious spike."""
    return spike_flags.predict_outlier_flags(inputs.usable(spark, data_dir))


def recurring_event_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events, including sustained ones, whose level profile recurs across days and sites."""
    events_df = events_with_frozen_baseline(inputs.grid(spark, data_dir))
    return patterns.recurring_event_patterns(events_df, inputs.usable(spark, data_dir))
