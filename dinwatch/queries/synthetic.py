"""Synthetic test data with known anomalies, derived from the meter network's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import synthetic
from dinwatch.operators.parsing import coerce_levels
from dinwatch.queries import inputs
from dinwatch.queries.cleaning import clean_readings


def inject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject rising bursts into the clean series to test event detection."""
    return synthetic.inject_bursts(clean_readings(spark, data_dir))


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject spikes and dropouts into the feed to test the cleaning rules."""
    return synthetic.inject_faults(coerce_levels(inputs.raw(spark, data_dir)))
