"""Approximate aggregations with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.operators import sketches
from dinwatch.plans.lineage import scratch_folder
from dinwatch.queries import inputs


def approx_level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, median and high level percentiles per site and month within 0.1% rank error."""
    return sketches.approx_level_percentiles(inputs.usable(spark, data_dir))


def mergeable_level_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily site summaries to Parquet, then read and merge them into district percentiles."""
    summaries_df = sketches.daily_level_summaries(inputs.usable(spark, data_dir))
    path = scratch_folder(spark, "level-summaries")
    summaries_df.write.parquet(path)
    reloaded_df = spark.read.schema(summaries_df.schema).parquet(path)
    return sketches.district_percentiles(reloaded_df, inputs.sites(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and site-minute counts in the raw readings per day and month."""
    return sketches.approx_coverage_counts(inputs.raw(spark, data_dir))
