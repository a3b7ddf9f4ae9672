"""The streaming feed of readings: a directory that receives Parquet files in ``received_at`` order.

Time advances with the data, never with the wall clock. A heartbeat can be sent to a finished or
idle feed to finalize any results that are waiting for later readings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import Width, micros_between, duration_to_micros
from dinwatch.operators.parsing import coerce_levels
from dinwatch.operators.screening import apply_level_rules
from dinwatch.sources.tables import SCHEMAS, empty_table

MAX_DELAY = "2h"
REJECTED_ARRIVAL_SCHEMA = SCHEMAS["readings"] + ", reject_reason string"


def read_feed(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the readings from a directory, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS["readings"])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        str(input_dir)
    )


def create_heartbeat(spark: SparkSession, now: datetime) -> DataFrame:
    """Create a feed row with a null site to signal that all data before ``now`` has arrived."""
    timestamp = F.lit(now.isoformat()).cast("timestamp_ntz")
    heartbeat_df = spark.range(-1, 0, numPartitions=1).select(
        F.col("id").alias("reading_id"),
        timestamp.alias("ts"),
        timestamp.alias("received_at"),
    )
    return empty_table(spark, SCHEMAS["readings"]).unionByName(
        heartbeat_df, allowMissingColumns=True
    )


def arrival_reject_reason(max_delay: Width = MAX_DELAY) -> Column:
    """Return ``TOO_EARLY`` or ``TOO_LATE`` unless a row arrived within ``max_delay`` after ``ts``."""
    is_late = micros_between("ts", "received_at") > duration_to_micros(max_delay)
    return F.when(F.col("received_at") < F.col("ts"), "TOO_EARLY").when(
        is_late, "TOO_LATE"
    )


def get_rejected_arrivals(feed: DataFrame, reject_reason: Column) -> DataFrame:
    """Return the rows that arrived too early or too late, with their ``reject_reason``."""
    return feed.filter(reject_reason.isNotNull()).withColumn(
        "reject_reason", reject_reason
    )


def get_on_time_rows(
    feed: DataFrame, reject_reason: Column, rules: CleaningRules
) -> DataFrame:
    """Return on-time rows with a timestamp, including heartbeats, with the level rules applied."""
    on_time_df = feed.filter(F.col("ts").isNotNull() & reject_reason.isNull())
    return apply_level_rules(coerce_levels(on_time_df), rules)
