"""Profile late and out-of-order messages to determine how long streaming jobs should wait."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.names import alias_columns
from dinwatch.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    Width,
    seconds_between,
    bucket_start_time,
    to_micros,
    duration_to_micros,
)
from dinwatch.operators.screening import parse_readings
from dinwatch.plans.percentiles import aggregate_with_percentiles, is_low_cardinality
from dinwatch.plans.repeats import split_skewed_hours
from dinwatch.plans.slices import SLICE, preceding_frame


def arrival_delay_profile(
    readings: DataFrame, late_after: Width = "2h", columns: Columns = Columns()
) -> DataFrame:
    """Compute arrival delay statistics and out-of-order message counts for each site."""
    site = columns.site
    delay = seconds_between(columns.time, "received_at")
    low_cardinality = is_low_cardinality(readings, delay, per=site)
    deliveries = _flag_out_of_order(_prepare_deliveries(readings, columns), columns)
    delays_df = deliveries.select(site, "messages", "overtaken", delay.alias("delay"))
    counts = {
        "n_messages": F.sum("messages"),
        "n_early": _count_messages_if(F.col("delay") < 0),
        "n_late": _count_messages_if(
            F.col("delay") > duration_to_micros(late_after) / SECOND
        ),
        "n_out_of_order": _count_messages_if(F.col("overtaken")),
    }
    percentiles = {"delay_p50_s": 0.5, "delay_p99_s": 0.99}
    aggregates = [*alias_columns(counts), F.max("delay").alias("delay_max_s")]
    profile = aggregate_with_percentiles(
        delays_df,
        [site],
        aggregates,
        "delay",
        percentiles,
        low_cardinality,
        weight="messages",
    )
    return profile.select(site, *counts, *percentiles, "delay_max_s")


def _count_messages_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("messages")).otherwise(0))


def _prepare_deliveries(readings: DataFrame, columns: Columns) -> DataFrame:
    """Return the feed's rows, each with its time slice and a ``messages`` count as its weight.

    Skewed hours are sliced by minute. Within those hours, a site's messages with the same event
    time and arrival time are equivalent, so they are also pre-aggregated into one row.
    """
    keys = [columns.site, columns.time, "received_at"]
    parsed = parse_readings(readings, columns=columns)
    unskewed, skewed = split_skewed_hours(parsed, columns.site, columns.time)
    grouped = skewed.groupBy(*keys).agg(
        F.min(columns.version), F.count_distinct(columns.version)
    )
    ungrouped = unskewed.select(
        *keys, columns.version, F.lit(1).alias("messages"), SLICE
    )
    return ungrouped.union(
        grouped.withColumn(SLICE, bucket_start_time(columns.time, MINUTE))
    )


def _flag_out_of_order(deliveries: DataFrame, columns: Columns) -> DataFrame:
    """Deduplicate deliveries and flag those that arrived after one with a later event time.

    Rows are partitioned by arrival hour and event-time slice, so a backlog that arrives all at once
    does not cause skew. The newer message either arrived in an earlier hour, arrived in the same
    hour but belongs to a later slice, or is in the same partition.
    """
    site, time = columns.site, F.col(columns.time)
    partition_keys = ["_arrived", SLICE, site]
    bucketed = deliveries.withColumn("_arrived", bucket_start_time("received_at", HOUR))

    by_arrival = Window.partitionBy(site).orderBy(to_micros("_arrived"))
    earlier_arrivals = by_arrival.rangeBetween(Window.unboundedPreceding, -1)
    later_slices = preceding_frame(
        Window.partitionBy(site, "_arrived").orderBy(F.desc(SLICE))
    )
    cross_partition_bounds = (
        bucketed.groupBy(*partition_keys)
        .agg(F.max(time).alias("newest"), F.min("received_at").alias("soonest"))
        .withColumn("newest", F.max("newest").over(earlier_arrivals))
        .withColumn("soonest", F.min("soonest").over(later_slices))
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(
        "received_at", time, columns.version
    )
    is_duplicate = (
        F.lag(columns.version).over(local_window).eqNullSafe(F.col(columns.version))
    )
    running_max_time = F.greatest(
        "newest", F.max(time).over(preceding_frame(local_window))
    )
    is_out_of_order = (running_max_time > time) | (
        F.col("soonest") < F.col("received_at")
    )
    return (
        bucketed.join(
            cross_partition_bounds.hint("shuffle_hash"), partition_keys, "left"
        )
        .withColumns({"is_copy": is_duplicate, "overtaken": is_out_of_order})
        .filter(~F.col("is_copy"))
    )
