"""Global row numbering for data that cannot be sliced by time because many rows may share a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.plans.lineage import checkpoint


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order, breaking ties arbitrarily.

    The sort distributes even exact duplicates across tasks. Its result is checkpointed to keep the
    numbers stable on task retries, and each partition is offset by the sizes of the preceding ones.
    """
    row_id = F.monotonically_increasing_id()
    sorted_df = df.withColumn("_serial", row_id).orderBy(*order_by, "_serial")
    checkpointed = checkpoint(
        sorted_df.withColumns({"_serial": row_id, "_part": F.spark_partition_id()})
    )

    # This table has one row per partition, so the global window and the broadcast stay small.
    partition_stats = checkpointed.groupBy("_part").agg(
        F.max("_serial").alias("last"), F.count("*").alias("size")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_part")) - 1
    offsets = partition_stats.select(
        "_part", (last_row_number - F.col("last")).alias("_shift")
    )
    return (
        checkpointed.join(F.broadcast(offsets), "_part")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_part", "_serial", "_shift")
    )
