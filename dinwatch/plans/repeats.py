"""Deduplication by series key and time that reuses a shuffle the job already needs.

Sorting within a time slice of a series makes duplicates adjacent, so removing them needs no extra
shuffle. That only works if no slice is very large. A cheap count therefore detects skewed hours,
such as one with a message sent a billion times, and only their rows are pre-aggregated. If there
are no skewed hours, adaptive query execution prunes that branch without scanning it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.functions.times import HOUR, MINUTE, bucket_start_time
from dinwatch.plans.latest import (
    raise_duplicate_key_error,
    latest_per_key,
    assert_unique_keys,
)
from dinwatch.plans.slices import SLICE

CROWDED_ROWS = 100_000

# Skewed hours are hashed into this many buckets, which bounds the broadcast size. On a collision
# a normal hour is treated as skewed, which adds work but does not change the result.
_HOUR_HASHES = 2**22


def split_skewed_hours(
    rows: DataFrame,
    key: str,
    time: str,
    count_source: DataFrame | None = None,
    size: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into normal and skewed hours, setting each row's slice to its hour.

    ``count_source`` is an optional superset of the rows that is cheaper to count. If it is
    pre-aggregated, ``size`` is the aggregate expression that gives the underlying row count.
    """
    hourly = rows.withColumn(SLICE, bucket_start_time(time, HOUR))
    count_source = (
        hourly
        if count_source is None
        else count_source.withColumn(SLICE, bucket_start_time(time, HOUR))
    )
    hour_hash = F.xxhash64(key, SLICE)
    row_count = (F.count("*") if size is None else size).alias("count")
    skewed_hours = (
        count_source.groupBy(hour_hash.alias("_hour"))
        .agg(row_count)
        .filter(F.col("count") > CROWDED_ROWS)
    )
    buckets = skewed_hours.select(
        F.pmod("_hour", F.lit(_HOUR_HASHES)).alias("_crowded")
    )
    skewed_buckets = F.broadcast(buckets.distinct())
    condition = F.pmod(hour_hash, F.lit(_HOUR_HASHES)) == F.col("_crowded")
    return hourly.join(skewed_buckets, condition, "left_anti"), hourly.join(
        skewed_buckets, condition, "left_semi"
    )


@dataclass(frozen=True)
class DedupPolicy:
    """Keep the highest ``version`` per key and time, or fail on duplicates if it is None."""

    key: str
    time: str
    version: str | None

    def thin_out(
        self,
        rows: DataFrame,
        count_source: DataFrame | None = None,
        size: Column | None = None,
    ) -> DataFrame:
        """Deduplicate the skewed hours only. Slice those by minute and the rest by hour."""
        normal_df, skewed_df = split_skewed_hours(
            rows, self.key, self.time, count_source, size
        )
        keys = [self.time, self.key]
        if self.version:
            deduped_df = latest_per_key(skewed_df, keys, [self.version])
        else:
            deduped_df = assert_unique_keys(skewed_df, keys)
        return normal_df.union(
            deduped_df.withColumn(SLICE, bucket_start_time(self.time, MINUTE))
        )

    def window(
        self, partition_cols: Sequence[str], *order_by: Column | str
    ) -> WindowSpec:
        """Return a window sorted by ``order_by``, with the highest version last among duplicates."""
        version_cols = [self.version] if self.version else []
        return Window.partitionBy(*partition_cols).orderBy(*order_by, *version_cols)

    def counts(self, sort_key: Column, next_sort_key: Column, time: Column) -> Column:
        """Return whether to keep a row, given its sort key and that of the next row."""
        on_duplicate = (
            raise_duplicate_key_error(F.col(self.key), time)
            if self.version is None
            else F.lit(False)
        )
        return F.when(sort_key == next_sort_key, on_duplicate).otherwise(True)

    def drop(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        order_by: str,
        time: Column,
    ) -> DataFrame:
        """Deduplicate the output of ``thin_out``. Duplicates must share a window partition."""
        with_next = rows.withColumn(
            "_next", F.lead(order_by).over(self.window(partition_cols, order_by))
        )
        return with_next.filter(
            self.counts(F.col(order_by), F.col("_next"), time)
        ).drop("_next")

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Return the deduplicated rows with their slice column, partitioned and sorted by slice."""
        return self.drop(
            self.thin_out(rows), [SLICE, self.key], self.time, F.col(self.time)
        )
