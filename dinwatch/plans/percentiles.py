"""Exact, linearly interpolated percentiles for groups of any size.

Spark's ``percentile`` keeps one counter per distinct value in a group. That is ideal for levels
logged to one decimal place, but uses unbounded memory for high-cardinality values. Such groups are
ranked with a histogram instead, and only the bins that contain a target rank are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.lookups import broadcast_if_small
from dinwatch.plans.slices import unbounded_frame, cumulative_frame

FEW_VALUES = 50_000

_BINS_PER_E_FOLD = 1024


def is_low_cardinality(
    rows: DataFrame, value: Column | str, per: str | None = None
) -> bool:
    """Return whether the table, or each ``per`` group, has at most ``FEW_VALUES`` distinct values.

    This triggers a Spark job. It is cheapest on a materialized table, and a true result also holds
    for any subset of the rows.
    """
    group_cols = [per] if per else []
    counts = rows.select(*group_cols, value).distinct().groupBy(*group_cols).count()
    return counts.filter(F.col("count") > FEW_VALUES).isEmpty()


def split_by_cardinality(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` into low- and high-cardinality groups.

    The input should be materialized and have one row per group and value.
    """
    cardinalities = counts.groupBy(F.xxhash64(*keys).alias("_varied")).count()
    large_groups = broadcast_if_small(
        cardinalities.filter(F.col("count") > FEW_VALUES).select("_varied")
    )
    condition = F.xxhash64(*keys) == F.col("_varied")
    return counts.join(large_groups, condition, "left_anti"), counts.join(
        large_groups, condition, "left_semi"
    )


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    value: str,
    quantiles: Mapping[str, float],
    few_values: bool | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Group by non-null ``keys``; compute ``measures`` and a percentile for each of ``quantiles``.

    ``few_values`` indicates whether every group has at most ``FEW_VALUES`` distinct values. If it
    is omitted, an extra scan determines it. If it is false, each group's cardinality decides which
    algorithm is used. ``weight`` names a column of frequency weights.
    """
    if few_values is None:
        few_values = is_low_cardinality(rows, value)
    frequency = F.col(weight) if weight else F.lit(1)
    if few_values:
        return _percentiles_by_frequency(
            rows, keys, measures, value, quantiles, frequency
        )
    non_null_df = rows.filter(F.col(value).isNotNull())
    counts = checkpoint(
        non_null_df.groupBy(*keys, value).agg(F.sum(frequency).alias("_count"))
    )
    low_cardinality, high_cardinality = split_by_cardinality(counts, keys)
    by_frequency = _percentiles_by_frequency(
        low_cardinality, keys, [], value, quantiles, F.col("_count")
    )
    percentiles = by_frequency.union(
        _percentiles_by_rank(high_cardinality, keys, value, quantiles)
    )
    return rows.groupBy(*keys).agg(*measures).join(percentiles, list(keys), "left")


def _percentiles_by_frequency(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    value: str,
    quantiles: Mapping[str, float],
    frequency: Column,
) -> DataFrame:
    percentiles = F.percentile(value, list(quantiles.values()), frequency).alias(
        "_percentiles"
    )
    output_cols = {
        name: F.col("_percentiles")[index] for index, name in enumerate(quantiles)
    }
    return (
        rows.groupBy(*keys)
        .agg(*measures, percentiles)
        .withColumns(output_cols)
        .drop("_percentiles")
    )


def _percentiles_by_rank(
    counts: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    number = F.col(value)
    signed_log = F.signum(number) * F.log1p(F.abs(number))
    counts = counts.withColumn("_bin", F.rint(signed_log * _BINS_PER_E_FOLD))
    positions = {
        name: (F.col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    bin_window = Window.partitionBy(*keys).orderBy("_bin")
    target_bins = (
        counts.groupBy(*keys, "_bin")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_below": F.sum("_count").over(cumulative_frame(bin_window))
                - F.col("_count"),
                "_total": F.sum("_count").over(unbounded_frame(bin_window)),
            }
        )
        .filter(reduce(or_, map(_contains_rank, ranks)))
        .drop("_count")
    )
    value_window = cumulative_frame(Window.partitionBy(*keys, "_bin").orderBy(value))
    candidates = counts.join(target_bins, [*keys, "_bin"]).withColumn(
        "_below", F.col("_below") + F.sum("_count").over(value_window) - F.col("_count")
    )
    return candidates.groupBy(*keys).agg(
        *(
            _interpolate(number, position).alias(name)
            for name, position in positions.items()
        )
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_below")) & (rank < F.col("_below") + F.col("_count"))


def _interpolate(number: Column, position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), number))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), number))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
