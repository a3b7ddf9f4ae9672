"""Deduplication by key, uniqueness checks and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.names import column, alias_columns


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], **overrides: Column
) -> DataFrame:
    """Return the row with the highest version for each key, preserving column order.

    Using an aggregate rather than a window combines duplicates before the shuffle, so a hot key
    never sends all its rows to one task. Each column has its own ``max_by``, which lets Spark prune
    the unused ones. Rows that tie on ``version_cols`` must be exact duplicates, and a single
    version column must not be null. ``overrides`` are aggregates over all rows of a key that
    replace or add columns.
    """
    version = (
        column(version_cols[0])
        if len(version_cols) == 1
        else F.struct(*map(column, version_cols))
    )
    aggregates = {
        name: F.max_by(column(name), version) for name in df.columns if name not in keys
    }
    aggregates.update(overrides)
    latest = df.groupBy(*map(column, keys)).agg(*alias_columns(aggregates))
    return latest.select(*map(column, dict.fromkeys([*df.columns, *overrides])))


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, adding a check that fails at execution time on a duplicate key."""
    versioned = df.withColumn("_copies", F.lit(1))
    counted = latest_per_key(versioned, keys, ["_copies"], _copies=F.count("*"))
    # Apply the check as a filter so that column pruning cannot remove it.
    check = F.when(
        F.col("_copies") > 1, raise_duplicate_key_error(*map(column, keys))
    ).otherwise(True)
    return counted.filter(check).drop("_copies")


def raise_duplicate_key_error(*key_cols: Column) -> Column:
    """Return an expression that fails the job and reports the duplicate key."""
    key_text = F.concat_ws(", ", *(key_col.cast("string") for key_col in key_cols))
    return F.raise_error(F.concat(F.lit("repeated reading: "), key_text))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group sends at most ``limit`` rows
    from each partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)
