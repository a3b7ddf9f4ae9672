"""Join and grouping helpers for data with skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.plans.lineage import coalesced_checkpoint

BROADCAST_BYTES = 16 * 2**20

_BYTES_PER_COLUMN = 48


def measured(lookup: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits in ``BROADCAST_BYTES``.

    ``extra_bytes`` is the size per row beyond keys and numeric columns. A larger lookup uses a
    sort-merge join. Checkpointing makes it a plain join input, which lets Spark split skewed
    partitions; Spark cannot do that for a join that reads directly from an aggregate.
    """
    lookup = coalesced_checkpoint(lookup)
    row_bytes = F.lit(_BYTES_PER_COLUMN * len(lookup.columns)) + extra_bytes
    estimated_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(lookup)
        if estimated_bytes <= BROADCAST_BYTES
        else lookup.hint("merge")
    )


def tile_counts(
    rows: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Compute ``n_tiles`` per group to keep each tile's weight roughly within ``capacity``."""
    n_tiles = F.least(F.ceil(F.sum(weight) / capacity), F.count("*"))
    return rows.groupBy(group_col).agg(
        F.greatest(n_tiles, F.lit(1)).cast("int").alias("n_tiles")
    )


def assign_tiles(
    rows: DataFrame, group_col: str, item_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Salt skewed groups by item hash, adding the group's ``n_tiles`` and the row's ``tile``."""
    skewed_groups = tile_counts(rows, group_col, weight, capacity).filter(
        F.col("n_tiles") > 1
    )
    with_counts = rows.join(measured(skewed_groups), group_col, "left").fillna(
        1, ["n_tiles"]
    )
    return with_counts.withColumn("tile", _hash_to_tile(group_col, item_col, "n_tiles"))


def pair_tiles(
    members: DataFrame,
    is_probe: Column,
    group_col: str,
    item_col: str,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Co-locate each group's probe rows with all its members in tile pairs of bounded weight.

    ``members`` is the output of ``assign_tiles``. Probes are tiled separately, and both tiles are
    replicated to each ``(group_col, tile, probe_tile)`` key, distinguished by ``probing``. Groups
    without probes produce no rows.
    """
    counts = tile_counts(members.filter(is_probe), group_col, weight, capacity)
    with_counts = members.join(
        measured(counts.toDF(group_col, "n_probe_tiles")), group_col
    )
    targets = with_counts.withColumn("probe_tile", F.explode(tile_ids("n_probe_tiles")))
    probes = (
        with_counts.filter(is_probe)
        .withColumn("probe_tile", _hash_to_tile(item_col, group_col, "n_probe_tiles"))
        .withColumn("tile", F.explode(tile_ids("n_tiles")))
    )
    return targets.withColumn("probing", F.lit(False)).unionByName(
        probes.withColumn("probing", F.lit(True))
    )


def tile_ids(count: str) -> Column:
    """Return an array of tile ids 0 to n - 1, reading n from the column named by ``count``."""
    return F.sequence(F.lit(0), F.col(count) - 1)


def _hash_to_tile(first: str, second: str, count: str) -> Column:
    return F.pmod(F.xxhash64(first, second), F.col(count)).cast("int")
