"""Test size-based broadcasting of lookup tables and tiling of skewed groups."""

import pytest
from pyspark.sql import functions as F

from dinwatch.llm.joins import assign_tiles, measured, pair_tiles


@pytest.mark.parametrize(("extra_bytes", "is_broadcast"), [(0, True), (10**6, False)])
def test_broadcasts_only_small_lookup_tables(spark, extra_bytes, is_broadcast):
    joined = spark.range(500).join(measured(spark.range(50), extra_bytes), "id", "left")
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_tiling_yields_each_probe_member_pair_once_in_bounded_cells(spark):
    # Group 1 has 900 members and 90 probes, group 0 has 99 and 10, and group 2 has no probes.
    group = F.when(F.col("id") == 999, 2).when(F.col("id") >= 99, 1).otherwise(0)
    tiling_args = ("group", "id", F.lit(1), 50)
    members = assign_tiles(spark.range(1000).withColumn("group", group), *tiling_args)
    cells = (
        pair_tiles(members, F.col("id") % 10 == 8, *tiling_args).toArrow().to_pandas()
    )
    cell_keys = ["group", "tile", "probe_tile"]
    pairs = cells[cells.probing].merge(cells[~cells.probing], on=cell_keys)
    assert (
        len(pairs) == len(pairs.drop_duplicates(["id_x", "id_y"])) == 90 * 900 + 10 * 99
    )
    assert cells.groupby(cell_keys).size().max() < 3 * 50
