"""Tests for the plan-building utilities and the physical plans of queries."""

import random
import re
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinwatch import (
    CleaningRules,
    Columns,
    add_rolling_stats,
    clean_grid,
    clean_readings,
)
from dinwatch.functions.times import MINUTE, SECOND, from_micros
from dinwatch.operators import arrivals
from dinwatch.operators.screening import current_readings
from dinwatch.plans import repeats
from dinwatch.plans.actions import run_concurrently
from dinwatch.plans.blocks import BLOCK_SIZE
from dinwatch.plans.components import connected_components
from dinwatch.plans.intervals import explode_range
from dinwatch.plans.lineage import (
    coalesced_checkpoint,
    scratch_folder,
    get_checkpoint_dir,
    staged,
)
from dinwatch.plans.lookups import broadcast_if_small, join_lookup
from dinwatch.plans.numbering import with_row_numbers
from dinwatch.plans.percentiles import (
    aggregate_with_percentiles,
    is_low_cardinality,
    split_by_cardinality,
)
from dinwatch.plans.slices import SLICE
from dinwatch.queries import inputs
from dinwatch.queries.catalog import all_queries
from dinwatch.session import session_settings
from tests.builders import reading, table
from tests.comparing import assert_rows, assert_same, data_dir


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("few_values", [True, False])
def test_percentiles_are_exact(spark, tiny_blocks, few_values):
    rng = random.Random(4)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 9) for _ in range(3000)],
        "narrow": [55 + rng.random() * 1e-4 for _ in range(500)],
        "repeats": [rng.choice([-0.0, 0.0, 1.5, 7.0]) for _ in range(41)],
        "one": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = table(spark, [*rows, ("none", None)], "key string, value double")
    result = aggregate_with_percentiles(
        df, ["key"], [F.count("value")], "value", quantiles, few_values
    )
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_rows(result, [*expected, ("none", 0, None, None, None, None)])


def test_detects_low_cardinality(spark):
    assert is_low_cardinality(spark.range(200_000), F.col("id") % 901)
    assert not is_low_cardinality(spark.range(200_000), "id")


def test_split_by_cardinality_isolates_unrounded_meter(spark, tiny_blocks):
    rows = [("unrounded", n / 7) for n in range(51)] + [
        ("plain", n / 10) for n in range(50)
    ]
    splits = split_by_cardinality(
        table(spark, rows, "site string, level double"), ["site"]
    )
    for split_df, expected in zip(splits, [("plain", 50), ("unrounded", 51)]):
        assert_rows(split_df.groupBy("site").count(), [expected])


def test_one_second_meter_shuffles_only_grid_aligned_readings(spark):
    raw_df = spark.range(86_400).select(
        F.lit("fast").alias("site"),
        from_micros(F.col("id") * SECOND + 7).alias("ts"),
        F.col("id").alias("reading_id"),
        (F.col("id") % 7 + 50.0).alias("laeq_db"),
        F.lit(70.0).alias("lamax_db"),
    )
    assert clean_grid(raw_df).readings.count() == 1440
    assert_same(
        clean_readings(raw_df), clean_readings(raw_df.where("reading_id % 60 = 0"))
    )
    with_duplicate_df = raw_df.union(raw_df.where("reading_id = 1"))
    with pytest.raises(Exception, match="repeated reading"):
        clean_readings(with_duplicate_df, CleaningRules(strict=True)).collect()


def test_all_skewed_hours_are_split_regardless_of_count(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(repeats, "_HOUR_HASHES", 3)
    df = spark.range(36_000).select(F.lit("A"), from_micros(F.col("id") * SECOND))
    unskewed_df, skewed_df = repeats.split_skewed_hours(
        df.toDF("site", "ts"), "site", "ts"
    )
    assert (unskewed_df.count(), skewed_df.count()) == (0, 36_000)


def test_dense_arrival_hour_is_sliced_by_minute(spark, tiny_blocks):
    rows = [reading(second / 60, 50, delay=90 - second / 60) for second in range(3600)]
    slice_sizes_df = (
        arrivals._prepare_deliveries(table(spark, rows, "readings"), Columns())
        .groupBy(SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] == 60


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(400, 401 + leaf) for leaf in range(50)]
        + [(901, 900)]
    )
    components_df = connected_components(table(spark, edges, "a int, b int"))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        summary_df.drop("component"), [(0, 300, 301), (400, 450, 51), (900, 901, 2)]
    )


def test_connected_components_plan_does_not_grow_with_iterations(spark):
    chain_df = spark.range(60).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    components_df = connected_components(chain_df)
    plan = components_df._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes().bit_length() < 64
    assert "Join" not in plan.toString()
    assert_rows(components_df.groupBy("component").count().drop("component"), [(61,)])


@pytest.mark.parametrize("broadcast_edges", [0, 20])
def test_shuffled_components_are_readable_after_scratch_cleanup(
    spark, monkeypatch, tmp_path, broadcast_edges
):
    monkeypatch.setattr("dinwatch.plans.components.BROADCAST_EDGES", broadcast_edges)
    monkeypatch.setattr(
        "dinwatch.plans.lineage.scratch_folder",
        lambda *_: str(tmp_path / uuid.uuid4().hex),
    )
    edges_df = table(spark, [(node, node + 2) for node in range(40)], "a int, b int")
    components_df = connected_components(edges_df)
    assert list(tmp_path.iterdir()) == []
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(summary_df.drop("component"), [(0, 40, 21), (1, 41, 21)])


def test_long_range_is_exploded_without_gaps(spark):
    exploded_df = explode_range(spark.range(1), F.lit(-5), F.lit(30_000), 3, "value")
    assert_rows(
        exploded_df.select("value"), [(value,) for value in range(-5, 30_001, 3)]
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark):
    df = table(
        spark,
        [(["A", "A", "B", None][row % 4], row) for row in range(200)],
        "site string, row int",
    )
    lookup_df = table(spark, [("A", 1.0), ("C", 2.0)], "site string, limit double")
    broadcast_df, salted_df = (
        join_lookup(df, lookup_df, "site", "row", max_bytes) for max_bytes in (1000, 10)
    )
    assert "BroadcastHashJoin" in get_final_plan(
        broadcast_df
    ) and "Broadcast" not in get_final_plan(salted_df)
    assert_same(salted_df, df.join(lookup_df, "site", "left"))


def test_staged_table_cleanup_preserves_sibling_directories(spark):
    sibling_dir = Path(scratch_folder(spark, "kept").removeprefix("file:"))
    sibling_dir.mkdir(parents=True)
    with staged(spark.range(5)) as staged_df:
        part_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.count() == 5
        assert part_file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert sibling_dir.exists() and not part_file.parent.exists()


def test_small_checkpoint_is_coalesced(spark):
    checkpointed_df = coalesced_checkpoint(spark.range(100, numPartitions=40))
    assert (
        checkpointed_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )
    assert checkpointed_df.count() == 100


def test_group_sizes_are_bounded_for_duplicate_and_dense_readings(spark):
    row_id = F.col("id")
    micros_by_site = {
        "copies": F.lit(0),
        "dense": row_id * 20_000,
        "long": row_id * MINUTE,
    }
    site_dfs = [
        spark.range(150_000).select(
            F.lit(site).alias("site"),
            from_micros(micros).alias("ts"),
            row_id.alias("reading_id"),
        )
        for site, micros in micros_by_site.items()
    ]
    raw_df = (
        site_dfs[0]
        .union(site_dfs[1])
        .union(site_dfs[2])
        .withColumns({"laeq_db": F.lit(50.0), "lamax_db": F.lit(55.0)})
    )
    grid = clean_grid(raw_df)
    blocks = grid.present(before=14)
    assert grid.readings.where("site = 'copies'").select("reading_id").collect() == [
        (149_999,)
    ]
    assert (
        blocks.rows.groupBy(*blocks.group).count().agg(F.max("count")).first()[0]
        == BLOCK_SIZE + 14
    )
    slice_sizes_df = (
        current_readings(raw_df, sliced=True).groupBy("site", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count"), F.sum("count")).first() == (3000, 300_001)


@pytest.mark.parametrize(
    ("name", "exchanges", "sorts"),
    [
        ("clean_readings", 1, 1),
        ("order_series", 1, 1),
        ("rolling_stats", 1, 2),
        ("window_metrics", 2, 1),
        ("detect_events", 2, 1),
    ],
)
def test_core_queries_shuffle_readings_once_and_stay_in_jvm(
    spark, name, exchanges, sorts
):
    plan = get_final_plan(all_queries()[name].run(spark, data_dir("sf0.001")))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*laeq_db", plan)) == 1
    assert "received_at" not in plan
    # One exchange shuffles the readings. The grid's block list either shares it or adds another.
    assert len(re.findall(r"Exchange \w+partitioning\([^)]*_block", plan)) == exchanges
    # Only a window frame over gap-fill rows needs a second sort, after those rows are generated.
    assert len(re.findall(r"Sort \[_block", plan)) == sorts
    assert not re.search(r"windowspecdefinition\(site#\d+, (ts|_tick)", plan)


def test_site_filter_is_pushed_down_to_scan(spark):
    plan = get_final_plan(all_queries()["select_site"].run(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        re.search(r"DataFilters: \[[^\]]*site#\d+ = P1", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["smoothed_baseline", "label_runs", "series_with_events"]
)
def test_second_pass_reuses_shuffle(spark, name):
    plan = get_final_plan(all_queries()[name].run(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*laeq_db", plan)) == 1


@pytest.mark.parametrize("step", [None, "1min"])
def test_ordered_results_are_sorted_across_partitions(
    spark, awkward_dir, tiny_blocks, step
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        clean_df = clean_readings(
            inputs.raw(spark, awkward_dir).where("site <> 'slow'"), ordered=True
        )
        rolling_df = add_rolling_stats(clean_df.repartition(3), step=step, ordered=True)
        for result in (clean_df, rolling_df):
            rows = result.select("site", "ts", F.spark_partition_id()).toArrow()
            assert len(rows[2].unique()) > 1
            assert rows == rows.sort_by([("site", "ascending"), ("ts", "ascending")])


def test_computed_table_is_broadcast_only_if_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_bytes, is_broadcast in ((10_000, True), (100, False)):
            joined_df = spark.range(500).join(
                broadcast_if_small(spark.range(50), max_bytes), "id"
            )
            assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast


def test_concurrent_actions_all_finish_before_error_is_raised(spark, tmp_path):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: spark.range(3).write.csv(str(tmp_path / "a"))
        )
    assert (tmp_path / "a" / "_SUCCESS").exists()


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).select(F.least("id", F.lit(1000)).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_numbers(skewed_df, ["value"], "number")
    assert_rows(numbered_df, [(min(number, 1000), number) for number in range(9000)])
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2500
