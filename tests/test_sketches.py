"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinwatch.functions.times import MINUTE, from_micros
from dinwatch.operators.sketches import approx_coverage_counts, daily_level_summaries
from dinwatch.queries import sketches
from dinwatch.queries.cleaning import USABLE_READINGS_SQL
from tests.comparing import assert_matches_sql, assert_same, data_dir, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def index_by_key(arrow_table):
    return {
        tuple(row.values())[:2]: tuple(row.values())[2:]
        for row in arrow_table.to_pylist()
    }


def test_approx_percentiles_are_within_rank_error(spark, folder):
    sql = f"""
        SELECT site, date_trunc('month', ts)::DATE, list(laeq_db) FROM ({USABLE_READINGS_SQL})
        GROUP BY ALL"""
    exact = index_by_key(run_sql(sql, folder))
    estimated = index_by_key(sketches.approx_level_percentiles(spark, folder).toArrow())
    assert estimated.keys() == exact.keys()
    for key, (n_samples, *estimates) in estimated.items():
        levels = np.array(exact[key][0])
        assert n_samples == len(levels)
        for quantile, estimate in zip((0.1, 0.5, 0.95), estimates):
            assert estimate in levels
            assert (
                (levels < estimate).mean() - 0.01
                <= quantile
                <= (levels <= estimate).mean() + 0.01
            )


def test_merged_summaries_approximate_district_percentiles(spark, folder):
    sql = f"""
        SELECT coalesce(district, 'UNKNOWN'), date_trunc('quarter', ts)::DATE,
               count(DISTINCT (site, ts::DATE)), count(*), median(laeq_db),
               quantile_cont(laeq_db, 0.95)
        FROM ({USABLE_READINGS_SQL}) LEFT JOIN sites USING (site) GROUP BY ALL"""
    exact = {
        key: pytest.approx(values, abs=0.051)
        for key, values in index_by_key(run_sql(sql, folder)).items()
    }
    assert (
        index_by_key(sketches.mergeable_level_summaries(spark, folder).toArrow())
        == exact
    )


def generate_high_cardinality_readings(spark):
    return spark.range(200_000).select(
        (F.col("id") % 50_000).cast("string").alias("site"),
        from_micros(F.col("id") % 1009 * MINUTE).alias("ts"),
        (20 + F.col("id") * 0.00045).alias("laeq_db"),
        F.lit(60.0).alias("lamax_db"),
    )


def test_summary_histogram_size_is_bounded(spark):
    summaries_df = daily_level_summaries(
        generate_high_cardinality_readings(spark).withColumn("site", F.lit("A"))
    )
    assert [len(row.histogram) for row in summaries_df.collect()] == [901]


def test_small_coverage_counts_are_exact(spark, awkward_dir):
    sql = """
        SELECT period_kind, date_trunc(period_kind, ts)::DATE AS period_start, count(*) AS n_rows,
               count(DISTINCT site) AS approx_sites,
               count(DISTINCT (site, date_trunc('minute', ts))) AS approx_site_minutes
        FROM (SELECT *, unnest(['day', 'month']) AS period_kind FROM readings)
        WHERE site IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        sketches.approx_coverage_counts(spark, awkward_dir), sql, awkward_dir
    )


def test_large_coverage_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = generate_high_cardinality_readings(spark)
    counts_df = approx_coverage_counts(readings_df)
    for row in counts_df.collect():
        assert row[2:] == pytest.approx((200_000, 50_000, 200_000), rel=0.03)
    counts_with_duplicates_df = approx_coverage_counts(
        readings_df.union(readings_df.limit(70_000)).repartition(3)
    )
    assert_same(counts_with_duplicates_df.drop("n_rows"), counts_df.drop("n_rows"))
