"""Tests that synthetic readings have their documented properties."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dinwatch import clean_grid, events_on_grid
from dinwatch.operators.profiles import fit_daily_cycle
from dinwatch.operators.synthetic import inject_faults, plan_bursts
from dinwatch.queries import cleaning, inputs, synthetic
from tests.builders import at, collect_by_site, table
from tests.comparing import assert_rows, assert_same, data_dir
from tests.simulator import generate_baseline_readings, synthesize_readings


@pytest.fixture
def sites(spark):
    return table(spark, [("P1",), ("P2",)], "site string")


def test_fit_recovers_daily_cycle_parameters(sites):
    baseline_df = generate_baseline_readings(sites, periods=14_400)
    for fit in fit_daily_cycle(baseline_df).collect():
        base_level = 55 if fit.site == "P1" else 52
        assert fit[1:] == pytest.approx(
            (14_400, base_level, -(18**0.5), -(18**0.5), 6, 1.5), abs=0.06
        )
    margin = F.col("lamax_db") - F.col("laeq_db")
    margin_stats = baseline_df.agg(F.min(margin), F.avg(margin), F.max(margin)).first()
    assert margin_stats == pytest.approx((2, 5, 8), abs=0.05)


def test_readings_do_not_depend_on_partitioning_or_other_sites(sites):
    all_sites_df = synthesize_readings(sites.repartition(2), periods=3000, step="30s")
    single_site_df = synthesize_readings(
        sites.filter("site = 'P2'"), periods=3000, step="30s"
    )
    assert_same(all_sites_df.filter("site = 'P2'"), single_site_df)
    assert_rows(
        single_site_df.select("ts"), [(at(period / 2),) for period in range(3000)]
    )


def test_generates_one_day_with_events_per_registered_site(spark):
    folder = data_dir("sf0.001")
    readings_df = synthesize_readings(inputs.sites(spark, folder))
    n_sites = inputs.sites(spark, folder).count()
    assert readings_df.count() == 1440 * n_sites
    assert readings_df.filter("laeq_db <> round(laeq_db, 1)").isEmpty()
    assert n_sites < events_on_grid(clean_grid(readings_df)).count() < 10 * n_sites


def test_injected_bursts_match_plan(spark, awkward_dir):
    clean_df = cleaning.clean_readings(spark, awkward_dir)
    series = collect_by_site(clean_df)
    bursts = collect_by_site(plan_bursts(clean_df), "start_time")
    level_offsets = Counter()
    for site, rows in series.items():
        assert len(bursts[site]) == (10 if site == "P1" else 7)
        for _, start, n_rows, amplitude in bursts[site]:
            end = start + timedelta(minutes=n_rows - 1)
            assert rows[0].ts <= start <= end <= rows[-1].ts
            assert (
                6 <= amplitude < 18
                and n_rows <= 7
                and (n_rows >= 2 or end == rows[-1].ts)
            )
            for i in range(n_rows):
                ramp_factor = 0.3 + 0.7 * i / max(n_rows - 1, 1)
                level_offsets[site, start + timedelta(minutes=i)] += (
                    amplitude * ramp_factor
                )
    expected = [
        (
            ts,
            site,
            *(level and level + level_offsets[site, ts] for level in (laeq, lamax)),
            *rest,
        )
        for rows in series.values()
        for ts, site, laeq, lamax, *rest in rows
    ]
    assert_rows(synthetic.inject_bursts(spark, awkward_dir), expected)


def test_injected_faults_have_expected_rates_magnitudes_and_flags(sites):
    zero_level_df = generate_baseline_readings(sites, periods=50_000).withColumns(
        {"laeq_db": F.lit(0.0), "lamax_db": F.lit(0.0)}
    )
    min_max_exprs = [
        agg_fn(column)
        for column in ("laeq_db", "lamax_db")
        for agg_fn in (F.min, F.max)
    ]
    flag_stats = (
        inject_faults(zero_level_df)
        .groupBy("quality_flag")
        .agg(F.count("*") / 1000, *min_max_exprs)
        .collect()
    )
    assert {row[0]: row[1:] for row in flag_stats} == {
        "OK": pytest.approx((98, 0, 0, 0, 0), abs=0.15),
        "OUTLIER": pytest.approx((1, 15, 30, 10, 20), abs=0.15),
        "MISSING": pytest.approx((1, None, None, None, None), abs=0.15),
    }


def test_fault_injection_preserves_other_rows_and_columns(spark, awkward_dir):
    unchanged_columns = ["reading_id", "ts", "site", "received_at"]
    faulty_df = synthetic.inject_faults(spark, awkward_dir)
    raw_df = inputs.raw(spark, awkward_dir)
    assert_same(faulty_df.select(unchanged_columns), raw_df.select(unchanged_columns))
    changed_flags_df = (
        faulty_df.dropna().exceptAll(raw_df).select("quality_flag").distinct()
    )
    assert_rows(changed_flags_df, [("OUTLIER",)])
