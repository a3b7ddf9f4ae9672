"""Tests for annotating a series with events, including events that cross block boundaries."""

import re

import pytest
from pyspark.sql import functions as F

from dinwatch import DetectorSettings, clean_grid
from dinwatch.operators import charts
from tests.builders import (
    QUIET,
    at,
    collect_by_site,
    make_minute_readings,
    reading,
    table,
)
from tests.test_plans import get_final_plan


@pytest.mark.parametrize("first_reach", [2, charts.FIRST_REACH])
def test_events_spanning_blocks_are_fully_annotated(
    spark, tiny_blocks, monkeypatch, first_reach
):
    monkeypatch.setattr(charts, "FIRST_REACH", first_reach)
    ramp = [51 + minute / 4 for minute in range(40)]
    starts = {f"from {start}": start for start in range(0, 140, 9)}
    levels = [*QUIET, *ramp, *QUIET]
    rows = [
        row
        for site, start in starts.items()
        for row in make_minute_readings(levels, site, start)
    ]
    grid = clean_grid(table(spark, rows, "readings"))
    result = charts.series_with_events(grid, DetectorSettings(k_sigma=0.5))

    annotations = {
        site: [tuple(row)[4:] for row in site_rows]
        for site, site_rows in collect_by_site(result).items()
    }
    no_event = [(False, None, None, None)] * len(QUIET)
    assert annotations == {
        site: no_event
        + [(True, at(start + 20), at(start + 59), ramp[-1])] * 40
        + no_event
        for site, start in starts.items()
    }
    assert len(re.findall(r"Window \[.*_high", get_final_plan(result))) == 1


def test_partition_size_is_bounded_for_sparse_readings(spark, monkeypatch):
    monkeypatch.setattr(charts, "STEPS_PER_TASK", 10_000, raising=False)
    rows = [
        reading(minute, 50, f"site {site}")
        for site in range(400)
        for minute in (0, 999)
    ]
    result = charts.series_with_events(clean_grid(table(spark, rows, "readings")))
    partition_sizes = result.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 400_000
    assert max_partition_size <= 25_000
