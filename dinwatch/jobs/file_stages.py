"""The four pipeline stages from raw CSV to chart tables, linked only by their saved outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns, DetectorSettings
from dinwatch.functions.buckets import FixedBuckets, parse_buckets
from dinwatch.functions.times import Width, duration_to_micros
from dinwatch.jobs.raw_lines import (
    VERSION,
    count_dropped_lines,
    build_clean_grid,
    read_lines,
    rejected_lines,
)
from dinwatch.operators.audits import quality_counts
from dinwatch.operators.charts import (
    HOUR_COLUMNS,
    event_duration_peak,
    hour_day_heatmap,
    mark_events,
    select_site,
)
from dinwatch.operators.detection import detect_events
from dinwatch.operators.grid import clean_table
from dinwatch.operators.metrics import window_metrics
from dinwatch.operators.rolling import add_rolling_stats
from dinwatch.plans.actions import run_concurrently
from dinwatch.plans.lineage import staged
from dinwatch.plans.percentiles import FEW_VALUES
from dinwatch.sources.csv_files import (
    NULLABLE_TIMESTAMP,
    REQUIRED_TIMESTAMP,
    read_events_csv,
    read_series_csv,
    read_typed_csv,
    write_csv,
)
from dinwatch.sources.folders import join_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    """Counts of clean table rows and of rejected or superseded input rows."""

    n_rows: int
    n_ok: int
    n_not_ok: int
    n_rejected: int
    n_superseded: int


def clean_file(
    spark: SparkSession,
    raw_csv: str,
    clean_csv: str,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
    quarantine_csv: str | None = None,
    multiline: bool = False,
) -> CleanReport:
    """Clean a raw CSV and write it on a regular time grid, ordered by site and time.

    Extra columns pass through. Malformed lines and those without a valid time or site are rejected,
    and written to ``quarantine_csv`` if provided. For ``multiline``, see ``read_raw_csv``.
    """
    with staged(read_lines(spark, raw_csv, rules, columns, multiline)) as lines:
        if quarantine_csv:
            write_csv(rejected_lines(lines), quarantine_csv)
        clean = clean_table(build_clean_grid(lines, rules, columns), ordered=True).drop(
            VERSION
        )
        quality, dropped_counts = run_concurrently(
            spark,
            lambda: write_csv(clean, clean_csv, counts=quality_counts()),
            lambda: count_dropped_lines(lines, columns),
        )
    report = CleanReport(**quality, **dropped_counts)
    log.info("cleaned %s: %s", raw_csv, report)
    return report


def metrics_files(
    spark: SparkSession,
    clean_csv: str,
    rolling_csv: str,
    metrics_csv: str,
    window: int = 15,
    width: Width = "1h",
    columns: Columns = Columns(),
    cleaned_by: CleaningRules | None = None,
) -> None:
    """Read a clean CSV and write its rolling statistics and its metrics per ``width`` bucket.

    ``cleaned_by`` holds the rules used to clean the input. Their grid step and level bound speed
    up the computation.
    """
    step, level_bound = (
        (cleaned_by.step, cleaned_by.level_bound) if cleaned_by else (None, None)
    )
    with staged(read_series_csv(spark, clean_csv, columns)) as clean:
        rolling = add_rolling_stats(
            clean, window, columns, step, level_bound, ordered=True
        )
        run_concurrently(
            spark,
            lambda: write_csv(rolling, rolling_csv),
            lambda: save_metrics(clean, metrics_csv, width, columns, step),
        )


def detect_events_file(
    spark: SparkSession,
    rolling_csv: str,
    events_csv: str,
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
    step: Width | None = None,
) -> int:
    """Detect events in a rolling CSV, write them ordered by site and start, and return the count."""
    rolling = read_series_csv(spark, rolling_csv, columns)
    # The count forces Spark to parse every timestamp, so invalid ones fail even outside an event.
    validated = rolling.observe(Observation(), F.count(columns.time))
    n_events = save_events(
        detect_events(validated, settings, columns, step), events_csv, columns
    )
    log.info("detected %d events in %s", n_events, rolling_csv)
    return n_events


def chart_tables_files(
    spark: SparkSession,
    rolling_csv: str,
    events_csv: str,
    charts_dir: str,
    site: str = "P1",
    window: int = 15,
    columns: Columns = Columns(),
) -> None:
    """Write ``series`` and ``heatmap`` for one site, and ``scatter`` for all, to ``charts_dir``."""
    rolling = read_series_csv(spark, rolling_csv, columns)
    # The count forces Spark to parse every timestamp, so invalid ones fail regardless of site.
    rolling = rolling.observe(Observation(), F.count(columns.time))
    with (
        staged(select_chart_series(rolling, site, window, columns)) as series,
        staged(read_events_csv(spark, events_csv, columns)) as events,
    ):
        save_charts(series, events, charts_dir, site, columns)


def save_metrics(
    series: DataFrame,
    metrics_csv: str,
    width: Width,
    columns: Columns,
    step: Width | None,
) -> None:
    """Write the metrics of a typed series. A known grid step bounds each bucket's cardinality."""
    buckets = parse_buckets(width)
    is_bounded = isinstance(buckets, FixedBuckets) and step is not None
    low_cardinality = (
        True
        if is_bounded and buckets.micros <= FEW_VALUES * duration_to_micros(step)
        else None
    )
    metrics = window_metrics(series, width, columns, low_cardinality)
    write_csv(metrics, metrics_csv, [columns.site, columns.time])


def save_events(events: DataFrame, events_csv: str, columns: Columns) -> int:
    """Write events ordered by site and start time, and return the count."""
    counts = [F.count(F.lit(1)).alias("n_events")]
    return write_csv(events, events_csv, [columns.site, "start_time"], counts)[
        "n_events"
    ]


def select_chart_series(
    rolling: DataFrame, site: str, window: int, columns: Columns
) -> DataFrame:
    """Filter a rolling table to one site and select the columns used by the charts."""
    chart_cols = [columns.site, columns.time, columns.level, columns.rolling(window)[0]]
    return select_site(rolling, site, columns).select(*chart_cols)


def save_charts(
    series: DataFrame, events: DataFrame, charts_dir: str, site: str, columns: Columns
) -> None:
    """Write the three chart tables from ``select_chart_series`` output and all sites' events."""
    marked = mark_events(series, select_site(events, site, columns), columns)
    heatmap = hour_day_heatmap(series, columns)
    run_concurrently(
        series.sparkSession,
        lambda: write_csv(marked, join_path(charts_dir, "series"), [columns.time]),
        lambda: write_csv(heatmap, join_path(charts_dir, "heatmap"), ["obs_date"]),
        lambda: write_csv(
            event_duration_peak(events, columns), join_path(charts_dir, "scatter")
        ),
    )


def read_chart_table(
    spark: SparkSession,
    charts_dir: str,
    chart: str,
    window: int = 15,
    columns: Columns = Columns(),
) -> DataFrame:
    """Read the ``series``, ``heatmap`` or ``scatter`` table with typed columns."""
    level_types = dict.fromkeys([columns.level, columns.rolling(window)[0]], "double")
    time_types = dict.fromkeys(["start_time", "end_time"], NULLABLE_TIMESTAMP)
    schemas = {
        "series": {
            columns.time: REQUIRED_TIMESTAMP,
            **level_types,
            "in_event": "boolean",
            **time_types,
        },
        "heatmap": {"obs_date": "date", **dict.fromkeys(HOUR_COLUMNS, "double")},
        "scatter": {"duration_min": "bigint", columns.of_level("peak"): "double"},
    }
    return read_typed_csv(spark, join_path(charts_dir, chart), schemas[chart])
