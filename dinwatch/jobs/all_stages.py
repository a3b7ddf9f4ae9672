"""End-to-end pipeline from a raw CSV to all output tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns, DetectorSettings
from dinwatch.functions.levels import OK
from dinwatch.functions.names import alias_columns
from dinwatch.jobs.file_stages import (
    chart_tables_files,
    select_chart_series,
    detect_events_file,
    metrics_files,
    save_charts,
    save_events,
    save_metrics,
)
from dinwatch.jobs.raw_lines import (
    VERSION,
    count_dropped_lines,
    build_clean_grid,
    read_lines,
    rejected_lines,
)
from dinwatch.operators.audits import quality_counts
from dinwatch.operators.detection import detect_events
from dinwatch.operators.grid import Grid
from dinwatch.operators.rolling import clean_rolling_table
from dinwatch.plans.actions import run_concurrently
from dinwatch.plans.lineage import cached, checkpoint, staged
from dinwatch.sources.csv_files import read_events_csv, read_saved_csv, write_csv
from dinwatch.sources.folders import join_path, is_complete

log = logging.getLogger(__name__)

STAGES = ("clean", "metrics", "events", "charts")


@dataclass(frozen=True)
class OutputPaths:
    """Output table paths for a pipeline run."""

    clean: str
    rolling: str
    metrics: str
    events: str
    charts: str
    quarantine: str

    @classmethod
    def under(cls, output_dir: str) -> OutputPaths:
        """Return the standard table paths under ``output_dir``."""
        names = ("clean", "rolling", "hourly_metrics", "events", "charts", "quarantine")
        return cls(*(join_path(output_dir, name) for name in names))


@dataclass(frozen=True)
class RunReport:
    """Counts of clean rows, events and dropped raw lines for a pipeline run.

    The dropped line counts are None if the run starts after the clean stage.
    """

    n_rows: int
    n_ok: int
    n_not_ok: int
    n_events: int
    n_rejected: int | None = None
    n_superseded: int | None = None


def run_all_stages(
    spark: SparkSession,
    raw_csv: str,
    output_dir: str,
    chart_site: str = "P1",
    rules: CleaningRules = CleaningRules(),
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
    start_at: str = "clean",
    multiline: bool = False,
) -> RunReport:
    """Write the clean, rolling, hourly metrics, events, chart and quarantine tables.

    ``start_at`` is the first of ``STAGES`` to run; the outputs of earlier stages must be complete.
    ``chart_site`` filters only the series and heatmap tables. For ``multiline``, see
    ``read_raw_csv``.
    """
    run = _PipelineRun(
        spark, OutputPaths.under(output_dir), chart_site, rules, settings, columns
    )
    stages = _resolve_stages(start_at, spark, run.saved)
    report = (
        run.from_raw(raw_csv, multiline)
        if "clean" in stages
        else run.from_saved(stages)
    )
    log.info("saved all tables under %s: %s", output_dir, report)
    return report


@dataclass(frozen=True)
class _PipelineRun:
    spark: SparkSession
    saved: OutputPaths
    chart_site: str
    rules: CleaningRules
    settings: DetectorSettings
    columns: Columns

    def from_raw(self, raw_csv: str, multiline: bool) -> RunReport:
        """Run all stages, parsing the raw CSV once and reusing one typed rolling table."""
        parsed = read_lines(self.spark, raw_csv, self.rules, self.columns, multiline)
        with staged(parsed, split_by="reject_reason") as lines:
            output_counts, dropped_counts, _ = run_concurrently(
                self.spark,
                lambda: self._save_tables(
                    build_clean_grid(lines, self.rules, self.columns)
                ),
                lambda: count_dropped_lines(lines, self.columns),
                lambda: write_csv(rejected_lines(lines), self.saved.quarantine),
            )
        return RunReport(**output_counts, **dropped_counts)

    def from_saved(self, stages: tuple[str, ...]) -> RunReport:
        """Resume the pipeline, with each stage reading the saved outputs of upstream stages."""
        spark = self.spark
        outputs = self.saved
        columns = self.columns
        window = self.settings.window
        if "metrics" in stages:
            paths = (outputs.clean, outputs.rolling, outputs.metrics)
            metrics_files(spark, *paths, window, columns=columns, cleaned_by=self.rules)
        if "events" in stages:
            paths = (outputs.rolling, outputs.events)
            n_events = detect_events_file(
                spark, *paths, self.settings, columns, self.rules.step
            )
        else:
            n_events = read_events_csv(spark, outputs.events, columns).count()
        paths = (outputs.rolling, outputs.events, outputs.charts)
        chart_tables_files(spark, *paths, self.chart_site, window, columns)
        quality = read_saved_csv(spark, outputs.clean).agg(*quality_counts()).first()
        return RunReport(**quality.asDict(), n_events=n_events)

    def _save_tables(self, grid: Grid) -> dict[str, int]:
        outputs = self.saved
        columns = self.columns
        window = self.settings.window
        with cached(clean_rolling_table(grid, window).drop(VERSION)) as rolling:
            clean = rolling.drop(*columns.rolling(window))
            # Materialize the cache with one write first, or each concurrent job would compute it.
            quality = write_csv(clean, outputs.clean, counts=quality_counts())
            n_events, *_ = run_concurrently(
                self.spark,
                lambda: self._save_events_and_charts(rolling),
                lambda: write_csv(rolling, outputs.rolling),
                lambda: save_metrics(
                    rolling, outputs.metrics, "1h", columns, self.rules.step
                ),
            )
        return {**quality, "n_events": n_events}

    def _save_events_and_charts(self, rolling: DataFrame) -> int:
        outputs = self.saved
        site = self.chart_site
        columns = self.columns
        events = checkpoint(
            detect_events(rolling, self.settings, columns, self.rules.step)
        )
        series = select_chart_series(rolling, site, self.settings.window, columns)
        n_events, _ = run_concurrently(
            self.spark,
            lambda: save_events(events, outputs.events, columns),
            lambda: save_charts(series, events, outputs.charts, site, columns),
        )
        return n_events


def site_report(
    spark: SparkSession, output_dir: str, window: int = 15, columns: Columns = Columns()
) -> DataFrame:
    """Return per-site totals and maximum levels from a run's output tables."""
    outputs = OutputPaths.under(output_dir)
    p95 = columns.of_level("p95")
    peak = columns.of_level("peak")
    one = F.lit(1)
    # Row-level expressions for each table, aggregated below with sum or max.
    measures = {
        outputs.clean: {"n_rows": one, "n_ok": F.when(F.col("data_quality") == OK, 1)},
        outputs.rolling: {
            "n_rolling": F.when(F.col(columns.rolling(window)[0]).isNotNull(), 1)
        },
        outputs.metrics: {"n_hours": one, f"max_{p95}": F.col(p95).cast("double")},
        outputs.events: {
            "n_events": one,
            "event_minutes": F.col("duration_min").cast("bigint"),
            f"max_{peak}": F.col(peak).cast("double"),
        },
        join_path(outputs.charts, "series"): {"n_series_rows": one},
        join_path(outputs.charts, "heatmap"): {"n_heatmap_rows": one},
    }

    def read_measures(path: str) -> DataFrame:
        return read_saved_csv(spark, path).select(
            columns.site, *alias_columns(measures[path])
        )

    def aggregate(name: str) -> Column:
        return (
            F.max(name) if name.startswith("max_") else F.zeroifnull(F.sum(name))
        ).alias(name)

    tables = run_concurrently(
        spark, *(partial(read_measures, path) for path in measures)
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.groupBy(columns.site).agg(
        *(aggregate(name) for exprs in measures.values() for name in exprs)
    )


def _resolve_stages(
    start_at: str, spark: SparkSession, outputs: OutputPaths
) -> tuple[str, ...]:
    """Return the stages to run, after checking that all upstream outputs are complete."""
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {STAGES}, not {start_at!r}")
    start_idx = STAGES.index(start_at)
    for paths in (
        [outputs.clean],
        [outputs.rolling, outputs.metrics],
        [outputs.events],
    )[:start_idx]:
        if incomplete := [path for path in paths if not is_complete(spark, path)]:
            raise FileNotFoundError(
                f"cannot start at {start_at}: {incomplete} is not complete"
            )
    return STAGES[start_idx:]
