"""Sound-level time series on Spark: cleaning, rolling statistics, metrics and event detection."""

from dinwatch.config import METER_COLUMNS, CleaningRules, Columns, DetectorSettings
from dinwatch.jobs.all_stages import run_all_stages
from dinwatch.operators.charts import event_duration_peak, hour_day_heatmap, mark_events
from dinwatch.operators.detection import detect_events, events_on_grid
from dinwatch.operators.grid import clean_grid, clean_readings
from dinwatch.operators.metrics import grid_metrics, window_metrics
from dinwatch.operators.rolling import add_rolling_stats
from dinwatch.session import build_session
from dinwatch.sources.csv_files import (
    read_events_csv,
    read_raw_csv,
    read_series_csv,
    write_csv,
)

__all__ = [
    "METER_COLUMNS",
    "CleaningRules",
    "Columns",
    "DetectorSettings",
    "add_rolling_stats",
    "build_session",
    "clean_grid",
    "clean_readings",
    "detect_events",
    "event_duration_peak",
    "events_on_grid",
    "grid_metrics",
    "hour_day_heatmap",
    "mark_events",
    "read_events_csv",
    "read_raw_csv",
    "read_series_csv",
    "run_all_stages",
    "window_metrics",
    "write_csv",
]
