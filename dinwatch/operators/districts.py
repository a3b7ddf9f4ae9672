"""Enrichment and rollups based on site register attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.times import date_of
from dinwatch.operators.metrics import HIGH_QUANTILE, metric_names, resample
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.percentiles import aggregate_with_percentiles

UNKNOWN = "UNKNOWN"

_ROLLUP_STACK_EXPR = """
stack(3, 'area', district, area_type,
         'district', district, 'ALL',
         'network', 'ALL', 'ALL') AS (grain, district, area_type)
"""


def with_register_columns(
    df: DataFrame, sites: DataFrame, *names: str, columns: Columns = Columns()
) -> DataFrame:
    """Join string columns from the site register, using ``UNKNOWN`` for nulls and unmatched sites."""
    site_lookup = sites.select(columns.site, *names)
    return df.join(site_lookup, columns.site, "left").fillna(UNKNOWN, list(names))


def district_rollup(
    readings: DataFrame, sites: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Roll up monthly levels by network, district, and area type within each district.

    Metrics are computed over hourly means, so a meter's sampling rate does not affect its weight.
    """
    mean, p95, maximum, _ = metric_names(columns)
    month = F.trunc(date_of(columns.time), "month").alias("month_start")
    hourly = resample(readings, "1h", columns).select(
        columns.site, month, mean, maximum
    )
    enriched = with_register_columns(
        hourly, sites, "district", "area_type", columns=columns
    )
    stacked = checkpoint(enriched).select(*hourly.columns, F.expr(_ROLLUP_STACK_EXPR))

    keys = ["month_start", "grain", "district", "area_type"]
    measures = [
        F.count_distinct(columns.site).alias("n_sites"),
        F.count("*").alias("n_site_hours"),
        F.avg(mean).alias(mean),
        F.max(maximum).alias(maximum),
    ]
    rollup = aggregate_with_percentiles(
        stacked, keys, measures, mean, {p95: HIGH_QUANTILE}
    )
    return rollup.select(*keys, "n_sites", "n_site_hours", mean, p95, maximum)
