"""Single-pass cleaning and event detection with separate settings for each area type."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dinwatch.config import MIN_WINDOW_SIZE, CleaningRules, Columns, DetectorSettings
from dinwatch.functions.levels import clamp
from dinwatch.operators.detection import collapse_events, flag_block_exceedances
from dinwatch.operators.grid import Grid
from dinwatch.operators.screening import is_out_of_range, mask_flagged, parse_readings
from dinwatch.plans.runs import Measure


def events_by_area(
    readings: DataFrame,
    sites: DataFrame,
    area_settings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    settings: DetectorSettings = DetectorSettings(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Detect events in raw readings using the settings for each site's area type.

    ``rules`` and ``settings`` provide defaults for null settings and for unlisted sites and area
    types. Invalid settings raise ``ValueError`` before any readings are scanned.
    """
    resolved_settings = _settings_or_defaults(rules, settings)
    areas = area_settings.withColumn(
        "clips", F.col("outlier_strategy").rlike(r"(?i)\Aclip\z")
    )
    bounds = _validate_and_get_bounds(areas.withColumns(resolved_settings))
    max_window = max(settings.window, bounds.widest or 0)
    level_bound = max(rules.level_bound, bounds.level_bound or 0)

    masked = mask_flagged(parse_readings(readings, rules, columns), columns)
    site_settings = sites.join(areas, "area_type").select(
        columns.site, *resolved_settings
    )
    series = (
        Grid.over(masked, rules, columns)
        .with_site_columns(site_settings)
        .present(before=max_window - 1)
        .with_columns(**resolved_settings)
        .with_columns(**{columns.level: _clean_level(columns)})
    )
    window = F.col("window_min")
    k_sigma = F.col("k_sigma")
    flagged = flag_block_exceedances(
        series, columns.level, window, k_sigma, level_bound
    )
    min_duration = {"_shortest": Measure(F.max, F.col("min_duration_min"))}
    return collapse_events(flagged, F.col("_shortest"), columns, min_duration).drop(
        *min_duration
    )


def _settings_or_defaults(
    rules: CleaningRules, settings: DetectorSettings
) -> dict[str, Column]:
    defaults = {
        "laeq_min": rules.laeq_min,
        "laeq_max": rules.laeq_max,
        "lamax_min": rules.lamax_min,
        "lamax_max": rules.lamax_max,
        "clips": rules.clips,
        "window_min": settings.window,
        "k_sigma": settings.k_sigma,
        "min_duration_min": settings.min_duration_min,
    }
    return {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}


def _clean_level(columns: Columns) -> Column:
    """Clean the level using each row's own valid ranges and outlier strategy."""
    level_range = (F.col("laeq_min"), F.col("laeq_max"))
    maximum_range = (F.col("lamax_min"), F.col("lamax_max"))
    clipped = clamp(columns.level, *level_range)
    is_valid = ~is_out_of_range((level_range, maximum_range), columns)
    return F.when(F.col("clips"), clipped).when(is_valid, F.col(columns.level))


def _validate_and_get_bounds(areas: DataFrame) -> Row:
    """Return the maximum window size and level bound across all area types.

    Invalid settings raise ``ValueError``.
    """
    float_cols = ("laeq_min", "laeq_max", "lamax_min", "lamax_max", "k_sigma")
    error_message = (
        F.when(reduce(or_, map(F.isnan, float_cols)), "a setting is NaN")
        .when(
            F.col("window_min") < MIN_WINDOW_SIZE,
            f"window_min is under {MIN_WINDOW_SIZE}",
        )
        .when(F.col("laeq_min") > F.col("laeq_max"), "laeq_min is above laeq_max")
        .when(F.col("lamax_min") > F.col("lamax_max"), "lamax_min is above lamax_max")
    )
    bounds = areas.agg(
        F.min(F.concat("area_type", F.lit(": "), error_message)).alias("fault"),
        F.max("window_min").alias("widest"),
        F.max(F.greatest(F.abs("laeq_min"), F.abs("laeq_max"))).alias("level_bound"),
    ).first()
    if bounds.fault:
        raise ValueError(f"invalid settings for area type {bounds.fault}")
    return bounds
