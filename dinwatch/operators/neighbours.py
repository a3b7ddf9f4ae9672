"""Level correlations and coincident events between neighbouring sites.

Sites are joined on spatial grid cell and hour, so they are paired only when both have data. A
location used by many meters in succession therefore produces no more pairs than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import TOLERANCE, clamp, is_finite
from dinwatch.functions.times import HOUR, seconds_between, bucket_start_time
from dinwatch.operators.metrics import resample
from dinwatch.plans.components import connected_components
from dinwatch.plans.intervals import CELL, explode_to_cells
from dinwatch.plans.lineage import checkpoint

RADIUS_M = 500.0

# Prevents floating-point error from excluding a site that is exactly one radius away.
_REACH_MARGIN = 1.000001
_MAX_GRID_INDEX = 2.0**52


def neighbour_correlation(
    valid_readings: DataFrame,
    sites: DataFrame,
    radius_m: float = RADIUS_M,
    min_minutes: int = 30,
    columns: Columns = Columns(),
) -> DataFrame:
    """Compute the Pearson correlation of neighbouring sites' levels over their shared minutes.

    The correlation is null if either site's level is constant.
    """
    hourly = checkpoint(_minute_levels_by_hour(valid_readings, columns))
    # The spatial join replicates rows, so the levels are joined back in afterwards.
    paired_levels = (
        _pair_neighbours(hourly.drop("levels"), sites, radius_m, columns)
        .join(hourly.toDF("site_a", CELL, "levels_a"), ["site_a", CELL])
        .join(hourly.toDF("site_b", CELL, "levels_b"), ["site_b", CELL])
        .select("*", F.explode("levels_a").alias("minute", "a"))
        .withColumn("b", F.try_element_at("levels_b", F.col("minute")))
        .filter(F.col("b").isNotNull())
    )
    both_vary = F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) >= TOLERANCE
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        paired_levels.groupBy("site_a", "site_b", "distance_m")
        .agg(
            F.count("*").alias("n_minutes"),
            F.avg("a").alias("mean_a_db"),
            F.avg("b").alias("mean_b_db"),
            F.when(both_vary, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .filter(F.col("n_minutes") >= min_minutes)
    )


def coincident_events(
    events: DataFrame,
    sites: DataFrame,
    radius_m: float = RADIUS_M,
    columns: Columns = Columns(),
) -> DataFrame:
    """Find pairs of events at neighbouring sites that overlap in time, endpoints inclusive."""
    return _find_overlaps(checkpoint(events), sites, radius_m, columns)


def incident_groups(
    events: DataFrame,
    sites: DataFrame,
    radius_m: float = RADIUS_M,
    columns: Columns = Columns(),
) -> DataFrame:
    """Assign each event to an incident, a connected component of coincident events.

    An incident is identified by its earliest event.
    """
    site = columns.site
    peak = columns.of_level("peak")
    events = checkpoint(events.select(site, "start_time", "end_time", peak))
    edges = _find_overlaps(events, sites, radius_m, columns).select(
        _event_key("site_a", "start_a").alias("a"),
        _event_key("site_b", "start_b").alias("b"),
    )
    labelled_events = checkpoint(
        events.withColumn("node", _event_key(site, "start_time"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    incidents = labelled_events.groupBy("component").agg(
        F.min("node")["site"].alias("incident_site"),
        F.min("start_time").alias("incident_start"),
        F.max("end_time").alias("incident_end"),
        F.count("*").alias("n_events"),
        F.count_distinct(site).alias("n_sites"),
        F.max(peak).alias("incident_peak_db"),
    )
    event_keys = labelled_events.select("component", site, "start_time")
    return event_keys.join(incidents, "component").drop("component")


def _pair_neighbours(
    hourly: DataFrame, sites: DataFrame, radius_m: float, columns: Columns
) -> DataFrame:
    """Self-join rows of neighbouring sites in the same time cell, emitting each pair once.

    The result has the time cell, ``distance_m``, and both sides' other columns suffixed with ``_a``
    and ``_b``. The right side is keyed by its own spatial grid cell, and the left side is exploded
    to the few cells within the search radius.
    """
    site_coords = sites.select(columns.site, "x_m", "y_m").filter(
        is_finite("x_m") & is_finite("y_m")
    )
    with_coords = hourly.join(site_coords, columns.site).withColumnRenamed(
        columns.site, "site"
    )
    left, right = (
        with_coords.toDF(
            *(
                name if name == CELL else f"{name}_{side}"
                for name in with_coords.columns
            )
        )
        for side in "ab"
    )
    search_radius = radius_m * _REACH_MARGIN
    for axis in ("x_m", "y_m"):
        min_index, max_index = (
            _grid_index(F.col(f"{axis}_a") + offset, search_radius)
            for offset in (-search_radius, search_radius)
        )
        left = left.withColumn(f"_{axis}", F.explode(F.sequence(min_index, max_index)))
        right = right.withColumn(
            f"_{axis}", _grid_index(F.col(f"{axis}_b"), search_radius)
        )

    dx = F.col("x_m_a") - F.col("x_m_b")
    dy = F.col("y_m_a") - F.col("y_m_b")
    return (
        left.join(right, [CELL, "_x_m", "_y_m"])
        .withColumn("distance_m", F.sqrt(dx * dx + dy * dy))
        .filter((F.col("site_a") < F.col("site_b")) & (F.col("distance_m") <= radius_m))
    )


def _grid_index(coordinate: Column, search_radius: float) -> Column:
    return F.floor(
        clamp(coordinate / (2 * search_radius), -_MAX_GRID_INDEX, _MAX_GRID_INDEX)
    )


def _minute_levels_by_hour(valid_readings: DataFrame, columns: Columns) -> DataFrame:
    """Build a minute-to-level map per site and hour, so joins shuffle up to 60x fewer rows."""
    entry = F.struct(F.minute(columns.time), columns.of_level("mean"))
    return (
        resample(valid_readings, "1min", columns)
        .groupBy(columns.site, bucket_start_time(columns.time, HOUR).alias(CELL))
        .agg(F.map_from_entries(F.collect_list(entry)).alias("levels"))
    )


def _event_key(site_col: str, start_col: str) -> Column:
    return F.struct(F.col(start_col).alias("start"), F.col(site_col).alias("site"))


def _find_overlaps(
    events: DataFrame, sites: DataFrame, radius_m: float, columns: Columns
) -> DataFrame:
    peak = columns.of_level("peak")
    intervals = events.select(columns.site, "start_time", "end_time", peak)
    hourly = explode_to_cells(intervals, "start_time", "end_time", HOUR)
    overlap_start = F.greatest("start_time_a", "start_time_b")
    overlap_end = F.least("end_time_a", "end_time_b")
    # Two events can share several hours. Deduplicate by keeping the hour where the overlap starts.
    return (
        _pair_neighbours(hourly, sites, radius_m, columns)
        .filter((overlap_start <= overlap_end) & (overlap_start >= F.col(CELL)))
        .select(
            "site_a",
            F.col("start_time_a").alias("start_a"),
            "site_b",
            F.col("start_time_b").alias("start_b"),
            F.col(f"{peak}_a").alias("peak_a_db"),
            F.col(f"{peak}_b").alias("peak_b_db"),
            "distance_m",
            seconds_between(overlap_start, overlap_end).alias("overlap_s"),
        )
    )
