"""Interpolate monthly levels onto a regular spatial grid by inverse-distance weighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.times import date_of

# Coordinates beyond this magnitude are data errors in the site registry.
_MAX_COORDINATE_M = 1e9


def noise_map(
    valid_readings: DataFrame,
    sites: DataFrame,
    spacing_m: int = 100,
    radius_m: float = 500.0,
    columns: Columns = Columns(),
) -> DataFrame:
    """Interpolate the monthly level at each grid point with a reporting site within ``radius_m``.

    Sites are weighted by inverse squared distance, capped at 1 for distances under a metre. Each
    site's monthly mean is exploded to the nearby grid points, avoiding a per-point site search.
    """

    def explode_grid_coords(coord_col: str) -> Column:
        min_coord = F.floor((F.col(coord_col) - radius_m) / spacing_m) * spacing_m
        max_coord = F.ceil((F.col(coord_col) + radius_m) / spacing_m) * spacing_m
        return F.explode(F.sequence(min_coord, max_coord, F.lit(spacing_m)))

    month = F.trunc(date_of(columns.time), "month").alias("month_start")
    levels = valid_readings.groupBy(columns.site, month).agg(
        F.avg(columns.level).alias("level")
    )
    valid_sites = sites.filter(
        (F.abs("x_m") <= _MAX_COORDINATE_M) & (F.abs("y_m") <= _MAX_COORDINATE_M)
    )
    dx = F.col("point_x_m") - F.col("x_m")
    dy = F.col("point_y_m") - F.col("y_m")
    squared_distance = dx * dx + dy * dy
    weight = 1 / F.greatest(squared_distance, F.lit(1.0))
    return (
        levels.join(valid_sites.select(columns.site, "x_m", "y_m"), columns.site)
        .withColumn("point_x_m", explode_grid_coords("x_m"))
        .withColumn("point_y_m", explode_grid_coords("y_m"))
        .filter(F.sqrt(squared_distance) <= radius_m)
        .groupBy("month_start", "point_x_m", "point_y_m")
        .agg(
            F.count("*").alias("n_sites"),
            F.sqrt(F.min(squared_distance)).alias("nearest_m"),
            (F.sum(weight * F.col("level")) / F.sum(weight)).alias("level_db"),
        )
    )
