"""K-means clustering of events and of sites' daily profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import round_for_comparison
from dinwatch.learning.kmeans import fit_centroids, nearest_centroid
from dinwatch.operators.charts import HOUR_COLUMNS
from dinwatch.plans.lineage import checkpoint


def cluster_events(
    events: DataFrame, k: int = 3, columns: Columns = Columns()
) -> DataFrame:
    """Cluster events by duration and peak level, scaling each feature by its standard deviation.

    ``cluster_no`` starts at 1 in ascending order of centroid peak. Centroids are in original units.
    """
    source_cols = {
        "centre_duration_min": "duration_min",
        "centre_peak_db": columns.of_level("peak"),
    }
    events = checkpoint(
        events.select(columns.site, "start_time", *source_cols.values())
    )
    stddevs = events.agg(*map(F.stddev_pop, source_cols.values())).first()
    # Round to ten significant digits to mask floating-point differences from summation order.
    # Constant features are left unscaled.
    scales = [float(f"{stddev or 1:.10g}") for stddev in stddevs]
    features = {
        f"scaled_{name}": F.col(name) / scale
        for name, scale in zip(source_cols.values(), scales)
    }
    scaled = events.withColumns(features)

    centroids = fit_centroids(scaled, list(features), k)
    centroids = centroids[np.lexsort(centroids.T)]
    index = nearest_centroid(list(features), centroids)["index"]
    coords = [
        F.lit(values).cast("array<double>")
        for values in (centroids * scales).T.tolist()
    ]
    return scaled.select(*events.columns, (index + 1).alias("cluster_no")).withColumns(
        {
            name: F.element_at(values, F.col("cluster_no"))
            for name, values in zip(source_cols, coords)
        }
    )


def cluster_site_profiles(
    readings: DataFrame, k: int = 4, columns: Columns = Columns()
) -> DataFrame:
    """Cluster sites with usable readings in all 24 hours by their mean-centred daily profile.

    The clustering cost is never higher than a baseline that bins sites into ``k`` parts of the day
    by loudest hour.
    """
    profiles = checkpoint(_daily_profiles(readings, columns))
    by_part_of_day = profiles.groupBy(F.floor(F.col("loudest_hour") * k / 24)).avg(
        *HOUR_COLUMNS
    )
    baseline_centroids = np.array([row[1:] for row in sorted(by_part_of_day.collect())])
    centroids = fit_centroids(profiles, HOUR_COLUMNS, k, baseline_centroids)
    centroids = centroids[np.argsort(centroids.argmax(axis=1), kind="stable")]
    cluster_no = nearest_centroid(HOUR_COLUMNS, centroids)["index"] + 1
    return profiles.select(
        columns.site, "mean_db", "loudest_hour", cluster_no.alias("cluster_no")
    )


def _daily_profiles(readings: DataFrame, columns: Columns) -> DataFrame:
    """Return hourly mean levels minus their overall mean, for each site covering all 24 hours."""
    sort_key = F.struct(round_for_comparison("level"), -F.col("hour"))
    centred = F.transform(
        "day", lambda hour: round_for_comparison(hour["level"] - F.col("mean_db"))
    )
    hour_exprs = [f"shape[{hour}] AS {name}" for hour, name in enumerate(HOUR_COLUMNS)]
    return (
        readings.groupBy(columns.site, F.hour(columns.time).alias("hour"))
        .agg(F.avg(columns.level).alias("level"))
        .groupBy(columns.site)
        .agg(
            F.avg("level").alias("mean_db"),
            F.max_by("hour", sort_key).alias("loudest_hour"),
            F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("day"),
        )
        .filter(F.size("day") == 24)
        .withColumn("shape", centred)
        .select(columns.site, "mean_db", "loudest_hour", *map(F.expr, hour_exprs))
    )
