"""Deterministic k-means that is independent of how the input is partitioned.

MLlib's ``KMeans`` samples its initial centroids per partition, runs a single initialization, and
does not accept baseline centroids. This implementation initializes several starts by hash-based
sampling over all points, then refines them together with Lloyd's algorithm, using one Spark
aggregation per iteration. Only centroids are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.draws import RandomSampler
from dinwatch.plans.lineage import checkpoint

# A start has converged when an iteration lowers its cost by less than this fraction.
_MIN_GAIN = 1e-4

# The centroids of each start that has not yet converged, keyed by start ID.
_CentroidsByStart = Mapping[int, list[list[float]]]


class _IterationResult(NamedTuple):
    """The means of a start's non-empty clusters, and the sum of squared distances to its centroids."""

    means: list[list[float]]
    cost: float


def fit_centroids(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    baseline_centroids: np.ndarray | None = None,
    n_starts: int = 8,
) -> np.ndarray:
    """Return the centroids of ``k`` non-empty clusters, or one per distinct point if fewer exist.

    If ``baseline_centroids`` is given, the result's cost is no higher than that of the baseline.
    """
    point_counts = df.groupBy(*features).count()
    points = checkpoint(
        point_counts.select(_feature_array(features).alias("point"), "count")
    )
    if len(sample_rows := points.limit(k + 1).collect()) <= k:
        return np.array(sorted(row.point for row in sample_rows)).reshape(
            -1, len(features)
        )

    starts = {start_id: [] for start_id in range(n_starts)}
    if baseline_centroids is not None:
        starts[n_starts] = baseline_centroids.tolist()
    costs = dict.fromkeys(starts, np.inf)
    converged = []
    while starts:
        starts = _init_kmeans_plus_plus(points, starts, k)
        for start_id, (means, cost) in _run_lloyd_iteration(
            points, starts, len(features)
        ).items():
            has_converged = (
                means == starts[start_id] or costs[start_id] - cost <= _MIN_GAIN * cost
            )
            if has_converged and len(means) == len(starts[start_id]):
                converged.append((cost, start_id, starts.pop(start_id)))
            else:
                starts[start_id], costs[start_id] = means, cost
    return np.array(min(converged)[-1])


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``index``."""
    return _find_nearest(
        _feature_array(features),
        _json_literal(centroids.tolist(), "array<array<double>>"),
    )


def _init_kmeans_plus_plus(
    points: DataFrame, starts: _CentroidsByStart, k: int
) -> dict:
    """Add centroids to each start by k-means++ sampling until it has ``k``.

    Weighted sampling uses exponential keys: each point draws a key with a rate of its count times
    its squared distance, and the point with the smallest key is selected.
    """
    starts = dict(starts)
    for _ in range(k):
        if not (
            incomplete := {
                start_id: centroids
                for start_id, centroids in starts.items()
                if len(centroids) < k
            }
        ):
            break
        weight = F.col("count") * F.coalesce("distance", F.lit(1.0))
        sampling_key = (
            -F.log1p(-RandomSampler(0, ("start", "centres", "point")).uniform("centre"))
            / weight
        )
        candidates = _assign_clusters(points, incomplete).filter(weight > 0)
        for start_id, point in (
            candidates.groupBy("start").agg(F.min_by("point", sampling_key)).collect()
        ):
            starts[start_id] = [*starts[start_id], point]
    return starts


def _run_lloyd_iteration(
    points: DataFrame, starts: _CentroidsByStart, n_features: int
) -> dict[int, _IterationResult]:
    means = [
        F.expr(f"sum(point[{axis}] * count) / sum(count)") for axis in range(n_features)
    ]
    clusters = _assign_clusters(points, starts).groupBy("start", "index")
    rows = sorted(
        clusters.agg(F.array(*means), F.expr("sum(distance * count)")).collect()
    )
    results = {}
    for start_id in starts:
        cluster_means, cluster_costs = zip(
            *(row[2:] for row in rows if row.start == start_id)
        )
        # Round to remove floating-point differences caused by summation order.
        results[start_id] = _IterationResult(
            np.round(cluster_means, 10).tolist(), float(f"{sum(cluster_costs):.10g}")
        )
    return results


def _assign_clusters(points: DataFrame, starts: _CentroidsByStart) -> DataFrame:
    """Return the nearest centroid's ``distance`` and ``index`` for each point and ``start``."""
    records = [
        {"start": start_id, "centres": centroids}
        for start_id, centroids in starts.items()
    ]
    starts_literal = _json_literal(
        records, "array<struct<start: int, centres: array<array<double>>>>"
    )
    nearest = F.inline(F.array(_find_nearest(F.col("point"), F.col("centres"))))
    return points.select("*", F.inline(starts_literal)).select("*", nearest)


def _find_nearest(point: Column, centroids: Column) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        differences = F.zip_with(point, centroid, lambda x, y: x - y)
        distance = F.aggregate(
            differences, F.lit(0.0), lambda acc, diff: acc + diff * diff
        )
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(F.transform(centroids, build_candidate))


def _feature_array(features: Sequence[str]) -> Column:
    return F.array(*features).cast("array<double>")


def _json_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
