"""K-means with custom initial centroids, which MLlib's DataFrame API does not support.

Every iteration reduces the sum of squared distances, so the result is at least as compact as the
initial assignment. It does not depend on a random seed or on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, count_if, expr, lit

Centres = list[tuple[float, ...]]


def nearest_centre(features: Sequence[str], centroids: Centres) -> Column:
    """Return the zero-based index of the centroid nearest to each row."""
    distances = _squared_distances(features, centroids)
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    labels: Column,
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Refine the initial `labels` into `k` clusters and return the new zero-based labels.

    Converges when the fraction of points closer to another cluster's centroid than to their own is
    at most `tolerance`. Each iteration is one aggregation over `points` that returns `k` rows.
    """
    previous_labels = lit(-1)
    while True:
        summary = (
            points.groupBy(labels.alias("group"))
            .agg(
                count("*").alias("size"),
                count_if(labels != previous_labels).alias("moved"),
                array(*map(avg, features)).alias("centre"),
            )
            .collect()
        )
        if not summary:
            return labels
        centroids = [tuple(row.centre) for row in sorted(summary)]
        new_seeds = (
            _farthest_point(points, features, centroids) if len(centroids) < k else []
        )
        num_moved, num_points = (
            sum(row[name] for row in summary) for name in ("moved", "size")
        )
        if not new_seeds and num_moved <= tolerance * num_points:
            # A newly seeded cluster does not appear in the previous labels yet.
            if all(row.moved < row["size"] for row in summary):
                return previous_labels
        previous_labels = labels
        labels = nearest_centre(features, centroids + new_seeds)


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centres
) -> Centres:
    """Return the point farthest from its nearest centroid, to seed an empty cluster.

    The result is empty if every point coincides with a centroid.
    """
    min_distance = expr(f"array_min({_squared_distances(features, centroids)})")
    candidates = points.where(min_distance > 1e-18).orderBy(
        min_distance.desc(), *features
    )
    return [tuple(row) for row in candidates.select(*features).take(1)]


def _squared_distances(features: Sequence[str], centroids: Centres) -> str:
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({coord!r}D), 2)"
            for name, coord in zip(features, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"
