"""A compact form of the marker cluster tree for viewport queries and cluster expansion.

The full tree repeats a cluster at every zoom level where it is unchanged, giving up to 19 rows per
marker. Storing each cluster once with its zoom range gives fewer than two rows per marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from brackish.operators.joins import null_safe_join, without_broadcast
from brackish.plans.report.markers import (
    MAX_ZOOM,
    nested_clusters,
    read_numbered_markers,
)
from brackish.sources.files import materialize


def compute_zoom_ranges(tree: DataFrame) -> DataFrame:
    """Deduplicate the nodes of `nested_clusters`, adding each one's `first_zoom` and `last_zoom`.

    At `last_zoom + 1`, a cluster splits into `n_children` nodes. At `first_zoom - 1`, it merges
    into the cluster of `parent_leader`, which is null if the range starts at zoom 0.
    """
    # A leader's cluster only grows as zoom decreases, so equal size implies the same markers.
    attributes = struct("parent_leader", "lat", "long", "size_class", "hull")
    zoom_ranges = tree.groupBy("layer", "leader", "n").agg(
        F.min("zoom").alias("first_zoom"),
        F.max("zoom").alias("last_zoom"),
        min_by(attributes, "zoom").alias("outermost"),
    )
    zoom_ranges = materialize(zoom_ranges.select("*", "outermost.*").drop("outermost"))
    parent_keys = [expr("parent_leader AS leader"), expr("first_zoom - 1 AS last_zoom")]
    child_counts = zoom_ranges.groupBy("layer", *parent_keys).agg(
        count("*").alias("n_children")
    )
    joined = null_safe_join(
        zoom_ranges, without_broadcast(child_counts), ["layer", "leader", "last_zoom"]
    )
    return joined.fillna(0, ["n_children"])


def filter_to_viewport(
    zoom_ranges: DataFrame,
    zoom: int,
    lat_bounds: tuple[float, float],
    long_bounds: tuple[float, float],
) -> DataFrame:
    """Return the clusters and individual markers visible at `zoom` within a bounding box.

    Bounds are (south, north) and (west, east), and may cross the antimeridian. Above the tree's
    maximum zoom level, all markers are unclustered.
    """
    (west, east), long = long_bounds, col("long")
    in_long_bounds = (
        long.between(west, east) if west <= east else (long >= west) | (long <= east)
    )
    in_zoom_range = lit(min(zoom, MAX_ZOOM + 1)).between(
        col("first_zoom"), col("last_zoom")
    )
    return zoom_ranges.where(
        in_zoom_range & col("lat").between(*lat_bounds) & in_long_bounds
    )


def marker_zoom_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cluster in the marker tree with its zoom range and child count."""
    return compute_zoom_ranges(nested_clusters(read_numbered_markers(spark, data_dir)))
