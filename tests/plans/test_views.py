"""Tests that zoom ranges are a lossless encoding of the marker cluster tree."""

from collections import Counter

from brackish.operators import cluster_tree, leaders
from brackish.plans.report.markers import (
    MAX_ZOOM,
    nested_clusters,
    read_numbered_markers,
)
from brackish.plans.report.views import (
    filter_to_viewport,
    marker_zoom_spans,
    compute_zoom_ranges,
)
from brackish.session import session_settings
from tests import brute_force
from tests.helpers import assert_rows, final_plan, make_df, collect_rows

MARKERS = "layer string, marker bigint, lat double, long double"


def test_expanding_zoom_ranges_reconstructs_cluster_tree(spark, small_data):
    tree = collect_rows(nested_clusters(read_numbered_markers(spark, small_data)))
    child_counts = Counter(
        (layer, parent, zoom - 1) for layer, zoom, _, parent, *_ in tree
    )
    zoom_ranges = collect_rows(marker_zoom_spans(spark, small_data))
    expanded_rows = []
    for (
        layer,
        leader,
        n,
        first_zoom,
        last_zoom,
        parent,
        *attributes,
        n_children,
    ) in zoom_ranges:
        assert n_children == child_counts[layer, leader, last_zoom] != 1
        for zoom in range(first_zoom, last_zoom + 1):
            parent_at_zoom = parent if zoom == first_zoom else leader
            expanded_rows.append((layer, zoom, leader, parent_at_zoom, n, *attributes))
    assert_rows(expanded_rows, tree)
    assert 0 < len(zoom_ranges) < 2 * sum(row[1] > MAX_ZOOM for row in tree)


def test_viewport_filters_clusters_by_zoom_and_handles_antimeridian(spark):
    # One degree is 46 pixels at zoom 6, and 91 at zoom 7.
    markers = [
        ("a", n, 0.0, long)
        for n, long in enumerate([178.0, 178.0, 179.0, -179.0, 0.0], 1)
    ]
    ranges_df = compute_zoom_ranges(nested_clusters(make_df(spark, MARKERS, markers)))

    def get_visible_clusters(zoom, long_range=(170, -170)):
        return filter_to_viewport(ranges_df, zoom, (-1, 1), long_range).select(
            "leader", "n", "last_zoom", "n_children"
        )

    assert_rows(get_visible_clusters(6), [(1, 3, 6, 2), (4, 1, 19, 0)])
    assert_rows(get_visible_clusters(7), [(1, 2, 18, 2), (3, 1, 19, 0), (4, 1, 19, 0)])
    assert_rows(
        get_visible_clusters(22, (-1, 178)),
        [(1, 1, 19, 0), (2, 1, 19, 0), (5, 1, 19, 0)],
    )
    assert_rows(compute_zoom_ranges(nested_clusters(make_df(spark, MARKERS, []))), [])


def test_cluster_tables_are_not_broadcast(spark, monkeypatch):
    captured_dfs = []
    original_materialize = cluster_tree.materialize
    for module in (cluster_tree, leaders):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: captured_dfs.append(df) or original_materialize(df),
        )
    points = [(n, 0.75 * n, 0.0, 0.0, 0.75 * n) for n in range(1, 30)]
    points_df = make_df(
        spark, "id bigint, x double, y double, lat double, long double", points
    )
    # Use a small Arrow batch size so that every tile spans multiple batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        tree_df = cluster_tree.build_cluster_tree(
            points_df.selectExpr("'a' AS layer", "*"), 1.0, 1, 10
        )
    actual = [(*row[1:-1], tuple(row[-1])) for row in collect_rows(tree_df)]
    assert_rows(actual, brute_force.cluster_tree(points, 1.0, 1))
    captured_dfs.append(
        compute_zoom_ranges(
            nested_clusters(make_df(spark, MARKERS, [("a", 1, 0.0, 0.0)]))
        )
    )
    assert not any("Broadcast" in final_plan(df) for df in captured_dfs)
