"""Check that hierarchical clusters match sequential point insertion, regardless of partitioning."""

import math
import random
import re

import pytest

from brackish.operators import cluster_tree as trees
from brackish.operators.nesting import convex_hull
from brackish.plans.report.markers import marker_cluster_tree
from brackish.sources.datasets import Output
from tests import brute_force
from tests.helpers import assert_rows, final_plan, make_df, collect_rows, spec_rows

COLUMNS = "layer string, id bigint, x double, y double, lat double, long double"


def run_cluster_tree(spark, layers, levels, points_per_task):
    rows = [(layer, *point) for layer, points in layers.items() for point in points]
    tree_df = trees.build_cluster_tree(
        make_df(spark, COLUMNS, rows), 1.0, levels, points_per_task
    )
    return [(*row[:-1], tuple(row[-1])) for row in collect_rows(tree_df)]


def make_points(coords):
    return [
        (point_id, float(x), float(y), float(y), float(x))
        for point_id, (x, y) in enumerate(coords, 1)
    ]


def test_prefers_multi_point_cluster_over_nearer_singleton(spark):
    rows = run_cluster_tree(
        spark, {"a": make_points([(0, 0), (1.5, 0), (-0.5, 0), (1, 0)])}, 2, 100
    )
    expected = [
        ("a", 1, 1, 1, 3, 0.0, 0.5 / 3, (3, 4)),
        ("a", 1, 2, 1, 1, 0.0, 1.5, (2,)),
        ("a", 2, 1, None, 4, 0.0, 0.5, (3, 2)),
    ]
    assert_rows([row for row in rows if row[1] > 0], expected)


def test_convex_hull_excludes_duplicate_and_collinear_points():
    square = [[x, y, 3 * x + y] for x in range(3) for y in range(3)]
    assert [vertex[2] for vertex in convex_hull([*square, [0, 0, 9]])] == [0, 6, 8, 2]
    assert convex_hull([[1, 1, 5], [1, 1, 4]]) == [[1, 1, 4]]


@pytest.mark.parametrize(
    "points_per_task", [10, 200, 5000], ids=["spread", "mixed", "one task"]
)
def test_dense_points_ties_and_chains_match_serial_reference(
    spark, points_per_task, monkeypatch
):
    monkeypatch.setattr(trees, "_TILE", 8)
    rng = random.Random(9)
    random_coords = [(rng.randrange(80) / 4, rng.randrange(80) / 4) for _ in range(450)]
    coords = rng.sample(random_coords + [(3.25, 3.5)] * 200, 650)
    # Dependency chain: which of two neighbours each later point joins depends on the previous point.
    coords += [(1.5 * n, 30) for n in range(12)] + [
        (1.5 * n + 1, 30) for n in range(11)
    ]
    layers = {"large": make_points(coords), None: make_points(coords[:8])}
    expected = [
        (layer, *row)
        for layer, points in layers.items()
        for row in brute_force.cluster_tree(points, 1.0, 2)
    ]
    assert_rows(run_cluster_tree(spark, layers, 2, points_per_task), expected)


def to_pixel_coordinates(lat, long):
    lat_rad = math.radians(max(min(lat, 85.0511287798), -85.0511287798))
    normalized_y = (
        1 - math.log(math.tan(lat_rad) + 1 / math.cos(lat_rad)) / math.pi
    ) / 2
    return 2**26 * (long + 180) / 360, 2**26 * normalized_y


def test_markers_join_to_clusters_without_broadcast(spark, odd_data, monkeypatch):
    published = {}
    monkeypatch.setattr(
        Output, "publish", lambda _, name, df: published.setdefault(name, df)
    )
    marker_cluster_tree(spark, odd_data)
    plan = final_plan(published["clustered_markers"])
    assert re.findall(r"(\w+Join) \[layer#\d+, marker#", plan) == ["SortMergeJoin"]
