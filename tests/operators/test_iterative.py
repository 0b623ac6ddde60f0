"""Test connected components, leader clustering, sigma clipping and k-means against serial results."""

import random

import pytest
from pyspark.sql.functions import lit

from brackish.operators import leaders
from brackish.operators.clipping import sigma_clipped_means
from brackish.operators.components import connected_components
from brackish.operators.kmeans import refine_clusters
from brackish.operators.leaders import leader_clusters
from brackish.session import session_settings
from tests import brute_force
from tests.helpers import assert_rows, make_df, collect_rows


@pytest.mark.parametrize("edges_per_slice", [7, 10_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, edges_per_slice):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2000, leaf) for leaf in range(2001, 2200)),
        *(tuple(rng.sample(range(3000, 3400), 2)) for _ in range(150)),
        (5, 4),
        (5, 5),
    ]
    arrow_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_slice)
    }
    with session_settings(spark, arrow_settings):
        edges_df = make_df(spark, "a bigint, b bigint", edges)
        labels_df = connected_components(edges_df, batches_per_slice=1)
    nodes_by_component = brute_force.group_by_key(
        collect_rows(labels_df.select("component", "node")), 1
    )
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        nodes, edges
    )
    assert labels_df.count() == len(nodes)


@pytest.mark.parametrize("points_per_tile", [40, 1000])
def test_leader_clusters_match_serial_reference(spark, points_per_tile):
    rng = random.Random(4)
    coords = [(rng.uniform(-150, 150), rng.uniform(-150, 150)) for _ in range(500)]
    coords += [(3.0, 3.0)] * 300
    rng.shuffle(coords)
    # Add an ordered chain across three tiles, with pairs exactly one radius apart, then a distance tie.
    coords += [(5.0 * step, 1000.0) for step in range(150)]
    coords += [(0.0, 2000.0), (12.0, 2000.0), (6.0, 2000.0)]
    points = [(3 * i, x, y) for i, (x, y) in enumerate(coords)]
    points_df = make_df(spark, "id bigint, x double, y double", points)
    clusters_df = leader_clusters(points_df, 10, points_per_tile)
    assert_rows(clusters_df, brute_force.leader_clusters(points, 10))


def test_long_ordered_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, original = [], leaders._certain_leaders
    monkeypatch.setattr(
        leaders, "_certain_leaders", lambda *args: calls.append(args) or original(*args)
    )
    chain_df = spark.range(10_000).selectExpr("id", "id * 4D AS x", "id * 3D AS y")
    expected = [(i, i - i % 3, 3 if i < 9999 else 1) for i in range(10_000)]
    assert_rows(leader_clusters(chain_df, 10), expected)
    assert len(calls) <= 4


@pytest.mark.parametrize(
    "max_task_rows", [0, 100, 10_000], ids=["distributed", "mixed", "in_task"]
)
def test_sigma_clipping_matches_serial_reference(spark, max_task_rows):
    rng = random.Random(6)
    groups = {
        None: [round(rng.gauss(20, 2), 1) for _ in range(900)] + [99.0, -40.0],
        "lone": [5.0],
        "equal": [0.1] * 200,
        "one at a time": [1.0] * 30 + [10.0**power for power in (3, 6, 9, 12)],
    }
    readings_df = make_df(
        spark, "key string, value double", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (key, *brute_force.clipped_stats(values)) for key, values in groups.items()
    ]
    assert_rows(
        sigma_clipped_means(readings_df, ["key"], max_task_rows=max_task_rows), expected
    )


@pytest.mark.parametrize("places", [[0, 10, 20], [0, 10], [0]])
def test_kmeans_seeds_empty_clusters_up_to_distinct_point_count(spark, places):
    points_df = make_df(spark, "x double", [(x,) for x in places * 20])
    cluster_col = refine_clusters(points_df, ["x"], lit(0), k=3)
    assignments = set(collect_rows(points_df.select("x", cluster_col)))
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(len(places))
    )
