"""Group linked near duplicates into connected components without enumerating every pair."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from brackish.operators.components import connected_components, find_component_roots
from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize


def spanning_links(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a subset of a boolean adjacency matrix's edges that preserves connectivity.

    Keeps each node's first edge, plus any edges that still join different components. For a dense
    cluster of near duplicates, this leaves about one edge per node instead of one per pair.
    """
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    linked_columns = np.flatnonzero(adjacency.any(axis=0))
    sources = np.concatenate([linked_rows, adjacency.argmax(axis=0)[linked_columns]])
    targets = np.concatenate([adjacency.argmax(axis=1)[linked_rows], linked_columns])
    roots = find_component_roots(
        np.stack([sources, len(rows) + targets]), len(rows) + len(columns)
    )
    cross_edges = np.flatnonzero(
        adjacency & (roots[: len(rows), None] != roots[len(rows) :])
    )
    sources, targets = np.hstack(
        [(sources, targets), np.divmod(cross_edges, len(columns))]
    )
    return np.stack([rows[sources], columns[targets]])


def find_local_roots(edge_batches: Iterable[np.ndarray], n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0.

    Each batch has two rows, one per edge endpoint. Edges are merged incrementally, so memory scales
    with the number of nodes regardless of graph density.
    """
    roots = np.arange(n_nodes)
    pending = []
    n_pending = 0
    for edges in edge_batches:
        edges = roots[edges]
        pending.append(edges[:, edges[0] != edges[1]])
        n_pending += pending[-1].shape[1]
        if n_pending > n_nodes:
            roots = find_component_roots(np.hstack(pending), n_nodes)[roots]
            pending = []
            n_pending = 0
    return (
        find_component_roots(np.hstack(pending), n_nodes)[roots] if pending else roots
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest `first_id` connected to each `node` by edges (`a`, `b`)."""
    components = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = null_safe_join(components, min_ids, "component").select(
        "node", "component_id"
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))
