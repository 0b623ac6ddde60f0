"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by, struct, xxhash64

from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, batches_per_slice: int = 50) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node of its `component`.

    In each pass, tasks contract bounded slices of the edges to one root per local component. A
    node that occurs in several slices links its roots, and these links are the next pass's edges.
    Roots are chosen by hash, so even a long path or a large star graph shrinks by a constant factor
    per pass. Edges are sorted first, so convergence is usually much faster when neighbouring nodes
    have similar ids.

    Nodes that have only self-loops are omitted.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    contract = partial(_contract_slices, batches_per_slice=batches_per_slice)

    labels_by_pass = []
    edges = _deduplicate_edges(edges)
    while True:
        ranked = edges.orderBy("a", "b").select("a", "b", xxhash64("a"), xxhash64("b"))
        roots = materialize(
            ranked.mapInArrow(contract, f"node {node_type}, root {node_type}")
        )
        representative = min_by("root", struct(xxhash64("root"), "root"))
        labels_by_pass.append(
            roots.groupBy("node").agg(representative.alias("component"))
        )
        root_edges = null_safe_join(roots, labels_by_pass[-1], "node").selectExpr(
            "root AS a", "component AS b"
        )
        edges = _deduplicate_edges(root_edges)
        if edges.isEmpty():
            break

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        later_labels = labels.toDF("component", "merged")
        labels = null_safe_join(earlier_labels, later_labels, "component").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _contract_slices(
    batches: Iterator[pa.RecordBatch], batches_per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Within each slice of edges, map every node to the lowest-ranked node in its component."""
    while batch_slice := list(islice(batches, batches_per_slice)):
        a, b, a_rank, b_rank = pa.concat_batches(batch_slice).columns
        endpoints = pa.concat_arrays([a, b]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([a_rank, b_rank])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = find_component_roots(
            np.argsort(rank_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(num_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root
