"""Executor-side steps of `build_cluster_tree`: merging nodes and building small trees in memory."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, product
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_BATCH_SIZE = 10_000


class Node(NamedTuple):
    """A cluster with its leader's `id` and position. `grown_at` is its second point's id, if any.

    Each hull vertex in `corners` holds fixed-point east and north coordinates and the point's id.
    """

    id: int
    x: float
    y: float
    grown_at: int
    n: int
    sum_lat: float
    sum_long: float
    corners: list[list[int]]


def convex_hull(points: Iterable[list[int]]) -> list[list[int]]:
    """Return the hull vertices in anticlockwise order, starting from the westernmost.

    Points with identical coordinates are deduplicated, keeping the lowest id.
    """
    distinct = [
        next(duplicates)
        for _, duplicates in groupby(sorted(points), lambda point: point[:2])
    ]

    def build_half_hull(sorted_points: Iterable[list[int]]) -> list[list[int]]:
        chain = []
        for point in sorted_points:
            while len(chain) > 1 and not _turns_left(chain[-2], chain[-1], point):
                chain.pop()
            chain.append(point)
        return chain[:-1]

    return build_half_hull(distinct) + build_half_hull(reversed(distinct)) or distinct


def merged(nodes: Iterable[Node]) -> Node:
    """Merge nodes into a single node covering all their points. The merge is associative."""
    first, *others = nodes = sorted(nodes)
    if not others:
        return first
    *_, n, sum_lat, sum_long, hulls = zip(*nodes)
    vertices = convex_hull(vertex for hull in hulls for vertex in hull)
    grown_at = min(first.grown_at, others[0].id)
    return Node(*first[:3], grown_at, sum(n), sum(sum_lat), sum(sum_long), vertices)


def merge_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same parent. Rows hold `parent`, then the `Node` fields."""
    schemas = []

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            schemas[:] = [batch.schema]
            yield from zip(*batch.to_pydict().values())

    def iter_parents() -> Iterator[tuple]:
        for parent, siblings in groupby(iter_rows(), lambda row: row[0]):
            acc = []
            while node_chunk := [
                Node(*row[1:]) for row in islice(siblings, _ROW_BATCH_SIZE)
            ]:
                acc = [merged(acc + node_chunk)]
            yield parent, *acc[0]

    parent_rows = iter_parents()
    while row_chunk := list(islice(parent_rows, _ROW_BATCH_SIZE)):
        yield pa.record_batch([*zip(*row_chunk)], schemas[0])


def build_hierarchy(table: pa.Table, radius: float, levels: range) -> pa.Table:
    """Build all `levels` from the first level's nodes, returning each with `level` and `parent`."""
    nodes = sorted(map(Node, *table.select(Node._fields).to_pydict().values()))
    rows = []
    for level in levels[:-1]:
        clusters = _families(nodes, radius * 2**level)
        rows += [
            (level, cluster[0].id, *node) for cluster in clusters for node in cluster
        ]
        nodes = [*map(merged, clusters)]
    rows += [(levels[-1], None, *node) for node in nodes]
    fields = [
        ("level", pa.int32()),
        ("parent", pa.int64()),
        *table.select(Node._fields).schema,
    ]
    hierarchy = pa.table([*zip(*rows)], pa.schema(fields))
    return hierarchy.append_column("layer", pa.repeat(table["layer"][0], len(rows)))


def _families(nodes: list[Node], radius: float) -> list[list[Node]]:
    """Assign each node, in order, to the best cluster in range, or start a new cluster."""
    clusters, grid = [], defaultdict(list)
    for node in nodes:
        cell = node.x // (1.01 * radius), node.y // (1.01 * radius)
        nearby_cells = product(*((index - 1, index, index + 1) for index in cell))
        candidates = [
            (
                len(cluster) == 1 and cluster[0].grown_at > node.id,
                dist_sq,
                cluster[0].id,
                cluster,
            )
            for key in nearby_cells
            for cluster in grid.get(key, ())
            if (dist_sq := (node.x - cluster[0].x) ** 2 + (node.y - cluster[0].y) ** 2)
            <= radius**2
        ]
        if candidates:
            min(candidates)[-1].append(node)
        else:
            clusters.append([node])
            grid[cell].append(clusters[-1])
    return clusters


def _turns_left(a: list[int], b: list[int], c: list[int]) -> bool:
    return (b[0] - a[0]) * (c[1] - a[1]) > (b[1] - a[1]) * (c[0] - a[0])
