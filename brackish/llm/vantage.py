"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality,
two fingerprints within a given radius of each other differ by at most that radius in this distance.
Extending the inner branch one radius past the boundary therefore keeps every such pair together in
a branch, so no cross-branch comparisons are needed. The trees are used in two stages: the top levels
split the table into overlapping shards, and each shard is split further until the leaves are small.

Overlap compounds with depth, and with all 64 bits and a radius of 3 it would cancel most of the
benefit of splitting. Each tree therefore uses only a subset of the bits. Fingerprints within 3 bits
are within 1 bit on one of two halves, so two radius-1 trees find every pair with far less overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from brackish.llm.groups import find_local_roots
from brackish.llm.rows import shuffle_partitions

SHARD_SIZE = 2**14
# The top tree levels are built from a sample, which affects shard balance but not the results.
# Once the sample hits this cap, shard size grows with the table, to 2 million at 30 billion rows.
MAX_SAMPLE = 2**20
_SAMPLES_PER_SHARD = 64

_BITS = 64
_LEAF_SIZE = 512
_VANTAGE_CANDIDATES = 3
# Split a node only if at most this fraction of its pairwise comparisons remains.
_MAX_SPLIT_COST_RATIO = 0.92
_COMPARISON_BATCH_SIZE = 2**20


class Node(NamedTuple):
    """A vantage-point tree node with overlapping branches.

    Child `inner` holds distances up to `boundary + radius`, and child `inner + 1` holds those above
    `boundary`. Distances use only the bits in `mask`. A leaf has `inner == 0` and its tree's mask.
    """

    mask: int
    vantage: int = 0
    radius: int = 0
    boundary: int = 0
    inner: int = 0

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.boundary + self.radius, distances > self.boundary


def find_close_pairs(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs `a` < `b` within `max_distance` bits. Input `fingerprint`s must be distinct."""

    def concat_pairs(pair_batches: Iterator[np.ndarray], num_points: int) -> np.ndarray:
        return np.hstack([np.empty((2, 0), int), *pair_batches])

    return _search_shards(points, max_distance, shard_size, concat_pairs).distinct()


def find_spanning_pairs(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same components as `find_close_pairs`, at most one per shard member."""

    def build_star_edges(
        pair_batches: Iterator[np.ndarray], num_points: int
    ) -> np.ndarray:
        roots = find_local_roots(pair_batches, num_points)
        non_roots = np.flatnonzero(roots != np.arange(num_points))
        return np.stack([roots[non_roots], non_roots])

    return _search_shards(points, max_distance, shard_size, build_star_edges)


def assign_overlapping_shards(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per `fingerprint` and assigned `shard`, with the `mask` of the shard's tree.

    Any two fingerprints within `max_distance` share a shard. A cluster of near-duplicates may be too
    dense for any vantage point to split. Such a leaf is hash-partitioned into buckets, and each pair
    of buckets forms a shard.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    fraction = min(
        _SAMPLES_PER_SHARD / shard_size, MAX_SAMPLE / max(points.count(), 1), 1.0
    )
    sample = (
        points.select("fingerprint").sample(fraction, seed=0).toArrow()["fingerprint"]
    )
    sample = np.sort(sample.to_numpy()).view(np.uint64)

    masks = _slices(max_distance)
    leaf_size = min(_SAMPLES_PER_SHARD, shard_size)
    nodes = _build_trees(sample, masks, max_distance, leaf_size)
    _, *fields, sizes = np.array(
        sorted((n, *node, len(indices)) for n, node, indices in nodes), "u8"
    ).T
    parts = np.where(sizes > leaf_size, np.ceil(2 * sizes / leaf_size), 1).astype(
        np.int32
    )
    route = partial(_route_to_leaves, Node(*fields), parts, len(masks))
    return (
        points.select("fingerprint")
        .mapInArrow(route, "fingerprint bigint, mask bigint, leaf bigint, parts int")
        .withColumn("own", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .where("parts = 1 OR own != other")
        .withColumn(
            "shard", expr("array(leaf, least(own, other), greatest(own, other))")
        )
        .select("fingerprint", "shard", "mask")
    )


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_pairs: Callable[[Iterator[np.ndarray], int], np.ndarray],
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["fingerprint"].to_numpy())
        mask = shard["mask"][0].as_py()
        pair_batches = _find_leaf_pairs(
            fingerprints.view(np.uint64), mask % 2**_BITS, max_distance
        )
        return pa.table(
            [*fingerprints[reduce_pairs(pair_batches, len(fingerprints))]], ["a", "b"]
        )

    shards = assign_overlapping_shards(points, max_distance, shard_size)
    # Shards are small but CPU-heavy, so repartition explicitly to stop AQE coalescing them by size.
    repartitioned = shards.repartition(shuffle_partitions(points), "shard")
    return repartitioned.groupBy("shard").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def _slices(max_distance: int) -> list[int]:
    """Return enough disjoint masks that any close pair differs by at most 1 bit under one of them."""
    num_masks = max_distance // 2 + 1
    return [
        sum(1 << bit for bit in range(offset, _BITS, num_masks))
        for offset in range(num_masks)
    ]


def _build_trees(
    points: np.ndarray, masks: list[int], max_distance: int, leaf_size: int
) -> Iterator[tuple[int, Node, np.ndarray]]:
    """Build one tree per mask, yielding (node id, node, point indices). Roots get the lowest ids."""
    pending = [
        (node_id, mask, np.arange(len(points))) for node_id, mask in enumerate(masks)
    ]
    next_id = len(pending)
    while pending:
        node_id, mask, indices = pending.pop()
        subset, split = points[indices], None
        if len(subset) > leaf_size:
            # Fall back to all bits: points close under the tree's mask may be far apart overall.
            split = _find_best_split(subset, mask, 1) or _find_best_split(
                subset, 2**_BITS - 1, max_distance
            )
        yield node_id, split._replace(inner=next_id) if split else Node(mask), indices
        for branch in split.branches(subset) if split else ():
            pending.append((next_id, mask, indices[branch]))
            next_id += 1


def _find_best_split(points: np.ndarray, mask: int, radius: int) -> Node | None:
    """Return the split leaving the fewest comparisons, or None if no split saves enough.

    Tries every boundary for a few candidate vantage points.
    """
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO
    for vantage in points[:: math.ceil(len(points) / _VANTAGE_CANDIDATES)].tolist():
        distances = np.bitwise_count((points ^ vantage) & mask)
        cdf = np.bincount(distances, minlength=_BITS + 1 + radius).cumsum() / len(
            points
        )
        costs = cdf[radius:] ** 2 + (1 - cdf[: _BITS + 1]) ** 2
        if costs.min() < best_cost:
            best_split = Node(mask, vantage, radius, int(costs.argmin()))
            best_cost = costs.min()
    return best_split


def _route_to_leaves(
    tree: Node, parts: np.ndarray, roots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints to all matching leaves. Each field of `tree` is an array indexed by node id."""
    for batch in batches:
        points = np.tile(batch["fingerprint"].to_numpy(), roots)
        node_ids = np.repeat(np.arange(roots), len(batch))
        while len(points):
            is_leaf = tree.inner[node_ids] == 0
            columns = [
                points[is_leaf],
                tree.mask[node_ids[is_leaf]].view(np.int64),
                node_ids[is_leaf],
                parts[node_ids[is_leaf]],
            ]
            yield pa.record_batch(columns, ["fingerprint", "mask", "leaf", "parts"])
            points = points[~is_leaf]
            nodes = Node(*(field[node_ids[~is_leaf]] for field in tree))
            inner, outer = nodes.branches(points.view(np.uint64))
            points = np.concatenate([points[inner], points[outer]])
            node_ids = np.concatenate(
                [nodes.inner[inner], nodes.inner[outer] + 1]
            ).view(np.int64)


def _find_leaf_pairs(
    points: np.ndarray, mask: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of index pairs (i < j) for the close points in one tree's leaves."""
    for _, node, indices in _build_trees(points, [mask], max_distance, _LEAF_SIZE):
        if node.inner:
            continue
        leaf = points[indices]
        step = max(_COMPARISON_BATCH_SIZE // len(indices), 1)
        for start in range(0, len(leaf), step):
            distances = np.bitwise_count(
                leaf[start : start + step, None] ^ leaf[start:]
            )
            pairs = np.stack(
                np.divmod(np.flatnonzero(distances <= max_distance), len(leaf) - start)
            )
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]
