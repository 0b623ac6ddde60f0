"""Hierarchical navigable small-world (HNSW) graph for a single shard.

Searches are batched and run in lockstep, so each step takes only a few vectorised operations. Nodes
are inserted in batches for the same reason.

Each candidate is packed into one integer that sorts by distance: the distance bits, then the node
id, then a flag bit that marks whether the node has been expanded (its neighbours visited).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from brackish.llm.ragged import RaggedArray

NO_NODE = -1
INSERT_BATCH_SIZE = 256
_NO_CANDIDATE = np.iinfo(np.int64).max
# Each step expands this fraction of the beam, so a wider beam is not sorted more often.
_FRACTION_PER_STEP = 1 / 16
# Vectors are gathered in chunks that stay in the CPU cache until they are multiplied.
_CACHE_BYTES = 2**18


@dataclass(frozen=True)
class Graph:
    """An HNSW index of unit vectors, with adjacency lists (`links`) stored in one flat array.

    Each node has `2 * degree` neighbour slots for the bottom layer, then `degree` for each higher
    layer it is on. Nodes are ordered by descending level, so node 0 is always the entry point.
    """

    units: np.ndarray
    links: RaggedArray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Index randomly ordered unit vectors, promoting one in `degree` to each higher layer."""
        n_nodes = len(vectors)
        levels = (
            np.log(n_nodes / np.arange(1, n_nodes + 1)) / math.log(degree)
        ).astype(int)
        slot_counts = (levels + 2) * degree
        links = RaggedArray.of_lengths(
            np.full(slot_counts.sum(), NO_NODE, np.int32), slot_counts
        )
        graph = cls(vectors.astype(np.float32), links, degree)
        for start in range(1, n_nodes, INSERT_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + INSERT_BATCH_SIZE, n_nodes)), levels, beam
            )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit vector, padded with `NO_NODE`."""
        queries, nearest = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int64
        )
        for layer in self._layers():
            nearest = _decode_nodes(
                self._explore(queries, nearest[:, 0], layer, 1 if layer else beam)
            )
        return nearest

    def _layers(self) -> range:
        return range(self.links.offsets[1] // self.degree - 2, -1, -1)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.links.offsets[nodes, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )

    def _candidates(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = _CACHE_BYTES // (max(nodes.shape[1], 1) * self.units[0].nbytes) + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            np.matmul(
                self.units.take(nodes[chunk], axis=0),
                queries[chunk, :, None],
                cosines[chunk],
            )
        return _encode_candidates(cosines[:, :, 0], nodes)

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Search a layer best-first until each query's `beam` nearest candidates are expanded."""
        results = np.full((len(queries), beam), _NO_CANDIDATE)
        results[:, :1] = self._candidates(queries, entry_points[:, None])
        layer_size = np.count_nonzero(self.links.lengths() >= (layer + 2) * self.degree)
        unvisited = _UnvisitedNodes(len(queries), layer_size)
        active = np.arange(len(queries))
        best = results.copy()
        unvisited.take(active, entry_points[:, None])
        while len(active):
            expanded = (best & 1).astype(bool)
            if (done := expanded.all(axis=1)).any():
                results[active[done]] = best[done]
                active = active[~done]
                best = best[~done]
                queries = queries[~done]
                continue
            rows = np.arange(len(active))[:, None]
            nearest = expanded.argsort(axis=1, kind="stable")[
                :, : math.ceil(beam * _FRACTION_PER_STEP)
            ]
            # If a query has too few unexpanded candidates, pad by repeating the nearest one.
            nearest = np.where(expanded[rows, nearest], nearest[:, :1], nearest)
            best[rows, nearest] |= 1
            neighbours = self.links.values.take(
                self._slots(_decode_nodes(best[rows, nearest]), layer)
            )
            new_nodes = unvisited.take(active, neighbours.reshape(len(active), -1))
            best = np.sort(np.hstack([best, self._candidates(queries, new_nodes)]))[
                :, :beam
            ]
        return results

    def _insert(self, batch: np.ndarray, levels: np.ndarray, beam: int) -> None:
        queries = self.units[batch]
        entry_points = np.zeros(len(batch), np.int64)
        # Nodes in this batch are not yet reachable through the graph, so compare them directly.
        batch_candidates = _encode_candidates(
            queries @ queries.T, np.where(batch < batch[:, None], batch, NO_NODE)
        )
        for layer in self._layers():
            on_layer = levels[batch] >= layer
            candidates = self._explore(
                queries, entry_points, layer, beam if on_layer.all() else self.degree
            )
            entry_points = _decode_nodes(candidates[:, 0])
            if on_layer.any():
                nearest = np.sort(np.hstack([candidates, batch_candidates])[on_layer])[
                    :, :beam
                ]
                neighbours = self._diverse(nearest, self.degree)
                self.links.values[
                    self._slots(batch[on_layer], layer)[:, : self.degree]
                ] = neighbours
                self._link_back(batch[on_layer], neighbours, layer)

    def _link_back(self, nodes: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Add reverse links from `neighbours` to the new nodes, pruning lists that overflow."""
        valid = neighbours != NO_NODE
        order = np.argsort(neighbours[valid], kind="stable")
        sources = np.repeat(nodes, valid.sum(axis=1))[order]
        targets = neighbours[valid][order]
        targets, starts, link_counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        # Bucket targets with similar numbers of new links to reduce padding.
        widths = 2 ** np.ceil(np.log2(link_counts)).astype(int)
        for width in np.unique(widths):
            in_bucket = widths == width
            offsets = np.arange(width)
            incoming = sources.take(starts[in_bucket, None] + offsets, mode="clip")
            incoming[offsets >= link_counts[in_bucket, None]] = NO_NODE
            slots = self._slots(targets[in_bucket], layer)
            candidates = np.hstack([self.links.values[slots], incoming])
            candidates = np.sort(
                self._candidates(self.units[targets[in_bucket]], candidates)
            )
            capacity = slots.shape[1]
            selected = _decode_nodes(candidates[:, :capacity])
            overflows = candidates[:, capacity] != _NO_CANDIDATE
            selected[overflows] = self._diverse(candidates[overflows], capacity)
            self.links.values[slots] = selected

    def _diverse(self, candidates: np.ndarray, max_neighbours: int) -> np.ndarray:
        """Select up to `max_neighbours` of each row's sorted candidates with the HNSW heuristic.

        A candidate is skipped if it is closer to an already selected neighbour than to the query.
        This preserves links between clusters, which selecting only the nearest would lose.
        """
        nodes = _decode_nodes(candidates)
        vectors = self.units.take(nodes, axis=0)
        cosines = 1 - (candidates >> 32).astype(np.int32).view(np.float32)
        dominates = (
            vectors @ np.ascontiguousarray(vectors.swapaxes(1, 2)) > cosines[:, None, :]
        )
        selected = nodes != NO_NODE
        for i in range(nodes.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        selected_indices = np.argsort(~selected, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.take_along_axis(
            np.where(selected, nodes, NO_NODE), selected_indices, axis=1
        )


class _UnvisitedNodes:
    """Tracks the nodes that each query has not visited yet."""

    def __init__(self, n_queries: int, nodes: int):
        # Each query's flags are preceded by a sentinel for `NO_NODE`, which is always false.
        self.starts = np.arange(n_queries) * (nodes + 1) + 1
        self.flags = np.ones(n_queries * (nodes + 1), bool)
        self.flags[self.starts + NO_NODE] = False

    def take(self, query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark each query's nodes visited; return the distinct new ones, padded with `NO_NODE`."""
        flag_indices = self.starts[query_indices, None] + nodes
        is_new = self.flags.take(flag_indices)
        self.flags[flag_indices] = False
        nodes = np.sort((nodes - NO_NODE) * is_new + NO_NODE)
        nodes = nodes[:, nodes.shape[1] - np.count_nonzero(is_new, axis=1).max() :]
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
        return nodes


def _encode_candidates(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distances = np.abs(1 - cosines).view(np.int32).astype(np.int64)
    return np.where(nodes == NO_NODE, _NO_CANDIDATE, distances << 32 | nodes << 1)


def _decode_nodes(candidates: np.ndarray) -> np.ndarray:
    """Unpack node ids. `_NO_CANDIDATE` has all its low bits set, so it decodes to `NO_NODE`."""
    return candidates.astype(np.int32) >> 1
