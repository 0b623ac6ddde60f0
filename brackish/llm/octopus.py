"""Merkle multiproofs (octopus proofs): batched inclusion proofs that share common path nodes.

Each source has its own tree, and their roots form the leaves of a top tree. Paths from different
leaves merge towards the root. A sibling that lies on another path can be computed, so only the
remaining siblings have to be fetched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa

TOP_TREE = -1
# (tree, level above the leaves, 0-based position within the level)
Coordinate = tuple[int, int, int]

# A proof step holds the left and right sibling digests, concatenated into one string per side.
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


@dataclass(frozen=True)
class MultiproofPaths:
    """The paths from `leaves` to the root, given the leaf count of every tree involved."""

    leaves: list[Coordinate]
    widths: Mapping[int, int]
    fanout: int

    @classmethod
    def of_rows(cls, rows: pa.Table, n_trees: int, fanout: int) -> MultiproofPaths:
        """Build paths from rows of `tree`, leaf count (`width`) and leaf position (`place`)."""
        trees, widths, positions = (
            rows[name].to_pylist() for name in ("tree", "width", "place")
        )
        leaves = [(tree, 0, position) for tree, position in zip(trees, positions)]
        return cls(leaves, {**dict(zip(trees, widths)), TOP_TREE: n_trees}, fanout)

    def missing(self) -> list[Coordinate]:
        """Return the minimal set of nodes that the proofs need besides the leaves themselves."""
        known = {*map(self._filed_as, self.leaves)}
        missing = []
        for parent, children in self._families():
            missing += [child for child in children if child not in known]
            known.add(parent)
        return missing

    def proofs(
        self, digests: list[str], fetched: Mapping[Coordinate, str]
    ) -> pa.ListArray:
        """Return each leaf's proof steps up to the root, hashing shared nodes only once."""
        leaf_nodes = [*map(self._filed_as, self.leaves)]
        node_digests = {**fetched, **dict(zip(leaf_nodes, digests))}
        steps, edges = [], []
        for parent, children in self._families():
            child_digests = [node_digests[child] for child in children]
            node_digests[parent] = sha256("".join(child_digests).encode()).hexdigest()
            for i, child in enumerate(children):
                edges.append((child, parent, len(steps)))
                steps.append(
                    ("".join(child_digests[:i]), "".join(child_digests[i + 1 :]))
                )

        paths: dict[Coordinate, list[int]] = defaultdict(list)
        for child, parent, step_index in reversed(edges):
            paths[child] = [step_index, *paths[parent]]
        leaf_paths = pa.array(
            [paths[leaf] for leaf in leaf_nodes], pa.list_(pa.int32())
        )
        return pa.ListArray.from_arrays(
            leaf_paths.offsets,
            pa.array(steps, _PROOF_STEP_TYPE).take(leaf_paths.values),
        )

    def _families(self) -> Iterator[tuple[Coordinate, list[Coordinate]]]:
        """Yield (parent, children) for each internal node on the paths, in bottom-up order."""
        positions_by_tree = defaultdict(set)
        for tree, _, position in self.leaves:
            positions_by_tree[tree].add(position)
        for tree, positions in [
            *positions_by_tree.items(),
            (TOP_TREE, set(positions_by_tree)),
        ]:
            level = 0
            while (width := self._width(tree, level)) > 1:
                positions = {position // self.fanout for position in positions}
                for position in positions:
                    span = range(
                        position * self.fanout, min((position + 1) * self.fanout, width)
                    )
                    children = [(tree, level, child) for child in span]
                    yield self._filed_as((tree, level + 1, position)), children
                level += 1

    def _filed_as(self, node: Coordinate) -> Coordinate:
        """Return the canonical coordinate, mapping a source's root to its leaf in the top tree."""
        tree, level, _ = node
        return (
            (TOP_TREE, 0, tree)
            if tree != TOP_TREE and self._width(tree, level) == 1
            else node
        )

    def _width(self, tree: int, level: int) -> int:
        return -(-self.widths[tree] // self.fanout**level)
