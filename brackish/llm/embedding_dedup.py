"""Find near-duplicate embeddings with an exact epsilon grid order join.

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and
projecting onto orthogonal axes cannot increase that distance. Vectors are therefore sorted by their
cell in a grid of width epsilon over the leading principal axes, and the sequence is self-joined by
recursively splitting it into intervals. Interval pairs whose bounding boxes on these axes are more
than epsilon apart are pruned.

Spark splits down to the block level using only the bounds, then each remaining block pair is
processed within one task. Pruning depends on the data: vectors spread evenly over many dimensions
occupy only a few cells, so nearly all blocks must be compared. For the smallest intervals, an upper
bound from the leading half of the axes still filters out most vectors, and the exact cosine
similarity is computed only for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
    sequence,
    transform,
)

from brackish.llm.groups import find_local_roots, spanning_links, with_component_ids
from brackish.llm.rows import shuffle_partitions, repartition_groups
from brackish.llm.vectors import cap_to_task_memory, deduplicate_vectors, unit_vectors
from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.operators.ordered import number_rows
from brackish.sources.files import materialize

_SPLIT_FANOUT = 8
_MIN_INTERVAL_SIZE = 512
# With fewer blocks, a single block pair would cover the whole table.
_MIN_BLOCKS = 3
# Any additional vector length with at most this many vectors is joined within a single task.
_RARE_VECTORS = 8192
_LINKS_SCHEMA = "node bigint, links bigint, root bigint"
# Prevents rounding error from pruning a pair that is exactly at the threshold.
_MARGIN = 1e-7


@dataclass(frozen=True)
class Grid:
    """Orthogonal `axes`, one per column, and the minimum cosine similarity to link two vectors."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _MARGIN


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    grid_axes: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Group near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`.
    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` flags the rows with that id. Duplicate rows link to each other.
    Cosine similarity is undefined across vector lengths, so each length is self-joined separately.
    Vectors that are null, zero or contain a null or non-finite element have no links. Other columns
    are dropped, and empty input gives empty output. `block_size` defaults to `max_block_size` and
    does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    rows, distinct, counts_by_dim = deduplicate_vectors(
        embeddings, id_column, vector_column
    )
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    vector_length = F.size("vector")
    rare_dims = {
        n
        for n in [*counts_by_dim][1:]
        if counts_by_dim[n] <= cap_to_task_memory(_RARE_VECTORS, n)
    }
    join_results, node_offset = [], 0
    for dimensions in (n for n in counts_by_dim if n not in rare_dims):
        vectors = distinct.where(vector_length == dimensions)
        axes = principal_axes(vectors, dimensions)
        grid = Grid(axes[:, :grid_axes], threshold)
        size = block_size or max_block_size(
            counts_by_dim[dimensions], dimensions, cores
        )
        nodes = assign_grid_order(vectors, grid, size).withColumn(
            "node", col("node") + node_offset
        )
        matches = _join_blocks(
            nodes, candidate_block_pairs(nodes, grid), grid, axes[:, : dimensions // 2]
        )
        join_results.append((nodes, materialize(matches)))
        node_offset += counts_by_dim[dimensions]
    if rare_dims or not join_results:
        join_results.append(
            _join_rare_dimensions(
                distinct.where(vector_length.isin(rare_dims)), grid_axes, threshold
            )
        )

    nodes, matches = (stack(frames, fill_absent=True) for frames in zip(*join_results))
    labels = with_component_ids(
        nodes.select("node", "digest", "copies", "first_id"),
        matches.selectExpr("node AS a", "root AS b"),
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    component = coalesce("component_id", "id")
    return null_safe_join(
        rows, labels.join(link_counts, "node", "left"), "digest"
    ).select(
        col("id").alias("vec_id"),
        expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def max_block_size(n_vectors: int, dimensions: int, cores: int) -> int:
    """Return the largest block size that fits in task memory and gives each core a block pair.

    A vector is shuffled once per block pair it belongs to, so fewer blocks mean less shuffle data.
    """
    n_blocks = max(math.ceil((math.sqrt(8 * cores + 1) - 1) / 2), _MIN_BLOCKS)
    return cap_to_task_memory(math.ceil(n_vectors / n_blocks), dimensions)


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns, in descending order of variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to every vector so one product gives the count, sums and cross products.
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in filter(len, batches):
            augmented = np.insert(unit_vectors(batch["vector"]), 0, 1, axis=1)
            moments += augmented.T @ augmented
        indices = np.flatnonzero(moments)
        yield pa.record_batch([indices, moments.flat[indices]], ["place", "moment"])

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "place bigint, moment double"
    )
    indices, values = partial_moments.groupBy("place").sum("moment").toArrow().columns
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments.flat[indices.to_numpy()] = values.to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def assign_grid_order(vectors: DataFrame, grid: Grid, block_size: int) -> DataFrame:
    """Add each vector's projected `position`, its grid-order row number `node`, and its `block`."""

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        positions = unit_vectors(batch) @ grid.axes
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * positions.shape[1]
        return pa.ListArray.from_arrays(offsets, positions.ravel())

    projected = vectors.withColumn("position", project("vector"))
    cell = transform("position", lambda coordinate: floor(coordinate / grid.epsilon))
    numbered = number_rows(
        projected.withColumn("cell", cell), [], ["cell", "position", "digest"]
    )
    id_exprs = ["row_no AS node", f"(row_no - 1) div {block_size} AS block"]
    return materialize(numbered.selectExpr(*projected.columns, *id_exprs))


def candidate_block_pairs(nodes: DataFrame, grid: Grid) -> DataFrame:
    """Find block pairs `a` <= `b` that may contain linked vectors, using top-down splitting."""
    axes = range(grid.axes.shape[1])

    def compute_bounds(
        df: DataFrame, span_expr: str, low_column: str, high_column: str
    ) -> DataFrame:
        return df.groupBy(expr(span_expr).alias("span")).agg(
            array(*(F.min(col(low_column)[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col(high_column)[axis]) for axis in axes)).alias("high"),
        )

    block_bounds = materialize(compute_bounds(nodes, "block", "position", "position"))
    gaps = (
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0D)"
        for i in axes
    )
    within_epsilon = (
        expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.epsilon**2
    )

    span_size, n_blocks = 1, block_bounds.count()
    while span_size < n_blocks:
        span_size *= _SPLIT_FANOUT
    pairs = block_bounds.where("span = 0").selectExpr("span AS a", "span AS b")
    while span_size := span_size // _SPLIT_FANOUT:
        span_bounds = compute_bounds(
            block_bounds, f"span div {span_size}", "low", "high"
        )
        for side in "ab":
            first_child = col(side) * _SPLIT_FANOUT
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _SPLIT_FANOUT - 1))
            )
            pairs = pairs.join(
                span_bounds.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = materialize(
            pairs.where(expr("a <= b") & within_epsilon).select("a", "b")
        )
    return pairs


def _join_blocks(
    nodes: DataFrame, pairs: DataFrame, grid: Grid, sketch_axes: np.ndarray
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per block pair."""

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        blocks = table["block"].to_numpy()
        left = slice(0, np.count_nonzero(blocks == blocks[0]))
        right = slice(np.count_nonzero(blocks < blocks[-1]), len(table))
        return _join_intervals(table, left, right, grid, sketch_axes)

    # Assign pairs round-robin: they are few and expensive, so hash partitioning would cause skew.
    n_tasks = shuffle_partitions(nodes)
    pair_vectors = pairs.selectExpr(
        "*",
        f"int((b * (b + 1) div 2 + a) % {n_tasks}) AS task",
        "explode(array_distinct(array(a, b))) AS block",
    ).join(nodes.select("block", "node", "copies", "vector"), "block")
    return (
        repartition_groups(pair_vectors, "task", n_tasks)
        .groupBy("task", "a", "b")
        .applyInArrow(join_block_pair, _LINKS_SCHEMA)
    )


def _join_rare_dimensions(
    vectors: DataFrame, grid_axes: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Self-join all vector lengths in one shuffle; return nodes (with negative ids) and links."""

    def self_join_group(table: pa.Table) -> pa.Table:
        normalized = unit_vectors(table["vector"])
        all_rows = slice(0, len(table))
        axes = np.linalg.svd(
            normalized - normalized.mean(axis=0), full_matrices=False
        ).Vh.T
        grid = Grid(axes[:, :grid_axes], threshold)
        order = np.lexsort(np.floor(normalized @ grid.axes / grid.epsilon).T[::-1])
        return _join_intervals(
            table.take(order), all_rows, all_rows, grid, axes[:, : len(axes) // 2]
        )

    nodes = materialize(vectors.withColumn("node", -1 - monotonically_increasing_id()))
    with_length = nodes.select(
        "node", "copies", "vector", F.size("vector").alias("length")
    )
    return nodes, materialize(
        with_length.groupBy("length").applyInArrow(self_join_group, _LINKS_SCHEMA)
    )


def _join_intervals(
    table: pa.Table, left: slice, right: slice, grid: Grid, sketch_axes: np.ndarray
) -> pa.Table:
    """Return each `node` linked across two intervals, with its `links` count and a `root`."""
    node_ids, copies = (table[name].to_numpy() for name in ("node", "copies"))
    link_counts = np.zeros(len(table), np.int64)

    def count_and_sparsify(
        adjacency: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        link_counts[left_indices] += np.einsum(
            "ij,j->i", adjacency, copies[right_indices]
        )
        link_counts[right_indices] += np.einsum(
            "ij,i->j", adjacency, copies[left_indices]
        )
        return spanning_links(adjacency, left_indices, right_indices)

    matrices = _link_matrices(
        unit_vectors(table["vector"]), left, right, grid, sketch_axes
    )
    roots = find_local_roots(starmap(count_and_sparsify, matrices), len(table))
    return pa.table(
        {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
    ).filter(link_counts > 0)


def _candidate_interval_pairs(
    positions: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Split two equal or disjoint intervals into small interval pairs that may contain links."""
    pending = [(left, right)]
    while pending:
        a, b = sorted(
            pending.pop(), key=lambda interval: interval.start - interval.stop
        )
        points_a = positions[:, a]
        points_b = positions[:, b]
        gaps = np.maximum(
            points_a.min(1) - points_b.max(1), points_b.min(1) - points_a.max(1)
        ).clip(0)
        if gaps @ gaps > epsilon**2:
            continue
        if a.stop - a.start > _MIN_INTERVAL_SIZE:
            middle = (a.start + a.stop) // 2
            low = slice(a.start, middle)
            high = slice(middle, a.stop)
            pending += (
                [(low, low), (low, high), (high, high)]
                if a == b
                else [(low, b), (high, b)]
            )
        else:
            yield a, b


def _compute_sketches(normalized: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return lower-dimensional float32 vectors whose dot products upper-bound cosine similarity.

    A sketch is the projection onto `axes` followed by the residual norm. Multiplying two residual
    norms assumes the residuals point in the same direction, which is the most they can contribute.
    """
    projected = normalized @ axes
    residual_norms = np.sqrt((1 - np.vecdot(projected, projected)).clip(0))
    return np.column_stack([projected, residual_norms]).astype(np.float32)


def _link_matrices(
    normalized: np.ndarray,
    left: slice,
    right: slice,
    grid: Grid,
    sketch_axes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (adjacency matrix, rows, columns), covering each link between two intervals once."""
    sketches = _compute_sketches(normalized, sketch_axes)
    # Lower the threshold by more than the rounding error of a dot product of sketches.
    sketch_threshold = grid.threshold - (sketches.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for a, b in _candidate_interval_pairs(
        grid.axes.T @ normalized.T, left, right, grid.epsilon
    ):
        indices_a = a.start + np.flatnonzero(
            (sketches[b] @ sketches[a].T).max(axis=0) >= sketch_threshold
        )
        indices_b = np.arange(b.start, b.stop)
        adjacency = normalized[indices_a] @ normalized[b].T >= grid.threshold
        if a == b:
            adjacency &= indices_a[:, None] < indices_b
        if adjacency.any():
            yield adjacency, indices_a, indices_b
