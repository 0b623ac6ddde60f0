"""Greedy leader clustering of 2D points, equivalent to a serial pass."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, min_by, struct

from brackish.operators.columns import stack
from brackish.operators.grid import cell_of, explode_nearby_cells
from brackish.operators.joins import null_safe_join, without_broadcast
from brackish.operators.ranking import top_n_per_key
from brackish.sources.files import materialize

_AXES = ("x", "y")
# Initial tile width and overlap with neighbouring tiles, both in radii.
_TILE = 32
_OVERLAP = 4
_TILE_GROWTH_FACTOR = 16


def leader_clusters(
    points: DataFrame,
    radius: float,
    points_per_tile: int = 1000,
    points_per_task: int = 500_000,
) -> DataFrame:
    """Assign each point (`id`, `x`, `y`) its `leader` and `cluster_size`.

    A point is a leader unless a leader with a lower id lies within the radius. In that case it
    joins the nearest such leader, with ties broken by lowest id.
    """
    leaders = find_leaders(points, radius, points_per_tile, points_per_task)
    nearest = min_by("leader", struct("gap", "leader")).alias("leader")
    members = leaders_in_range(points, leaders, radius).groupBy("id").agg(nearest)
    cluster_sizes = members.groupBy("leader").agg(count("*").alias("cluster_size"))
    return null_safe_join(members, cluster_sizes, "leader")


def leaders_in_range(points: DataFrame, leaders: DataFrame, radius: float) -> DataFrame:
    """Pair each `id` with every candidate `leader`, its position and the squared distance (`gap`)."""
    pairs = _join_leaders(points, leaders, radius, "inner")
    return pairs.select(
        "id", "leader", "leader_x", "leader_y", _squared_distance().alias("gap")
    )


def find_leaders(
    points: DataFrame,
    radius: float,
    points_per_tile: int = 1000,
    points_per_task: int = 500_000,
) -> DataFrame:
    """Return the points (`id`, `x`, `y`) that have no lower-id leader within the radius.

    Each pass confirms as many leaders as possible, processing tiles in parallel. Points covered by
    the new leaders are removed, and the rest carry over to the next pass. Tiles start small, and
    only the first `points_per_tile` points of each are processed, which thins out dense regions.
    The remaining points form dependency chains across tiles, so tiles widen on each pass as long
    as none would contain more than `points_per_task` unresolved points.
    """
    leaders_by_pass = []
    unresolved = points
    width = _TILE
    while True:
        tiled = _assign_tiles(unresolved, radius, width)
        if width == _TILE:
            tiled = top_n_per_key(tiled, ["tile"], ["id"], points_per_tile)
        leaders_by_pass.append(materialize(_certain_leaders(tiled, radius)))
        unresolved = materialize(
            _join_leaders(unresolved, leaders_by_pass[-1], radius, "anti").drop("cell")
        )
        tile_sizes = (
            _assign_tiles(unresolved, radius, width * _TILE_GROWTH_FACTOR)
            .groupBy("tile")
            .count()
        )
        if (max_tile_size := tile_sizes.agg(F.max("count")).first()[0]) is None:
            return stack(leaders_by_pass)
        if max_tile_size <= points_per_task:
            width *= _TILE_GROWTH_FACTOR


def _assign_tiles(points: DataFrame, radius: float, width: int) -> DataFrame:
    """Replicate each point to every overlapping `tile` that contains it.

    `in_view` is true when the tile also contains the point's entire neighbourhood.
    """
    side_length = width * radius
    tiled = explode_nearby_cells(points, "tile", _AXES, side_length, _OVERLAP * radius)
    centre_offsets = [
        F.abs(col(a) - (col("tile")[i] + 0.5) * side_length)
        for i, a in enumerate(_AXES)
    ]
    is_interior = (
        greatest(*centre_offsets) < side_length / 2 + (_OVERLAP - 1.01) * radius
    )
    return tiled.select("tile", "id", *_AXES, is_interior.alias("in_view"))


def _certain_leaders(tiled: DataFrame, radius: float) -> DataFrame:
    """Return the points that are leaders however the others resolve. The lowest id always is.

    Each tile scans its points in id order and drops those covered by a confirmed leader. Any other
    point is confirmed unless `in_view` is false or it is near an earlier unresolved point.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile = None

        def has_neighbour(grid: dict) -> bool:
            nearby_cells = product(*((index - 1, index, index + 1) for index in cell))
            candidates = (point for key in nearby_cells for point in grid.get(key, ()))
            return any((x - a) ** 2 + (y - b) ** 2 <= radius**2 for a, b in candidates)

        for batch in filter(len, batches):
            columns = batch.select(["tile", *_AXES, "in_view"]).to_pydict()
            confirmed_mask = []
            for tile, x, y, is_interior in zip(*columns.values()):
                if tile != current_tile:
                    current_tile, leaders, unresolved = tile, {}, {}
                cell = x // (1.01 * radius), y // (1.01 * radius)
                is_covered = has_neighbour(leaders)
                confirmed_mask.append(
                    not is_covered and is_interior and not has_neighbour(unresolved)
                )
                if not is_covered:
                    (leaders if confirmed_mask[-1] else unresolved).setdefault(
                        cell, []
                    ).append((x, y))
            yield batch.select(["id", *_AXES]).filter(confirmed_mask)

    # Most tiles contain only one or two points, so avoid the overhead of a UDF call per tile.
    sorted_points = tiled.repartition("tile").sortWithinPartitions("tile", "id")
    return sorted_points.mapInArrow(
        resolve_partition, tiled.select("id", *_AXES).schema
    ).distinct()


def _join_leaders(
    points: DataFrame, leaders: DataFrame, radius: float, how: str
) -> DataFrame:
    """Join points to candidate leaders. Leaders are over a radius apart, so each cell has few."""
    cell_size = 2 * radius
    leader_cells = explode_nearby_cells(
        leaders, "cell", _AXES, cell_size, radius * 1.01
    ).selectExpr(
        "id AS leader", "x AS leader_x", "y AS leader_y", "cell AS leader_cell"
    )
    condition = expr("cell = leader_cell AND leader <= id") & (
        _squared_distance() <= radius**2
    )
    return points.withColumn("cell", cell_of(_AXES, cell_size)).join(
        without_broadcast(leader_cells), condition, how
    )


def _squared_distance() -> Column:
    return expr("pow(x - leader_x, 2) + pow(y - leader_y, 2)")
