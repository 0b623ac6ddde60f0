"""Greedy hierarchical clustering with a radius that doubles per level, equivalent to a serial pass.

Points are inserted in id order, trying each radius from smallest to largest. If no cluster leader
is in range, the point becomes the leader of a new cluster and moves up a level. Otherwise it joins
the best cluster and all of its ancestors. Multi-point clusters are preferred over singletons, with
ties broken by distance and then by lowest leader id.

Only leaders move up, so the tree can be built bottom-up, one level at a time.
Each level joins several tables that scale with the layer size, so none of them is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    rint,
    sort_array,
    struct,
)

from brackish.operators.columns import stack
from brackish.operators.grid import cell_of
from brackish.operators.joins import null_safe_join, without_broadcast
from brackish.operators.leaders import find_leaders, leaders_in_range
from brackish.operators.nesting import Node, merge_siblings, build_hierarchy
from brackish.session import run_concurrently
from brackish.sources.files import materialize

_NEVER = 2**63 - 1
# Fixed-point units per degree. Hulls use integers so that rounding cannot depend on merge order.
_UNITS = 10**12
# Initial tile width in radii, and the factor by which it can grow per pass.
_TILE, _WIDENING = 64, 16


def build_cluster_tree(
    points: DataFrame, radius: float, levels: int, points_per_task: int = 50_000
) -> DataFrame:
    """Build a cluster tree of each `layer`'s points (`id`, `x`, `y`, `lat`, `long`).

    Clustering starts at `radius`. The result has one row per point at `level` 0 and one per cluster
    at levels 1 to `levels`. Each row contains the `leader`, the leader of its `parent` (null at the
    top level), the point count `n`, the mean `lat` and `long`, and `hull`, the ids of the convex
    hull vertices in anticlockwise order. Hulls are merged from child hulls, so a cluster's points
    never need to be collected.

    Each layer is processed in a distributed way until at most `points_per_task` clusters remain,
    then a single task builds the remaining levels. This threshold does not affect the result.
    """
    east, north = (rint(col(axis) * _UNITS).cast("bigint") for axis in ("long", "lat"))
    vertex = array(east, north, "id")
    fields = ["id", "x", "y", lit(_NEVER), expr("1L"), "lat", "long", array(vertex)]
    nodes = materialize(points.select("layer", *fields).toDF("layer", *Node._fields))
    large_layers = nodes.groupBy("layer").count().where(col("count") > points_per_task)
    layer_filters = [
        col("layer").eqNullSafe(layer) for layer, _ in large_layers.collect()
    ]

    def build_in_task(level_nodes: DataFrame, level: int) -> DataFrame:
        schema = level_nodes.selectExpr(
            "int(NULL) AS level", "bigint(NULL) AS parent", "*"
        ).schema
        remaining = range(level, levels + 1)
        return level_nodes.groupBy("layer").applyInArrow(
            lambda table: build_hierarchy(table, radius, remaining), schema
        )

    def build_distributed(level_nodes: DataFrame) -> DataFrame:
        level_dfs = []
        for level in range(levels):
            if level_nodes.count() <= points_per_task:
                return stack([*level_dfs, build_in_task(level_nodes, level)])
            parents = _assign_parents(level_nodes, radius * 2**level, points_per_task)
            children = materialize(level_nodes.join(without_broadcast(parents), "id"))
            level_dfs.append(children.withColumn("level", lit(level)))
            level_nodes = materialize(_merged(children))
        return stack(
            [*level_dfs, level_nodes.withColumn("level", lit(levels))], fill_absent=True
        )

    trees = [
        build_in_task(
            (
                null_safe_join(nodes, large_layers, "layer", "anti")
                if layer_filters
                else nodes
            ),
            0,
        )
    ]
    if layer_filters:
        trees += run_concurrently(
            nodes.sparkSession,
            *(partial(build_distributed, nodes.where(x)) for x in layer_filters),
        )
    return stack(trees).selectExpr(
        "layer",
        "level",
        "id AS leader",
        "parent",
        "n",
        "sum_lat / n AS lat",
        "sum_long / n AS long",
        "transform(corners, corner -> corner[2]) AS hull",
    )


def _merged(children: DataFrame) -> DataFrame:
    """Merge one layer's nodes into their parents, pre-aggregating each partition before the shuffle."""
    df = children.select("parent", *Node._fields)
    df = df.sortWithinPartitions("parent").mapInArrow(merge_siblings, df.schema)
    df = df.repartition("parent").sortWithinPartitions("parent")
    layer = lit(children.select("layer").first()[0]).cast(
        children.schema["layer"].dataType
    )
    return df.mapInArrow(merge_siblings, df.schema).select(
        layer.alias("layer"), *Node._fields
    )


def _assign_parents(nodes: DataFrame, radius: float, points_per_task: int) -> DataFrame:
    """Assign a `parent` to each `id` in one layer. A leader is its own parent."""
    points = nodes.select("id", "x", "y")
    options = materialize(
        leaders_in_range(points, find_leaders(points, radius), radius)
    )
    inherited = nodes.where(col("grown_at") < _NEVER).selectExpr(
        "id AS leader", "grown_at"
    )
    first_members = _find_first_members(options, inherited, radius, points_per_task)
    is_singleton = coalesce(expr("grown_at >= id"), lit(True))
    best_leader = min_by("leader", struct(is_singleton, "gap", "leader")).alias(
        "parent"
    )
    return (
        null_safe_join(options, without_broadcast(first_members), "leader")
        .groupBy("id")
        .agg(best_leader)
    )


def _find_first_members(
    options: DataFrame, inherited: DataFrame, radius: float, points_per_task: int
) -> DataFrame:
    """Return the id of the first point to join each `leader`'s singleton cluster, as `grown_at`.

    A point claims its nearest candidate in `options` only if all its candidates are singletons.
    After that, one of them no longer is, so only the first of the points sharing a candidate set
    can be a claimant. This leaves few claimants even in dense regions. Each pass resolves the
    claims that can be decided within a tile, then widens the tiles.
    """
    nearest_first = sort_array(
        collect_list(struct("gap", "leader", "leader_x", "leader_y"))
    )
    claimants = (
        options.where("id != leader")
        .groupBy("id")
        .agg(nearest_first.alias("options"))
        .groupBy(sort_array("options.leader"))
        .agg(F.min(struct("id", "options")).alias("first"))
        .selectExpr("first.*", "first.options[0] AS nearest")
    )
    resolved_dfs, width = [inherited], _TILE * radius
    while True:
        candidates = claimants.selectExpr("id", "explode(options.leader) AS leader")
        decided = candidates.join(without_broadcast(resolved_dfs[-1]), "leader").where(
            "grown_at <= id"
        )
        claimants = materialize(
            claimants.join(without_broadcast(decided.select("id")), "id", "anti")
        )
        tile_sizes = claimants.groupBy(_tile("nearest", width * _WIDENING)).count()
        if (max_tile_size := tile_sizes.agg(F.max("count")).first()[0]) is None:
            return (
                stack(resolved_dfs)
                .groupBy("leader")
                .agg(F.min("grown_at").alias("grown_at"))
            )
        if max_tile_size <= points_per_task:
            width *= _WIDENING
        resolved_dfs.append(materialize(_resolve_local_claims(claimants, width)))


def _resolve_local_claims(claimants: DataFrame, width: float) -> DataFrame:
    """Return the claims that succeed regardless of other tiles. The earliest claim always does."""
    first_claims = claimants.groupBy("nearest.leader").agg(
        F.min("id").alias("first_claim")
    )
    tiled = claimants.withColumn("tile", _tile("nearest", width))
    cross_tile_deps = (
        tiled.withColumn("option", explode("options"))
        .where(col("tile") != _tile("option", width))
        .select("id", "option.leader")
        .join(without_broadcast(first_claims), "leader")
        .groupBy("id")
        .agg(expr("bool_or(first_claim < id) AS waits"))
    )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile = None
        for batch in filter(len, batches):
            columns = batch.select(["tile", "leaders", "waits"]).to_pydict()
            confirmed_mask = []
            for tile, leaders, is_blocked in zip(*columns.values()):
                if tile != current_tile:
                    current_tile = tile
                    claimed = set()
                    unresolved = set()
                all_singletons = claimed.isdisjoint(leaders)
                confirmed_mask.append(
                    all_singletons and not is_blocked and unresolved.isdisjoint(leaders)
                )
                if all_singletons:
                    (claimed if confirmed_mask[-1] else unresolved).add(leaders[0])
            yield batch.select(["leader", "grown_at"]).filter(confirmed_mask)

    return (
        tiled.join(without_broadcast(cross_tile_deps), "id", "left")
        .selectExpr(
            "tile", "id", "nearest.leader", "options.leader AS leaders", "waits"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
        .withColumnRenamed("id", "grown_at")
        .mapInArrow(resolve_partition, "leader bigint, grown_at bigint")
    )


def _tile(candidate_col: str, width: float) -> Column:
    return cell_of([f"{candidate_col}.leader_x", f"{candidate_col}.leader_y"], width)
