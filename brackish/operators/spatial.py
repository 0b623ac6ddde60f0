"""Exact great-circle radius searches that handle any location and point density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    every,
    expr,
    forall,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from brackish.functions.geo import cartesian_m, chord_m, distance_m
from brackish.operators.columns import stack
from brackish.operators.grid import cell_of, explode_nearby_cells
from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize

_PROBE_COLUMNS = ("_px", "_py", "_pz")
_LOCATION_COLUMNS = ("_x", "_y", "_z")
# With cells this many radii wide, a search intersects three to four cells on average.
_TOP_SIDE_RADII = 4
_SUBCELLS_PER_AXIS = 4
_SMALLEST_SIDE_M = 1e-4
# Chord distance is only a prefilter. Within this margin, great-circle distance is used instead.
_MARGIN_M = 1e-6


class RadiusIndex:
    """Hierarchical grid index for radius searches without a cross join of probes and targets.

    Targets with the same coordinates are merged into one location, and locations are assigned to
    cubic cells. Cells with more than `leaf_size` locations are subdivided recursively. A probe
    (query point) starts at its nearby cells and descends into a subcell only if the bounding box
    is inconclusive. This avoids pairwise comparisons on skewed data, such as a harbour that
    contains a third of all positions.

    Both inputs need `lat` and `long`, and probe rows must be distinct. Targets also need an
    orderable `target` identifier. The `on` columns are equi-join keys between probes and targets.
    Counts and contacts are grouped by the targets' `per` columns.

    Targets may have `shadows`, a short array of exclusion points. A target is not counted for a
    probe that has any of these points in range. Subcells also store their shadows' bounding box.
    """

    def __init__(
        self,
        targets: DataFrame,
        radius_m: float,
        on: Sequence[str] = (),
        per: Sequence[str] = (),
        leaf_size: int = 64,
    ):
        if radius_m <= 0:
            raise ValueError("the radius must be positive")
        self._radius_m = radius_m
        self._reach = chord_m(radius_m)
        self._on, self._per = list(on), list(per)
        self._shadows = [name for name in targets.columns if name == "shadows"]
        # Per grid level: the locations in leaf cells, and the subcell summaries of dense cells.
        self._leaves: list[DataFrame] = []
        self._parts: list[DataFrame] = []

        cell_size = _TOP_SIDE_RADII * self._reach
        cell_keys = [*on, *per, "_cube"]
        coord_cols = [col("lat").alias("_lat"), col("long").alias("_long")]
        agg_exprs = _subcell_aggregates() + (
            _shadow_aggregates() if self._shadows else []
        )
        locations = materialize(
            targets.groupBy(*on, *per, *self._shadows, *coord_cols)
            .agg(F.count("*").alias("n"), F.min("target").alias("target"))
            .withColumns(dict(zip(_LOCATION_COLUMNS, cartesian_m("_lat", "_long"))))
            .withColumn("_cube", cell_of(_LOCATION_COLUMNS, cell_size))
        )
        while cell_size > _SMALLEST_SIDE_M:
            dense_cells = (
                locations.groupBy(*cell_keys).count().where(col("count") > leaf_size)
            )
            if dense_cells.isEmpty():
                break
            cell_size /= _SUBCELLS_PER_AXIS
            subdivided = null_safe_join(
                locations, dense_cells, cell_keys, "semi"
            ).withColumn("_part", cell_of(_LOCATION_COLUMNS, cell_size))
            subdivided = materialize(subdivided)
            self._leaves.append(
                null_safe_join(locations, dense_cells, cell_keys, "anti")
            )
            self._parts.append(subdivided.groupBy(*cell_keys, "_part").agg(*agg_exprs))
            locations = subdivided.drop("_cube").withColumnRenamed("_part", "_cube")
        self._leaves.append(locations)

    def count(self, probes: DataFrame) -> DataFrame:
        """Count the targets in range as `n` for each probe and `per` value, omitting zeros."""
        group_keys = [*probes.columns, *self._per]
        all_included, all_excluded = self._clearly_in_range(col("_far")), lit(False)
        if self._shadows:
            all_included &= col("_no_shadow") | (
                col("_shadow_near") > self._reach + _MARGIN_M
            )
            all_excluded = col("_all_shadowed") & self._clearly_in_range(
                col("_shadow_far")
            )
        needs_refinement = ~all_included & ~all_excluded
        locations, subcells_by_level = self._search(
            probes, narrowed=when(needs_refinement, col("_limit"))
        )
        if self._shadows:
            shadow_distances = transform(
                "shadows",
                lambda point: distance_m("lat", "long", point.lat, point.long),
            )
            locations = locations.where(
                forall(shadow_distances, lambda distance: distance > self._radius_m)
            )
        match_dfs = [
            locations,
            *(subcells.where(all_included) for subcells in subcells_by_level),
        ]
        matches = stack(df.select(*group_keys, "n") for df in match_dfs)
        return matches.groupBy(*group_keys).agg(F.sum("n").alias("n"))

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with the `distance_m` and `target` of every location in range.

        Intended for distance-weighted sums. Aggregate the pairs before shuffling them.
        """
        locations, _ = self._search(probes, narrowed=col("_limit"))
        return locations.select(
            *probes.columns, _great_circle_distance().alias("distance_m"), "target"
        )

    def contacts(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with each `per` value with a target in range. May return duplicates."""
        group_keys = [*probes.columns, *self._per]
        member_in_range = self._clearly_in_range(col("_member"))
        has_match = bool_or(member_in_range).over(Window.partitionBy(*group_keys))
        locations, subcells_by_level = self._search(
            probes, narrowed=when(~has_match, col("_limit"))
        )
        return stack(
            df.select(*group_keys)
            for df in [
                locations,
                *(subcells.where(member_in_range) for subcells in subcells_by_level),
            ]
        )

    def nearest(self, probes: DataFrame) -> DataFrame:
        """Return each probe's nearest `target` in range and its `distance_m`.

        Ties are broken by the smallest `target`.
        """
        min_member_distance = F.min("_member").over(Window.partitionBy(*probes.columns))
        locations, _ = self._search(
            probes, narrowed=least("_limit", min_member_distance + _MARGIN_M)
        )
        nearest_target = F.min(
            struct(_great_circle_distance().alias("distance_m"), "target")
        )
        matches = locations.groupBy(*probes.columns).agg(nearest_target.alias("_best"))
        return matches.select(*probes.columns, "_best.*")

    def _search(
        self, probes: DataFrame, narrowed: Column
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the in-range locations the probes reach and the subcells visited at each level.

        Each search is bounded by its `_limit` distance. For each visited subcell, `narrowed` gives
        the limit to use when descending into it, or null to prune it.
        """
        cell_size = _TOP_SIDE_RADII * self._reach
        max_chord = self._reach + _MARGIN_M
        frontier = probes.withColumns(
            {**dict(zip(_PROBE_COLUMNS, cartesian_m())), "_limit": lit(max_chord)}
        )
        passthrough_cols = [*frontier.columns, *self._per]
        frontier = explode_nearby_cells(
            frontier, "_cube", _PROBE_COLUMNS, cell_size, max_chord
        )
        join_keys = [*self._on, "_cube"]

        distances = _distances_to_subcell() + (
            _distances_to_shadows() if self._shadows else []
        )
        candidate_dfs, subcells_by_level = [], []
        for leaves, subcells in zip(self._leaves, self._parts):
            candidate_dfs.append(null_safe_join(frontier, leaves, join_keys, "inner"))
            visited = materialize(
                null_safe_join(frontier, subcells, join_keys, "inner")
                .select(*passthrough_cols, "n", col("_part").alias("_cube"), *distances)
                .where("_near <= _limit")
                .withColumn("_limit", narrowed)
            )
            subcells_by_level.append(visited)
            frontier = visited.where("_near <= _limit").select(
                *passthrough_cols, "_cube"
            )
            join_keys = [*self._on, *self._per, "_cube"]
        candidate_dfs.append(
            null_safe_join(frontier, self._leaves[-1], join_keys, "inner")
        )

        chord_distance = _euclidean_norm("{probe} - {spot}")
        in_range = self._clearly_in_range(chord_distance) | (
            _great_circle_distance() <= self._radius_m
        )
        return (
            stack(candidate_dfs).where((chord_distance <= col("_limit")) & in_range),
            subcells_by_level,
        )

    def _clearly_in_range(self, chord_distance: Column) -> Column:
        return chord_distance <= self._reach - _MARGIN_M


def _subcell_aggregates() -> list[Column]:
    """Build aggregates for a subcell's target count, bounding box and one member's coordinates."""
    agg_funcs = ("min", "max", "first")
    coord_aggs = [
        expr(f"{func}({axis}) AS {axis}_{func}")
        for axis in _LOCATION_COLUMNS
        for func in agg_funcs
    ]
    return [F.sum("n").alias("n"), *coord_aggs]


def _shadow_aggregates() -> list[Column]:
    """Build aggregates for a subcell's shadow bounds and whether no or all targets have shadows."""
    has_shadows = size("shadows") > 0
    agg_exprs = [
        every(~has_shadows).alias("_no_shadow"),
        every(has_shadows).alias("_all_shadowed"),
    ]
    for axis_index, axis in enumerate(_LOCATION_COLUMNS):
        coords = transform(
            "shadows", lambda point: cartesian_m(point.lat, point.long)[axis_index]
        )
        agg_exprs.append(F.min(array_min(coords)).alias(f"{axis}_shadow_min"))
        agg_exprs.append(F.max(array_max(coords)).alias(f"{axis}_shadow_max"))
    return agg_exprs


def _distances_to_subcell() -> list[Column]:
    return [
        *_distances_to_bounds(""),
        _euclidean_norm("{probe} - {spot}_first").alias("_member"),
    ]


def _distances_to_shadows() -> list[Column]:
    return [*_distances_to_bounds("_shadow"), col("_no_shadow"), col("_all_shadowed")]


def _distances_to_bounds(kind: str) -> list[Column]:
    """Return the minimum and maximum distance from a probe to a subcell's bounding box."""
    low = f"{{spot}}{kind}_min"
    high = f"{{spot}}{kind}_max"
    return [
        _euclidean_norm(f"greatest({low} - {{probe}}, {{probe}} - {high}, 0D)").alias(
            f"{kind}_near"
        ),
        _euclidean_norm(f"greatest({{probe}} - {low}, {high} - {{probe}})").alias(
            f"{kind}_far"
        ),
    ]


def _euclidean_norm(delta_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on each axis."""
    deltas = [
        delta_template.format(probe=probe_col, spot=location_col)
        for probe_col, location_col in zip(_PROBE_COLUMNS, _LOCATION_COLUMNS)
    ]
    return expr(f"sqrt({' + '.join(f'({delta}) * ({delta})' for delta in deltas)})")


def _great_circle_distance() -> Column:
    return distance_m("lat", "long", "_lat", "_long")
