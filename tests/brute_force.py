"""Brute-force reference implementations of the iterative and spatial algorithms."""

from __future__ import annotations

import math
import statistics
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction


def haversine_metres(point1: Sequence[float], point2: Sequence[float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            smaller, larger = sorted((component[a], component[b]), key=len)
            larger |= smaller
            component.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in component.values()}.values()
    }


def leader_clusters(
    points: Iterable[tuple[int, float, float]], radius: float
) -> list[tuple]:
    leaders, assignments = [], {}
    for point_id, *coords in sorted(points):
        distance, nearest = min(
            ((math.dist(coords, pos), leader) for leader, pos in leaders),
            default=(math.inf, 0),
        )
        if distance > radius:
            leaders.append((point_id, coords))
        assignments[point_id] = nearest if distance <= radius else point_id
    assigned_leaders = list(assignments.values())
    return [
        (point_id, leader, assigned_leaders.count(leader))
        for point_id, leader in assignments.items()
    ]


def clipped_stats(values: list[float]) -> tuple[int, int, int, float]:
    remaining, iterations = values, 0
    while len(remaining) > 1:
        mean, threshold = (
            statistics.fmean(remaining),
            3 * statistics.stdev(remaining) + 1e-9,
        )
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    return len(values), len(remaining), iterations, statistics.fmean(remaining)


def group_by_key(rows: Iterable[tuple], key_length: int) -> dict[tuple, list]:
    """Group values by the first `key_length` columns. A single value column is unwrapped to a scalar."""
    groups: dict[tuple, list] = {}
    for row in rows:
        values = row[key_length:]
        groups.setdefault(row[:key_length], []).append(
            values[0] if len(values) == 1 else values
        )
    return groups


def convex_hull(points: dict[int, tuple[float, float]]) -> list[int]:
    """Return the hull's vertex IDs in anticlockwise order, using gift wrapping on exact coordinates."""
    id_by_coords = {
        tuple(Fraction(str(v)) for v in points[i]): i
        for i in sorted(points, reverse=True)
    }
    vertices = [min(id_by_coords)]
    while True:
        (x, y), best = vertices[-1], vertices[-1]
        for point in id_by_coords:
            cross_product = (best[0] - x) * (point[1] - y) - (best[1] - y) * (
                point[0] - x
            )
            if cross_product < 0 or (
                cross_product == 0
                and math.dist(point, (x, y)) > math.dist(best, (x, y))
            ):
                best = point
        if best == vertices[0]:
            return [id_by_coords[vertex] for vertex in vertices]
        vertices.append(best)


def cluster_tree(points: Iterable[tuple], radius: float, levels: int) -> list[tuple]:
    """Insert points (id, x, y, lat, long) in ID order. Return level, leader, parent, n, means, hull."""
    coords = {point_id: values for point_id, *values in points}
    members = {level: {} for level in range(1, levels + 1)}
    parents = {}
    for point_id in sorted(coords):
        for level, clusters in members.items():
            distances = {
                leader: math.dist(coords[point_id][:2], coords[leader][:2])
                for leader in clusters
            }
            candidates = [
                leader
                for leader in clusters
                if distances[leader] <= radius * 2 ** (level - 1)
            ]
            best = min(
                candidates,
                key=lambda c: (len(clusters[c]) == 1, distances[c], c),
                default=point_id,
            )
            parents[level - 1, point_id] = best
            clusters.setdefault(best, []).append(point_id)
            if candidates:
                for ancestor_level in range(level + 1, levels + 1):
                    members[ancestor_level][
                        best := parents[ancestor_level - 1, best]
                    ].append(point_id)
                break
    members[0] = {point_id: [point_id] for point_id in coords}
    return [
        (
            *(level, leader, parents.get((level, leader)), len(member_ids)),
            *(
                statistics.fmean(coords[point_id][axis] for point_id in member_ids)
                for axis in (2, 3)
            ),
            tuple(
                convex_hull(
                    {point_id: coords[point_id][:1:-1] for point_id in member_ids}
                )
            ),
        )
        for level, clusters in members.items()
        for leader, member_ids in clusters.items()
    ]
