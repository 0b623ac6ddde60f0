"""Coordinate helpers, great-circle distances and Web Mercator projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, ln, radians, sin, sqrt, tan, when

from brackish.functions.cells import ColumnOrName, as_column, clamp

EARTH_RADIUS_M = 6_371_000.0
# Maximum Web Mercator latitude, at which the projected map is square.
MERCATOR_LIMIT = 85.0511287798
TILE_PIXELS = 256


def has_valid_coordinates(
    lat: ColumnOrName = "lat", long: ColumnOrName = "long"
) -> Column:
    """Return true if both coordinates are non-null and in range."""
    return as_column(lat).between(-90.0, 90.0) & as_column(long).between(-180.0, 180.0)


def distance_m(
    lat: ColumnOrName,
    long: ColumnOrName,
    other_lat: ColumnOrName,
    other_long: ColumnOrName,
) -> Column:
    """Return the great-circle distance in metres using the haversine formula."""
    sin_dy = sin(radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_dx = sin(radians(as_column(other_long) - as_column(long)) / 2)
    hav = sin_dy * sin_dy + cos(radians(lat)) * cos(radians(other_lat)) * (
        sin_dx * sin_dx
    )
    # Rounding error can push the haversine of antipodal points just above one.
    return 2 * EARTH_RADIUS_M * asin(sqrt(when(hav > 1, 1.0).otherwise(hav)))


def cartesian_m(lat: ColumnOrName = "lat", long: ColumnOrName = "long") -> list[Column]:
    """Return Earth-centred (x, y, z) in metres, continuous across the date line and poles."""
    lat_rad = radians(lat)
    long_rad = radians(long)
    r_xy = EARTH_RADIUS_M * cos(lat_rad)
    return [r_xy * cos(long_rad), r_xy * sin(long_rad), EARTH_RADIUS_M * sin(lat_rad)]


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def mercator_pixels(
    zoom: int, lat: ColumnOrName = "lat", long: ColumnOrName = "long"
) -> tuple[Column, Column]:
    """Return unrounded Web Mercator pixel coordinates (x, y) at the given zoom level."""
    width = float(TILE_PIXELS * 2**zoom)
    lat_rad = radians(clamp(lat, -MERCATOR_LIMIT, MERCATOR_LIMIT))
    x = width * (as_column(long) + 180) / 360
    y = width * (1 - ln(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2
    return x, y
