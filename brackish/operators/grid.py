"""Regular grid indexing, which turns a distance search into an equi-join on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr


def cell_of(axes: Sequence[str], cell_size: float) -> Column:
    """Return the grid cell containing a point, as an array with one index per axis."""
    return expr(
        f"array({', '.join(f'floor({axis} / {float(cell_size)!r}D)' for axis in axes)})"
    )


def explode_nearby_cells(
    points: DataFrame,
    output_col: str,
    axes: Sequence[str],
    cell_size: float,
    margin: float,
) -> DataFrame:
    """Explode each point into one row per grid cell within `margin` of it along every axis."""
    cell_size = f"{float(cell_size)!r}D"
    margin = f"{float(margin)!r}D"
    index_cols = [f"_along_{axis}" for axis in axes]
    for axis, index_col in zip(axes, index_cols):
        bounds = f"floor(({axis} - {margin}) / {cell_size}), floor(({axis} + {margin}) / {cell_size})"
        points = points.selectExpr("*", f"explode(sequence({bounds})) AS {index_col}")
    return points.withColumn(output_col, array(*index_cols)).drop(*index_cols)
