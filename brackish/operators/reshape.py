"""Pivot measurements from long to wide format.

Every pivot takes an explicit mapping from pivot values to output column names. This avoids a scan
for distinct values and guarantees a column even for parameters that never occur. A conditional
aggregation also needs only one shuffle, whereas `DataFrame.pivot` needs two.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, min_by, when

from brackish.functions.cells import ColumnOrName, as_column


def pivot_sparse(
    pivot_col: ColumnOrName, value_col: ColumnOrName, columns: Mapping[str, str]
) -> list[Column]:
    """Pivot without aggregating: each row's value fills its matching column and the rest are null."""
    pivot_col, value_col = as_column(pivot_col), as_column(value_col)
    return [
        when(pivot_col == label, value_col).alias(column)
        for label, column in columns.items()
    ]


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
    agg_func: Callable[[Column], Column] = avg,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per key, aggregating values with `agg_func` (the mean by default).

    Rows with an unmapped pivot value populate no column, but their key still produces a row. `also`
    lists extra aggregates over all rows of the key, computed in the same shuffle.
    """
    pivot_col, value_col = col(pivot_col), col(value_col)
    agg_exprs = [
        agg_func(when(pivot_col == label, value_col)).alias(column)
        for label, column in columns.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs, *also)


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
    order: str,
) -> DataFrame:
    """Pivot to one row per key, taking each column's first value by `order`, even if it is null."""
    agg_exprs = [
        min_by(value_col, when(col(pivot_col) == label, col(order))).alias(column)
        for label, column in columns.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
