"""Order-dependent operations that scale to skewed groups of any size.

A window function processes each group in a single task, and one station can account for a third of
a table. Rows are therefore range-partitioned, which splits them at quantiles into blocks of roughly
equal size regardless of how the sort values are distributed. Each block is processed separately,
and cross-block state comes from a summary table with one row per group and block. A group has at
most as many blocks as the sort has partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from brackish.operators.joins import null_safe_join
from brackish.operators.skew import find_skewed_keys
from brackish.sources.files import materialize

MAX_WINDOW_ROWS = 2**16


def sort_into_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows, adding the partition id `_block` and a per-block sequence number `_tick`.

    The result is materialized because Spark may choose different range boundaries on recomputation.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_tick": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `row_no`, counting from 1 within each group, and the group's size as `group_rows`.

    Without keys, the whole table is one group. Each entry in `maxima` adds a column with the
    per-group maximum of that expression.
    """
    maxima = maxima or {}
    sorted_df = sort_into_blocks(df, [*keys, *order])
    block_keys = [*keys, "_block"]
    window = Window.partitionBy(*keys)
    block_stats = sorted_df.groupBy(*block_keys).agg(
        count("*").alias("_rows"),
        F.max("_tick").alias("_last"),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    block_stats = block_stats.select(
        *block_keys,
        (F.sum("_rows").over(window.orderBy("_block")) - col("_last")).alias("_shift"),
        F.sum("_rows").over(window).alias("group_rows"),
        *(F.max(name).over(window).alias(name) for name in maxima),
    )
    return null_safe_join(sorted_df, materialize(block_stats), block_keys).select(
        *df.columns, expr("_tick + _shift AS row_no"), "group_rows", *maxima
    )


def fill_updown(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Backward-fill nulls within each group sorted by `order`, then forward-fill any that remain.

    Most groups are tiny, so only those larger than about `max_window_rows` are split into blocks.
    """

    def fill_nulls(
        input_df: DataFrame, partition_cols: Sequence[str], prefixes: Sequence[str]
    ) -> DataFrame:
        # lead and lag share one sort and run in linear time. IGNORE NULLS requires their SQL form.
        window = Window.partitionBy(*partition_cols).orderBy(order)
        nearest_values = {
            prefix + c: expr(f"{func}(`{c}`) IGNORE NULLS").over(window)
            for prefix, func in (("_next_", "lead"), ("_prior_", "lag"))
            for c in columns
        }
        filled_cols = {
            c: coalesce(c, *(prefix + c for prefix in prefixes)) for c in columns
        }
        return (
            input_df.withColumns(nearest_values)
            .withColumns(filled_cols)
            .select(*df.columns)
        )

    skewed_keys = find_skewed_keys(df, keys, max_window_rows)
    if skewed_keys is None:
        return fill_nulls(df, keys, ["_next_", "_prior_"])

    unskewed_df = fill_nulls(
        null_safe_join(df, skewed_keys, keys, "anti"), keys, ["_next_", "_prior_"]
    )
    block_keys = [*keys, "_block"]
    skewed_df = sort_into_blocks(
        null_safe_join(df, skewed_keys, keys, "semi"), [*keys, order]
    )
    skewed_df = null_safe_join(
        skewed_df, _block_fill_values(skewed_df, keys, columns), block_keys
    )
    return unskewed_df.unionByName(
        fill_nulls(skewed_df, block_keys, ["_next_", "_later_", "_prior_", "_earlier_"])
    )


def _block_fill_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the group's nearest non-null values before and after each block, per column."""
    non_null_positions = {c: when(isnotnull(c), col("_tick")) for c in columns}
    block_stats = df.groupBy(*keys, "_block").agg(
        *(min_by(c, non_null_positions[c]).alias(f"_first_{c}") for c in columns),
        *(max_by(c, non_null_positions[c]).alias(f"_last_{c}") for c in columns),
    )
    later, earlier = (
        _preceding_blocks_window(keys, direction("_block")) for direction in (desc, asc)
    )
    fill_values = [
        last(f"_first_{c}", True).over(later).alias(f"_later_{c}") for c in columns
    ]
    fill_values += [
        last(f"_last_{c}", True).over(earlier).alias(f"_earlier_{c}") for c in columns
    ]
    return materialize(block_stats.select(*keys, "_block", *fill_values))


def _preceding_blocks_window(keys: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
