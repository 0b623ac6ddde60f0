"""Sigma clipping: per-group means with iterative outlier removal."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, lit, sqrt, struct

from brackish.functions.cells import ZERO_TOLERANCE
from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.operators.skew import find_skewed_keys
from brackish.schemas import to_ddl
from brackish.sources.files import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = {
    "n": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "mean_value": "double",
}


def sigma_clipped_means(
    readings: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    max_task_rows: int = 100_000,
) -> DataFrame:
    """Clip each group's non-null `value`s until all are within `sigmas` standard deviations of the mean.

    Returns the group size `n`, the count `n_kept` and `mean_value` of the remaining values, and
    `rounds`, the number of iterations that removed outliers.

    Groups of up to roughly `max_task_rows` rows are clipped to convergence within one task. Larger
    groups are first pre-aggregated to value counts, since sensors produce few distinct values. Groups
    that are still too large stay distributed, with each iteration running as a Spark aggregation.
    """
    if sigmas < 1:
        raise ValueError("clipping at under one deviation could discard a whole group")

    @arrow_udf(to_ddl(_RESULT_SCHEMA))
    def clip(groups: pa.Array) -> pa.Array:
        return _clip_lists(groups, sigmas)

    results = []
    values = readings.select(*keys, "value", lit(1).alias("times"))
    if (skewed_keys := find_skewed_keys(readings, keys, max_task_rows)) is not None:
        value_counts = null_safe_join(readings, skewed_keys, keys, "semi").groupBy(
            *keys, "value"
        )
        value_counts = materialize(value_counts.agg(F.count("*").alias("times")))
        if (
            high_cardinality_keys := find_skewed_keys(value_counts, keys, max_task_rows)
        ) is not None:
            results += _clip_distributed(
                null_safe_join(value_counts, high_cardinality_keys, keys, "semi"),
                keys,
                sigmas,
            )
            value_counts = null_safe_join(
                value_counts, high_cardinality_keys, keys, "anti"
            )
        values = null_safe_join(values, skewed_keys, keys, "anti").unionByName(
            value_counts
        )
    groups = values.groupBy(*keys).agg(
        collect_list(struct("value", "times")).alias("values")
    )
    return stack(
        [
            groups.withColumn("result", clip("values")).select(*keys, "result.*"),
            *results,
        ]
    )


def _clip_lists(groups: pa.Array, sigmas: float) -> pa.StructArray:
    """Run vectorised sigma clipping on a batch of groups, each a list of (`value`, `times`) structs."""
    n_groups = len(groups)
    group_ids = np.repeat(np.arange(n_groups), groups.value_lengths().to_numpy())
    values, weights = (field.to_numpy() for field in groups.flatten().flatten())
    n = np.bincount(group_ids, weights, n_groups).astype(np.int64)
    rounds = np.zeros(n_groups, np.int32)
    while True:
        n_kept = np.bincount(group_ids, weights, n_groups).astype(np.int64)
        mean = np.bincount(group_ids, weights * values, n_groups) / n_kept
        abs_dev = np.abs(values - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, weights * abs_dev * abs_dev, n_groups)
            / np.maximum(n_kept - 1, 1)
        )
        is_outlier = abs_dev > (sigmas * stddev + ZERO_TOLERANCE)[group_ids]
        if not is_outlier.any():
            return pa.StructArray.from_arrays(
                [n, n_kept, rounds, mean], [*_RESULT_SCHEMA]
            )
        rounds[np.unique(group_ids[is_outlier])] += 1
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        group_ids = group_ids[~is_outlier]


def _clip_distributed(
    values: DataFrame, keys: Sequence[str], sigmas: float
) -> Iterator[DataFrame]:
    """Clip using Spark aggregations, yielding results for the groups that converge in each iteration."""
    values = null_safe_join(
        values, values.groupBy(*keys).agg(F.sum("times").alias("n")), keys
    )
    abs_dev = F.abs(col("value") - col("mean_value"))
    variance = F.sum(col("times") * abs_dev * abs_dev) / expr("greatest(n_kept - 1, 1)")

    for iteration in count():
        means = values.groupBy(*keys).agg(
            F.sum("times").alias("n_kept"),
            expr("sum(times * value) / sum(times) AS mean_value"),
        )
        stats = materialize(
            null_safe_join(values, means, keys)
            .groupBy(*keys, "n", "n_kept", "mean_value")
            .agg(
                (sigmas * sqrt(variance) + ZERO_TOLERANCE).alias("bound"),
                F.max(abs_dev).alias("widest"),
            )
        )
        converged = stats.where("widest <= bound").withColumn("rounds", lit(iteration))
        yield converged.select(*keys, *_RESULT_SCHEMA)

        unconverged = stats.where("widest > bound").select(*keys, "mean_value", "bound")
        if unconverged.isEmpty():
            return
        remaining = null_safe_join(values, unconverged, keys, "inner").where(
            abs_dev <= col("bound")
        )
        values = materialize(remaining.select(*values.columns))
