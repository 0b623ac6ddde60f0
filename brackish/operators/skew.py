"""Skewed key detection and partition sizing for sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brackish.sources.files import materialize

# Expected sample count for a group at the threshold, enough to estimate its size to a few percent.
_SAMPLES_PER_LARGE_GROUP = 1000
# Approximate maximum and minimum rows per sort task. Tasks shrink to make use of idle cores.
_MOST_SORTED, _FEWEST_SORTED = 500_000, 25_000


def num_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for sorting `n_rows` rows.

    Spark's own estimate is based on their compressed size, which is far smaller.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _FEWEST_SORTED)
    return max(parallelism, n_rows // _MOST_SORTED + 1)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than about `max_rows` rows, or None if there are none.

    Sizes are estimated from a sample, which is far cheaper than counting every group. Use the
    result only to choose an execution strategy; it must never affect the output.
    """
    fraction = _SAMPLES_PER_LARGE_GROUP / max(max_rows, _SAMPLES_PER_LARGE_GROUP)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys = sample_counts.where(col("count") > max_rows * fraction).drop("count")
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)
