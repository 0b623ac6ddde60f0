"""Top-N rows per key, deterministic deduplication and most frequent keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from brackish.functions.cells import ColumnOrName

# Up to this rank, Spark applies the per-group limit within each partition before the shuffle.
_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order`, numbered from 1 in `row_no`.

    A hot key is never shuffled to a single task in full, as each task emits only its local top `n`.
    If `n` exceeds Spark's threshold for that optimization, keys are salted and each bucket is
    limited first.
    """

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("row_no", row_number).where(col("row_no") <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        df = limit_per_group(
            df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))]
        )
    return limit_per_group(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ("row_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row. `dropDuplicates` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order, 1).drop("row_no")


def most_frequent_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the `k` most frequent non-null keys with their count `n`. Ties go to the smaller key."""
    counts = df.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n"))
    return counts.orderBy(desc("n"), key).limit(k)
