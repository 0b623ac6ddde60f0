"""Preview rows for the report's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from brackish.operators.joins import null_safe_join
from brackish.operators.ranking import top_n_per_key
from brackish.plans.curation.archive import read_archive
from brackish.plans.facilities.wastewater import read_facilities


def preview(df: DataFrame, key: str, n: int, order_col: str = "row_id") -> DataFrame:
    """Return the first `n` rows per key, with `row_no` and the key's `total_rows` prepended."""
    row_counts = df.groupBy(key).agg(count("*").alias("total_rows"))
    first_rows = null_safe_join(
        top_n_per_key(df, [key], [order_col], n), row_counts, key
    )
    return first_rows.select("row_no", "total_rows", *df.drop(order_col).columns)


def provider_previews(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return each provider's first archived observations, with its total row count."""
    return preview(read_archive(spark, data_dir), "coalition", n)


def facility_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first wastewater facilities in the latest snapshot, with the total row count."""
    facilities = read_facilities(spark, data_dir)
    return preview(facilities.withColumn("whole", lit(True)), "whole", n).drop("whole")
