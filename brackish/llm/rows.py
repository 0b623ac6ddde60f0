"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct, xxhash64

from brackish.sources.files import materialize


def with_surrogate_key(df: DataFrame, *id_columns: str) -> DataFrame:
    """Wrap each input row in a `row` struct and add a unique surrogate `key`.

    An operator can then work on narrow rows and join its results back in a single shuffle. The key
    is a hash of the id columns. If that is not unique, the table is materialized with a
    monotonically increasing id instead, which also distinguishes exact duplicate rows.
    """
    keyed = df.select(xxhash64(*id_columns).alias("key"), struct("*").alias("row"))
    if keyed.groupBy("key").count().where("count > 1").isEmpty():
        return keyed
    return materialize(keyed.withColumn("key", monotonically_increasing_id()))


def with_struct_fields(
    df: DataFrame, fields: Column, passthrough: str = "*"
) -> DataFrame:
    """Add a struct's fields to the `passthrough` columns, replacing same-named columns."""
    temp_column = f"fields_{uuid.uuid4().hex}"
    # Compute the struct in a separate projection so that unpacked columns cannot shadow its inputs.
    with_struct = df.withColumn(temp_column, fields)
    projected = (
        with_struct
        if passthrough == "*"
        else with_struct.select(passthrough, temp_column)
    )
    return (
        projected.drop(*projected.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def repartition_groups(df: DataFrame, group_column: str, n_groups: int) -> DataFrame:
    """Distribute groups with 0-based ids evenly across partitions.

    Use this for groups that are small but compute-heavy. Spark would otherwise coalesce them into
    a few tasks based on their size.
    """
    return df.repartitionById(
        max(min(n_groups, shuffle_partitions(df)), 1), group_column
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
