"""A keyed table whose snapshots are bucketed by key, so merging changes avoids shuffling them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.operators.skew import find_skewed_keys
from brackish.sources import files
from brackish.sources.datasets import Dataset, KeyedTable, Version
from brackish.sources.formats import new_folder_writer, read_metadata, write_facts

_KEY, _CROWDED = "bucket_key", "crowded_key"


@dataclass(frozen=True)
class Bucketed:
    """Parquet format that is bucketed by `keys` and sorted within each bucket.

    Spark only uses bucketing for plain equi-joins, where nulls never match, so rows are bucketed by
    an extra non-null column that encodes all the keys. A key with more than about `max_key_rows`
    rows would skew its bucket. Those rows are salted and written to a separate partition instead,
    which is shuffled on join so that adaptive query execution can split it.
    """

    keys: tuple[str, ...]
    buckets: int
    max_key_rows: int = 2**20

    def write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        output_df = df.withColumn(_CROWDED, lit(False))
        if (
            skewed_keys := find_skewed_keys(df, self.keys, self.max_key_rows)
        ) is not None:
            flagged_df = null_safe_join(
                df, skewed_keys.withColumn(_CROWDED, lit(True)), self.keys
            )
            output_df = flagged_df.fillna(False, [_CROWDED])
        salt = xxhash64(spark_partition_id(), *df.columns).cast("string")
        output_df = output_df.withColumn(
            _KEY, when(F.col(_CROWDED), salt).otherwise(self._spelt())
        )
        # Repartition to match the bucketing so that each task writes a single bucket.
        output_df = output_df.repartition(self.buckets, _KEY)
        writer = (
            new_folder_writer(output_df, [_CROWDED])
            .bucketBy(self.buckets, _KEY)
            .sortBy(_KEY)
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )
        write_facts(
            spark, path, {"buckets": self.buckets, "schema": df.schema.jsonValue()}
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        if schema is None and (schema_json := read_metadata(spark, path).get("schema")):
            schema = StructType.fromJson(schema_json)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path, recursiveFileLookup=True).drop(_KEY)

    def without(
        self, path: str, schema: StructType, updates_df: DataFrame
    ) -> DataFrame:
        """Anti-join the stored rows with `updates_df` by key, without shuffling the buckets."""
        spark = updates_df.sparkSession
        keys_df = updates_df.select(*self.keys).distinct()
        unskewed_path, skewed_path = (
            f"{path}/{_CROWDED}={value}" for value in ("false", "true")
        )
        num_buckets = read_metadata(spark, path).get("buckets")
        if num_buckets is None or not files.exists(spark, unskewed_path):
            return null_safe_join(
                self.read(spark, path, schema), keys_df, self.keys, "anti"
            )

        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, {_KEY} string) USING parquet"
                f" CLUSTERED BY ({_KEY}) SORTED BY ({_KEY}) INTO {num_buckets} BUCKETS LOCATION :path",
                {"path": files.qualify_path(spark, unskewed_path)},
            )
            bucketed_df = spark.table(table_name)
        unmatched_dfs = [
            bucketed_df.join(
                keys_df.select(self._spelt().alias(_KEY)), _KEY, "anti"
            ).drop(_KEY)
        ]
        if files.exists(spark, skewed_path):
            unmatched_dfs.append(
                null_safe_join(
                    self.read(spark, skewed_path, schema), keys_df, self.keys, "anti"
                )
            )
        return stack(unmatched_dfs)

    def _spelt(self) -> Column:
        string_cols = (F.col(key).cast("string") for key in self.keys)
        length_prefixed = (
            concat(length(col).cast("string"), lit(":"), col) for col in string_cols
        )
        return concat(*(coalesce(col, lit("-")) for col in length_prefixed))


class BucketedTable(KeyedTable):
    """A `KeyedTable` that writes its full snapshots in the `Bucketed` format."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Bucketed, max_changes: int = 32
    ):
        super().__init__(spark, path, layout.keys, max_changes)
        self._layout = layout
        self._wholes = Dataset(spark, path, layout)

    @classmethod
    def by(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> BucketedTable:
        """Return a table with one bucket per shuffle partition of the session."""
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(spark, path, Bucketed(tuple(keys), num_buckets))

    def _merged(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return super()._merged(versions, schema)
        *deltas, snapshot = versions
        if not deltas:
            return self._layout.read(self._wholes.spark, snapshot.path, schema)
        updates_df = super()._merged(deltas, schema)
        return updates_df.unionByName(
            self._layout.without(snapshot.path, schema, updates_df)
        )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop that table from the catalog on exit.

    Spark only tracks bucketing in the catalog. The files and any DataFrames over them remain valid.
    """
    table_name = f"brackish_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
