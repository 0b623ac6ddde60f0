"""Locate and read a job's input tables in its data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brackish import schemas, study
from brackish.operators.columns import (
    conform_schema,
    normalize_headers,
    require_columns,
    select_rename,
)
from brackish.schemas import Schema, Table
from brackish.sources import files
from brackish.sources.datasets import Dataset
from brackish.sources.delimited import locate_columns, read_delimited, read_files
from brackish.sources.listing import FileSet, is_hidden

SEPARATORS = {"csv": ",", "tsv": "\t"}

_STATION_TABLES_BY_PROVIDER = {
    study.BUZZARDS: schemas.BUZZARDS_STATIONS,
    study.CHESAPEAKE: schemas.CHESAPEAKE_STATIONS,
    study.RIDOH: schemas.RIDOH_STATIONS,
}


def table_paths(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> list[str]:
    """Return the path of every file or directory in `data_dir` named after one of `tables`."""
    names = {name for table in tables for name in (table.name, table.published_as)}
    entries = files.list_child_names(spark, data_dir)
    return [
        f"{data_dir}/{entry}" for entry in entries if entry.partition(".")[0] in names
    ]


def find_table(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[str, str] | None:
    """Return a table's path and file format, or None if it is not in `data_dir`.

    Look for a file or directory named `<name>.parquet`, `<name>.csv` or `<name>.tsv`, then fall
    back to the current version of the table published there by another job.
    """
    for suffix in ("parquet", *SEPARATORS):
        if files.exists(spark, path := f"{data_dir}/{table.name}.{suffix}"):
            return path, suffix
    version = (
        table.published_as
        and Dataset(spark, f"{data_dir}/{table.published_as}").current()
    )
    return (version.path, "tsv") if version else None


def read_table(
    spark: SparkSession, data_dir: str, table: Table, numbered: bool = True
) -> DataFrame:
    """Read a raw input table, raising an error if a required column is missing.

    Source columns may use the provider's header names. For text files, `numbered=False` avoids the
    cost of deriving `row_id` from row order.
    """
    path, suffix = _require_table(spark, data_dir, table)
    if suffix in SEPARATORS:
        return read_delimited(spark, path, table, SEPARATORS[suffix], numbered=numbered)
    return _select_declared_columns(spark.read.parquet(path), table, path)


class TableFiles:
    """The data `files` of an input table, which can be read individually.

    The files are `separable` unless `row_id` may be derived from a row's position across all files.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: Table):
        self._table = table
        self._path, self._suffix = _require_table(spark, data_dir, table)
        all_files = FileSet.at(spark, self._path)
        visible_files = all_files.where(lambda entry: not is_hidden(entry.name))
        data_files = (
            all_files.table_parts() if self._suffix in SEPARATORS else visible_files
        )
        self.files = data_files.where(lambda entry: entry.n_bytes > 0)
        self.separable = self._suffix not in SEPARATORS or "row_id" not in table.schema

    def read(self, file_names: Iterable[str], numbered: bool = False) -> DataFrame:
        """Read one or more files by name, adding an `origin` column for use with `name_of`."""
        requested_names = set(file_names)
        selected_files = self.files.where(lambda entry: entry.name in requested_names)
        if self._suffix in SEPARATORS:
            df = read_files(
                selected_files, self._table, SEPARATORS[self._suffix], numbered
            )
            return df.withColumnRenamed("file_name", "origin")
        raw_df = selected_files.scan(
            "parquet", basePath=selected_files.root, recursiveFileLookup="false"
        )
        df = _select_declared_columns(raw_df, self._table, self._path)
        return df.withColumn("origin", col("_metadata.file_path"))

    def name_of(self, origin_column: str) -> Column:
        """Map an origin column to file names. For efficiency, apply this after aggregating."""
        return (
            col(origin_column)
            if self._suffix in SEPARATORS
            else self.files.name_of(origin_column)
        )


def _require_table(spark: SparkSession, data_dir: str, table: Table) -> tuple[str, str]:
    location = find_table(spark, data_dir, table)
    if location is None:
        raise FileNotFoundError(f"{data_dir} has no {table.name}.parquet, .csv or .tsv")
    return location


def _select_declared_columns(df: DataFrame, table: Table, source: str) -> DataFrame:
    """Select declared columns under their canonical names, raising if a required one is missing."""
    if not set(df.columns) <= set(table.schema):
        df = normalize_headers(df)
        column_indices = locate_columns(df.columns, table.spellings)
        df = select_rename(
            df, {df.columns[index]: name for name, index in column_indices.items()}
        )
    require_columns(df, table.required, source)
    return df


def read_station_list(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    """Read a provider's station table, falling back to its rows in the shared station table."""
    provider_table = _STATION_TABLES_BY_PROVIDER[provider]
    if find_table(spark, data_dir, provider_table):
        return read_table(spark, data_dir, provider_table)
    stations_df = read_table(spark, data_dir, schemas.PROVIDER_STATIONS)
    return stations_df.where(col("coalition") == provider).drop("coalition")


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame of literal rows, embedded in the plan so Spark knows its exact size."""
    rows = list(rows)
    if not rows:
        return conform_schema(spark.range(0).drop("id"), schema)
    return spark.createDataFrame(
        pa.table([*zip(*rows)], names=[*schema]), schemas.to_ddl(schema)
    )
