"""Readers for providers' delimited files with unreliable headers, quoting and field counts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    get,
    lit,
    lower,
    size,
    split,
    transform,
)

from brackish.functions import records
from brackish.operators.columns import MissingColumnsError, parse_as
from brackish.operators.joins import null_safe_join
from brackish.schemas import Table
from brackish.sources.files import materialize
from brackish.sources.listing import FileSet
from brackish.sources.text_files import read_records


class DelimitedFiles:
    """Delimited files that each have their own header.

    Spark's CSV reader would apply one header to all files by position, silently swapping columns.
    `headers` has the `file_name`, normalized `header` and data record count (`n_records`) of each
    non-empty file. If `fold_case` is set, the header is lowercased.
    """

    def __init__(
        self,
        files: FileSet,
        separator: str = ",",
        quoted: bool = True,
        fold_case: bool = False,
    ):
        self._separator, self._quoted = separator, quoted
        self._records, first_records_df = read_records(
            files, separator if quoted else None
        )
        header = records.parse_header("record", separator)
        header = transform(header, lambda name: lower(name)) if fold_case else header
        record_count = expr("n_records - 1 AS n_records")
        self.headers = materialize(
            first_records_df.select("file_name", header.alias("header"), record_count)
        )

    def rows(self) -> DataFrame:
        """Return data rows as `file_name`, 1-based `record_no`, `record` and header `n_columns`."""
        column_counts_df = self.headers.select(
            "file_name", size("header").alias("n_columns")
        )
        data_df = self._records.where("record_no > 1").withColumn(
            "record_no", col("record_no") - 1
        )
        return null_safe_join(data_df, column_counts_df, "file_name")

    def fields(self, field_indices: Mapping[str, Column]) -> DataFrame:
        """Parse data rows into `file_name`, 1-based `record_no` and the requested fields.

        `field_indices` maps each field to an expression for its index in the file's `header`. Short
        records are padded with nulls, and extra fields are dropped.
        """
        if self._quoted:
            field_array = records.parse_fields("record", self._separator)
        else:
            field_array = split("record", re.escape(self._separator))
        fields = {name: get("fields", name) for name in field_indices}
        indices_df = self.headers.withColumns(dict(field_indices)).select(
            "file_name", *field_indices
        )
        return (
            null_safe_join(
                self._records.where("record_no > 1"), indices_df, "file_name"
            )
            .withColumn("fields", field_array)
            .select(
                "file_name",
                expr("record_no - 1 AS record_no"),
                records.with_pushdown_barrier(fields),
            )
        )


def read_delimited(
    spark: SparkSession,
    path: str,
    table: Table,
    separator: str = ",",
    pattern: str = "*",
    numbered: bool = True,
) -> DataFrame:
    """Read a file, or a folder's `table_parts` that match `pattern`, using `read_files`."""
    files = FileSet.at(spark, path).table_parts().matching(pattern)
    return read_files(files, table, separator, numbered).drop("file_name")


def read_files(
    files: FileSet, table: Table, separator: str = ",", numbered: bool = True
) -> DataFrame:
    """Read files that each have a header into the table's schema, plus a `file_name` column.

    Types are never inferred, so codes keep their leading zeros. Columns are matched by provider
    alias or canonical name, ignoring case and punctuation. A file that lacks a required column
    raises `MissingColumnsError`. Unless the files supply them, `source_file` is the file's relative
    path and `row_id` is the record's position in file order. Pass `numbered=False` to skip
    computing `row_id`.
    """
    reader = DelimitedFiles(
        files, separator, table.quoted or separator != "\t", fold_case=True
    )
    aliases = {
        name: _normalize_spellings(variants)
        for name, variants in table.spellings.items()
    }
    known_columns = array_intersect(
        lit([name for variants in aliases.values() for name in variants]), "header"
    )
    layouts = sorted(
        reader.headers.groupBy(known_columns).agg(F.min("file_name")).collect()
    )
    layouts = {
        file_name: locate_columns(header, aliases) for header, file_name in layouts
    }
    for file_name, names in layouts.items():
        if missing_required := [
            table.spellings[name][0] for name in table.required if name not in names
        ]:
            raise MissingColumnsError(f"{files.root}/{file_name}", missing_required)

    present_columns = [
        n
        for n in aliases
        if not layouts or any(n in names for names in layouts.values())
    ]
    df = reader.fields(
        {
            name: records.find_column_index("header", aliases[name])
            for name in present_columns
        }
    )
    df = df.withColumns(
        {name: parse_as(col(name), table.schema[name]) for name in present_columns}
    )
    missing_columns = table.schema.keys() - present_columns
    if "source_file" in missing_columns:
        df = df.withColumn("source_file", col("file_name"))
    if "row_id" in missing_columns and numbered:
        # An unpartitioned window is safe here: it has one row per file, like Spark's own listing.
        row_offset = F.sum("n_records").over(Window.orderBy("file_name")) - col(
            "n_records"
        )
        offsets_df = materialize(
            reader.headers.select("file_name", row_offset.alias("earlier"))
        )
        df = null_safe_join(df, offsets_df, "file_name").withColumn(
            "row_id", expr("earlier + record_no")
        )
    return df.select(
        *(name for name in table.schema if name in df.columns), "file_name"
    )


def locate_columns(
    header: list[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, int]:
    """Map each column found in the header to the index of its first occurrence, ignoring case."""
    names = [name.lower() for name in header]
    indices = {}
    for column, variants in aliases.items():
        if matches := [
            name for name in _normalize_spellings(variants) if name in names
        ]:
            indices[column] = names.index(matches[0])
    return indices


def _normalize_spellings(spellings: Sequence[str]) -> list[str]:
    return [*dict.fromkeys(records.normalize_name(name).lower() for name in spellings)]
