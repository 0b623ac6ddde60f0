"""Table storage formats that round-trip their data exactly.

Metadata that readers need is collected during the write and saved in a `_facts.json` sidecar file.
This avoids a second scan just to count or inspect the rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, count_if, get
from pyspark.sql.types import StructType

from brackish.functions import records
from brackish.operators.columns import conform_schema
from brackish.schemas import to_ddl
from brackish.sources import files
from brackish.sources.listing import FileSet
from brackish.sources.text_files import read_records

NULL_TEXT = "NA"
METADATA_FILE = "_facts.json"


class Format(Protocol):
    """Interface for writing a DataFrame to a new folder and reading it back."""

    def write(self, df: DataFrame, path: str) -> None: ...

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame: ...


@dataclass(frozen=True)
class Parquet:
    """Parquet format, partitioned by the `partition_by` columns.

    If `counted` is set, the row count is saved in the metadata as `n_rows`.
    """

    partition_by: tuple[str, ...] = ()
    counted: bool = False
    options: Mapping[str, Any] = field(default_factory=dict, hash=False)

    def write(self, df: DataFrame, path: str) -> None:
        observation = Observation()
        output_df = (
            df.observe(observation, count("*").alias("n_rows")) if self.counted else df
        )
        new_folder_writer(output_df, self.partition_by).options(**self.options).parquet(
            path
        )
        if self.counted:
            write_facts(df.sparkSession, path, observation.get)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        if schema is None:
            return spark.read.parquet(path)
        df = spark.read.schema(schema).parquet(path)
        return df.select(*schema.names) if self.partition_by else df


@dataclass(frozen=True)
class Delimited:
    """Delimited text with a header in every file and NA for null.

    Values containing the separator, a quote or a line break are quoted; `quote_all` quotes every
    value. The `partition_by` columns only appear in partition paths and are not read back. The
    metadata records `n_rows` and `n_irregular`, the number of multiline or blank rows.
    """

    separator: str
    quote_all: bool = False
    partition_by: tuple[str, ...] = ()

    @property
    def options(self) -> dict[str, str | bool]:
        """CSV options that escape quotes by doubling and keep whitespace, unlike the defaults."""
        return {
            "sep": self.separator,
            "lineSep": "\n",
            "header": True,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "nullValue": NULL_TEXT,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def write(self, df: DataFrame, path: str) -> None:
        observation = Observation()
        is_irregular = _is_multiline_or_blank(df.drop(*self.partition_by))
        metrics = count("*").alias("n_rows"), count_if(is_irregular).alias(
            "n_irregular"
        )
        # Casting to string preserves doubles exactly and only prints non-zero fractional seconds.
        string_df = conform_schema(df, dict.fromkeys(df.columns, "string")).observe(
            observation, *metrics
        )
        writer = new_folder_writer(string_df, self.partition_by).options(**self.options)
        writer.csv(path, quoteAll=self.quote_all)
        write_facts(df.sparkSession, path, observation.get)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the files with `schema`, or as string columns by default. Large files are split.

        Spark's CSV reader is faster but cannot split files with multiline values, so it is only
        used when the metadata shows there are no multiline or blank rows.
        """
        reader = spark.read.options(**self.options, recursiveFileLookup=True)
        columns = schema.names if schema else reader.csv(path).columns
        if read_metadata(spark, path).get("n_irregular") == 0:
            string_df = reader.schema(to_ddl(dict.fromkeys(columns, "string"))).csv(
                path
            )
        else:
            part_files = FileSet.at(spark, path).table_parts()
            records_df = read_records(part_files, self.separator, crlf=False).rows
            field_array = records.parse_fields("record", self.separator).alias("fields")
            fields = (get("fields", index) for index in range(len(columns)))
            values = records.with_pushdown_barrier(dict(zip(columns, fields)))
            string_df = (
                records_df.where("record_no > 1")
                .select(field_array)
                .select(values)
                .replace(NULL_TEXT, None)
            )
        dtypes = {
            column.name: column.dataType.simpleString()
            for column in schema or string_df.schema
        }
        return conform_schema(string_df, dtypes)


PARQUET = Parquet()
COUNTED_PARQUET = Parquet(counted=True)
CSV = Delimited(",")
TSV = Delimited("\t")
QUOTED_TSV = Delimited("\t", quote_all=True)


def write_facts(spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> None:
    files.write_text(spark, f"{path}/{METADATA_FILE}", json.dumps(metadata))


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a folder's metadata, or `{}` if missing, e.g. if the job stopped before saving it."""
    return json.loads(files.read_text(spark, f"{path}/{METADATA_FILE}") or "{}")


def new_folder_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that fails if the path exists and writes a `_SUCCESS` marker on commit."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    return writer.partitionBy([*partition_by])


def _is_multiline_or_blank(df: DataFrame) -> Column:
    """Return a predicate matching multiline rows, and blank rows that Spark's reader would skip."""
    string_cols = [col(f"`{name}`") for name, dtype in df.dtypes if "string" in dtype]
    concatenated = concat_ws("", *string_cols)
    has_line_break = concatenated.contains("\n") | concatenated.contains("\r")
    if len(string_cols) < len(df.columns):
        return has_line_break
    return has_line_break | ~concat(*string_cols).rlike(r"[^\x00- ]")
