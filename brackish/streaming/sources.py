"""Streaming file sources that read from a data directory with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, expr, format_string
from pyspark.sql.types import StructType

from brackish.functions.text import concat_matching_names
from brackish.operators.columns import UnusableInputError, conform_schema
from brackish.schemas import Table, to_ddl
from brackish.sources.listing import get_listing_root, to_relative_path
from brackish.sources.tables import find_table

FILES_PER_BATCH = 1000

# A column missing from a file would read as null, so a sample without quality codes would pass as
# unflagged. Missing columns default to these sentinels instead, which never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "double": "-1.2345678987654321E300D",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    extra_required: Sequence[str] = (),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from the `<name>.parquet` directory using the table's declared schema.

    Tables stored as text are rejected. If a file lacks a column in `table.required` or
    `extra_required`, the query fails with the file's path before the batch is committed.
    """
    if (location := find_table(spark, data_dir, table)) and location[1] != "parquet":
        raise UnusableInputError(
            f"this stream reads {table.name}.parquet, not {location[0]}"
        )
    schema = StructType.fromDDL(to_ddl(table.schema))
    required_columns = [*table.required, *extra_required]
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[table.schema[name]] for name in required_columns
    }
    for name, sentinel in sentinels.items():
        schema[name].metadata = {"EXISTS_DEFAULT": sentinel}

    # Using a glob lets the path be a single file or a directory that does not exist yet.
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    df = reader.parquet(f"{data_dir}/{table.name}.{{parquet}}")
    missing = concat_matching_names(
        {name: expr(f"{name} <=> {sentinel}") for name, sentinel in sentinels.items()}
    )
    error_message = format_string(
        "%s lacks the needed columns: %s", "_metadata.file_path", missing
    )
    return conform_schema(
        df.where(assert_true(missing == "", error_message).isNull()), table.schema
    )


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the relative path of each new file as `file_name`, without opening the file.

    Spark skips empty and hidden files.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    new_files = reader.load(
        f"{path[:-1]}{{{path[-1]}}}", "binaryFile", recursiveFileLookup=True
    )
    return new_files.select(
        to_relative_path(spark, get_listing_root(spark, path), "path").alias(
            "file_name"
        )
    )
