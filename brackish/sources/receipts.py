"""Control totals stored alongside an export so that consumers can verify its integrity.

A text file that was truncated or re-saved by a spreadsheet still reads without errors. The audit
record describes the rows as they were written. Its metrics are observed during the write and are
independent of row order and file layout. It detects accidental corruption, not tampering.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from brackish.functions.aggregates import content_hash
from brackish.schemas import to_ddl
from brackish.sources import files
from brackish.sources.formats import Delimited, Format

AUDIT_FILE = "_receipt.json"
# Name of the whole-row statistics entry, which also detects values that moved between rows.
ALL_COLUMNS = "*"

_COLUMN_STATS_SCHEMA = {
    "column_name": "string",
    "n_values": "bigint",
    "smallest": "double",
    "largest": "double",
    "first_day": "date",
    "last_day": "date",
    "checksum": "string",
}


@dataclass(frozen=True)
class AuditedFormat:
    """A format wrapper that writes an audit record to every output directory.

    The wrapped format must read back all the columns it writes. The audit record also stores the
    column types, so text can be read back with its original types without supplying a schema.
    """

    format: Format

    def write(self, df: DataFrame, path: str) -> None:
        observation = Observation()
        self.format.write(
            df.observe(observation, to_json(_lines(df.schema)).alias("lines")), path
        )
        audit_record = {
            "schema": df.schema.jsonValue(),
            "lines": json.loads(observation.get["lines"]),
        }
        files.write_text(
            df.sparkSession, f"{path}/{AUDIT_FILE}", json.dumps(audit_record)
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the data at `path`. Text that cannot be cast to its column's type becomes null."""
        schema = schema or StructType.fromJson(
            _load_audit_record(spark, path)["schema"]
        )
        if not isinstance(self.format, Delimited):
            return self.format.read(spark, path, schema)
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        typed_columns = (
            col(f"`{c.name}`").try_cast(c.dataType).alias(c.name) for c in schema
        )
        return self.format.read(spark, path, string_schema).select(*typed_columns)

    def check(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate an export directory, or a copy of it, against its audit record in a single pass.

        Return one row per `column_name`, plus one for whole rows. Each contains the `n_values`
        written, the numeric or date range, the actual count `n_found` and an `intact` flag.
        """
        expected_stats = lit(json.dumps(_load_audit_record(spark, path)["lines"]))
        expected_stats = from_json(
            expected_stats, f"array<struct<{to_ddl(_COLUMN_STATS_SCHEMA)}>>"
        ).alias("stated")
        df = self.read(spark, path)
        comparison_df = df.agg(_lines(df.schema).alias("found")).select(
            expected_stats, "found"
        )
        return comparison_df.select(inline(arrays_zip("stated", "found"))).selectExpr(
            *(
                f"stated.{name} AS {name}"
                for name in _COLUMN_STATS_SCHEMA
                if name != "checksum"
            ),
            "found.n_values AS n_found",
            "stated.n_values = found.n_values AND stated.checksum <=> found.checksum AS intact",
        )


def _load_audit_record(spark: SparkSession, path: str) -> dict:
    audit_json = files.read_text(spark, f"{path}/{AUDIT_FILE}")
    if not audit_json:
        raise FileNotFoundError(
            f"{path} has no {AUDIT_FILE}; its export may have been stopped"
        )
    return json.loads(audit_json)


def _lines(schema: StructType) -> Column:
    """Build the aggregate expression for an audit record's whole-row and per-column statistics."""
    quoted_names = [f"`{name}`" for name in schema.names]
    row_stats = _stats_struct(
        ALL_COLUMNS, n_values=count("*"), checksum=content_hash(quoted_names)
    )
    return array(row_stats, *map(_column_stats, schema))


def _column_stats(column: StructField) -> Column:
    quoted_name = f"`{column.name}`"
    stats = {"n_values": count(quoted_name), "checksum": content_hash([quoted_name])}
    if isinstance(column.dataType, NumericType):
        stats |= {"smallest": F.min(quoted_name), "largest": F.max(quoted_name)}
    elif isinstance(column.dataType, DateType | TimestampNTZType):
        stats |= {"first_day": F.min(quoted_name), "last_day": F.max(quoted_name)}
    return _stats_struct(column.name, **stats)


def _stats_struct(name: str, **stats: Column) -> Column:
    fields = {"column_name": lit(name), **stats}
    return struct(
        *(
            fields.get(key, lit(None)).cast(dtype).alias(key)
            for key, dtype in _COLUMN_STATS_SCHEMA.items()
        )
    )
