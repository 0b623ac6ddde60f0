"""Detect malformed records in landed files that load without raising an error.

The loaders are permissive: they pad short records, truncate long ones and treat repeated headers as
data. This module reports those records using the same record numbers as the loaders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    exists,
    lit,
    lower,
    make_valid_utf8,
    size,
    split,
    transform,
    when,
)

from brackish.functions import records
from brackish.functions.cells import present
from brackish.operators.columns import stack
from brackish.plans.curation import chesapeake, wqp
from brackish.plans.ingest.portal_files import PORTAL_FILE_PATTERN
from brackish.plans.ingest.tab_files import HAND_SITE_FILE_PATTERN, PROFILE_FILE_PATTERN
from brackish.schemas import CHESAPEAKE_RESULTS, STATION_SUMMARY, WQP_RESULTS
from brackish.sources.datasets import Output
from brackish.sources.landing import Landing, open_landing

_REPLACEMENT_CHARACTER = "\ufffd"


def find_malformed_records(landing: Landing) -> DataFrame:
    """Return each malformed text `record` with its `n_fields` and the file's `n_columns`.

    `fault` is set to the first condition that matches:

    - 'open_quote': an unclosed quote extends the record to the end of the file.
    - 'header': a field matches the station column name, e.g. where downloads were concatenated.
    - 'bad_encoding': the record contains invalid UTF-8 or the Unicode replacement character.
    - 'no_values': all fields are missing.
    - 'short' or 'long': the record has fewer or more fields than the file has columns.

    Records are validated in the stage that splits them, so only malformed ones pass downstream.
    """
    quoted_fields = records.split_quoted_fields("record")
    portal_rows = landing.csv_rows(PORTAL_FILE_PATTERN).withColumn(
        "record", make_valid_utf8("record")
    )
    portal_rows = portal_rows.withColumn(
        "fields", transform(quoted_fields, records.unquote)
    )
    profile_rows = _parse_tsv_rows(
        landing.lines(PROFILE_FILE_PATTERN), len(CHESAPEAKE_RESULTS.required), headers=1
    )
    hand_site_rows = _parse_tsv_rows(
        landing.lines(HAND_SITE_FILE_PATTERN), len(STATION_SUMMARY), headers=0
    )
    return stack(
        [
            _classify_faults(
                portal_rows, WQP_RESULTS.headers[wqp.STATION], quoted=True
            ),
            _classify_faults(
                profile_rows, CHESAPEAKE_RESULTS.spellings[chesapeake.STATION][0]
            ),
            _classify_faults(hand_site_rows, "stn_id"),
        ]
    )


def landed_record_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List landed records that are padded, truncated, corrupt, empty or repeated headers.

    The stored `landed_record_faults` table also includes each `record` for reporting to providers.
    """
    landing = open_landing(spark, data_dir)
    output = Output(spark, output_dir)
    inputs = [landing.source("*")]
    faults = output.refresh_from(
        "landed_record_faults", inputs, lambda: find_malformed_records(landing)
    )
    return faults.drop("record")


def _parse_tsv_rows(lines: DataFrame, n_columns: int, headers: int) -> DataFrame:
    df = lines.where(col("line_no") > headers).select(
        "file_name",
        (col("line_no") - headers).alias("record_no"),
        make_valid_utf8("line").alias("record"),
        lit(n_columns).alias("n_columns"),
    )
    return df.withColumn("fields", split("record", "\t"))


def _classify_faults(
    df: DataFrame, station_header: str, quoted: bool = False
) -> DataFrame:
    def is_station_header(field: Column) -> Column:
        # A concatenated download may start with a byte-order mark, which prevents unquoting.
        return lower(btrim(field, lit('\ufeff"'))) == station_header.lower()

    record = col("record")
    n_fields = size("fields")
    fault = (
        when(records.ends_inside_quotes(record) if quoted else lit(False), "open_quote")
        .when(exists("fields", is_station_header), "header")
        .when(record.contains(_REPLACEMENT_CHARACTER), "bad_encoding")
        .when(~exists("fields", present), "no_values")
        .when(n_fields < col("n_columns"), "short")
        .when(n_fields > col("n_columns"), "long")
    )
    validation_cols = records.with_pushdown_barrier(
        {"fault": fault, "n_fields": n_fields}
    )
    classified_df = df.select(
        "file_name", "record_no", validation_cols, "n_columns", "record"
    )
    return classified_df.where("fault IS NOT NULL")
