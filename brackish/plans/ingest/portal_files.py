"""Ingest portal CSV files, whose columns may be reordered, spelled differently or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_join, coalesce, count, lit

from brackish.functions.cells import to_number, to_text
from brackish.functions.records import normalize_name
from brackish.plans.curation import wqp
from brackish.schemas import WQP_RESULTS
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.landing import Landing, open_landing

PORTAL_FILE_PATTERN = "*WQP*"
_HEADERS = {column: WQP_RESULTS.headers[column] for column in WQP_RESULTS.required}


def portal_fields(landing: Landing) -> DataFrame:
    """Read all portal file records as strings, using the `WQP_RESULTS` column names."""
    return landing.csv_records(PORTAL_FILE_PATTERN, _HEADERS)


def read_portal_records(landing: Landing) -> DataFrame:
    """Read all portal file records as typed columns, with file name and record number."""
    return portal_fields(landing).select(
        "file_name",
        "record_no",
        to_text(wqp.STATION).alias("stn_id"),
        to_text("characteristic_name").alias("characteristic"),
        *wqp.parse_date_and_timestamp(),
        to_number("result_measure_value").alias("value"),
        to_text("measure_unit_code").alias("unit"),
    )


def checked_headers(landing: Landing) -> DataFrame:
    """Return each portal file's `header` and missing required columns (`absent`), comma-separated."""
    required_columns = lit([normalize_name(header) for header in _HEADERS.values()])
    missing_columns = coalesce(
        array_except(required_columns, "header"), required_columns
    )
    return landing.csv_headers(PORTAL_FILE_PATTERN).select(
        "file_name",
        array_join("header", ",").alias("header"),
        array_join(missing_columns, ",").alias("absent"),
    )


def ingest_wqp_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed portal files into one typed table with file names and record numbers.

    Missing columns are filled with null, and the affected files are listed in `files_lacking_columns`.
    """
    landing = open_landing(spark, data_dir)
    output = Output(spark, output_dir)
    incomplete_files = checked_headers(landing).where("absent != ''").drop("header")
    records, _ = run_concurrently(
        spark,
        lambda: output.publish("portal_records", read_portal_records(landing)),
        lambda: output.report("files_lacking_columns", incomplete_files),
    )
    return records


def landed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts of the portal files and the required columns missing from each."""
    return (
        checked_headers(open_landing(spark, data_dir))
        .groupBy("header", "absent")
        .agg(count("*").alias("n_files"), F.min("file_name").alias("first_file"))
        .select("header", "n_files", "first_file", "absent")
    )
