"""Ingest unquoted tab-separated files with positional fields and ragged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, size, split

from brackish.operators.columns import fields_by_position
from brackish.operators.joins import null_safe_join
from brackish.schemas import CHESAPEAKE_RESULTS, STATION_SUMMARY
from brackish.sources.datasets import Output
from brackish.sources.landing import Landing, open_landing

PROFILE_FILE_PATTERN = "chesapeake_*.txt"
HAND_SITE_FILE_PATTERN = "hand_sites_*.txt"


def profile_records(landing: Landing) -> DataFrame:
    """Parse the data rows of each profile file, keeping the original field count in `n_fields`."""
    schema = {
        name: CHESAPEAKE_RESULTS.schema[name] for name in CHESAPEAKE_RESULTS.required
    }
    return (
        _split_fields(landing.lines(PROFILE_FILE_PATTERN))
        .where("line_no > 1")
        .select(
            "file_name",
            (col("line_no") - 1).alias("record_no"),
            size("fields").alias("n_fields"),
            *fields_by_position("fields", schema),
        )
    )


def checked_headers(landing: Landing) -> DataFrame:
    """Return each profile file's `header` and any missing trailing columns (`absent`)."""
    required_columns = [
        CHESAPEAKE_RESULTS.spellings[name][0] for name in CHESAPEAKE_RESULTS.required
    ]
    missing_columns = F.slice(
        lit(required_columns), size("fields") + 1, len(required_columns)
    )
    headers = _split_fields(
        landing.lines(PROFILE_FILE_PATTERN).where("line_no = 1")
    ).select(
        "file_name",
        col("line").alias("header"),
        array_join(missing_columns, ",").alias("absent"),
    )
    return null_safe_join(landing.names(PROFILE_FILE_PATTERN), headers, "file_name")


def ingest_ragged_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed profile files into a table, padding short rows and truncating long ones."""
    records = profile_records(open_landing(spark, data_dir))
    return Output(spark, output_dir).publish("profile_records", records)


def hand_listed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually listed sites from headerless files that use the station summary schema."""
    lines = open_landing(spark, data_dir).lines(HAND_SITE_FILE_PATTERN)
    return _split_fields(lines).select(*fields_by_position("fields", STATION_SUMMARY))


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split("line", "\t"))
