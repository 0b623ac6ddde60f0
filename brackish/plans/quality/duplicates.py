"""Deduplicate results that the portal delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, left, lit, sha2, struct, to_json, unhex

from brackish.operators.columns import blank_to_null
from brackish.schemas import WQP_RESULTS
from brackish.sources.tables import read_table

# Columns that describe ingestion rather than the measurement itself.
_INGEST_METADATA_COLUMNS = ("row_id", "source_file", "received_at")


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate rows by content, keeping the first and adding `n_copies` and `n_files`.

    Duplicates are counted on a 128-bit digest, so the content columns, which include long comments,
    are shuffled only once.
    """
    content_columns = [
        name for name in results.columns if name not in _INGEST_METADATA_COLUMNS
    ]
    normalized = blank_to_null(results, always_filled=_INGEST_METADATA_COLUMNS)
    digest = unhex(left(sha2(to_json(struct(*content_columns)), 256), lit(32))).alias(
        "digest"
    )
    counts_by_file = normalized.groupBy(digest, "source_file").agg(
        F.min("row_id").alias("row_id"), count("*").alias("n")
    )
    counts = counts_by_file.groupBy("digest").agg(
        F.min("row_id").alias("row_id"),
        F.sum("n").alias("n_copies"),
        count("*").alias("n_files"),
    )
    deduplicated = normalized.join(counts, "row_id")
    return deduplicated.select(
        "row_id", "source_file", *content_columns, "n_copies", "n_files"
    )


def distinct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate portal results within and across downloads, and count their occurrences.

    Values are compared as raw text, so '7.5' and '7.50' are different results.
    """
    return deduplicate_results(read_table(spark, data_dir, WQP_RESULTS))
