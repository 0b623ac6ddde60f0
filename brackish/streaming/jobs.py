"""Streaming jobs that ingest files as they arrive in a data directory.

Each job processes new files and returns its output table. Rerunning it with the same output
directory resumes from the checkpoint. If `interval` is set, it keeps running. Input with a missing
required column or an unsupported format is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brackish import schemas, study
from brackish.sources.datasets import Output
from brackish.sources.tables import (
    SEPARATORS,
    find_table,
    read_station_list,
    read_table,
)
from brackish.streaming import tables
from brackish.streaming.sinks import Sinks
from brackish.streaming.sources import stream_table


def stream_curate_wqp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Curate portal downloads as they arrive, instead of rereading every file.

    Supports Parquet, CSV and TSV files. Each text file must contain one complete download.
    """
    table = schemas.WQP_RESULTS
    sites = read_table(spark, data_dir, schemas.WQP_SITES, numbered=False)
    sinks = Sinks(Output(spark, output_dir), interval)
    path, suffix = find_table(spark, data_dir, table) or (None, "parquet")
    if suffix in SEPARATORS:
        return tables.maintain_portal_observations_from_files(
            path, SEPARATORS[suffix], sites, sinks
        ).finish()
    results = stream_table(spark, data_dir, table, ["source_file"])
    return tables.maintain_portal_observations(results, sites, sinks).finish()


def stream_curate_buzzards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming volunteer samples and route them to the curated or quarantine table."""
    samples = stream_table(spark, data_dir, schemas.BUZZARDS_SAMPLES, ["row_id"])
    stations = read_station_list(spark, data_dir, study.BUZZARDS)
    sinks = Sinks(Output(spark, output_dir), interval)
    return tables.maintain_volunteer_observations(samples, stations, sinks).finish()


def stream_ridoh_daily_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily means per station and parameter, including late-arriving lab results."""
    results = stream_table(spark, data_dir, schemas.RIDOH_RESULTS)
    return tables.maintain_daily_means(
        results, Sinks(Output(spark, output_dir), interval)
    ).finish()


def stream_station_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the station summary as observations arrive, without rereading the archive."""
    observations = stream_table(
        spark, data_dir, schemas.OBSERVATION_ARCHIVE, ["row_id"]
    )
    return tables.maintain_station_summary(
        observations, Sinks(Output(spark, output_dir), interval)
    ).finish()


def stream_distinct_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate profile measurements, including those the provider resends years later."""
    results = stream_table(spark, data_dir, schemas.CHESAPEAKE_RESULTS)
    return tables.maintain_distinct_rows(
        results, Sinks(Output(spark, output_dir), interval)
    ).finish()


def stream_gauge_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update daily gauge values as provisional readings are revised and approved."""
    daily_values = stream_table(spark, data_dir, schemas.NWIS_DAILY)
    return tables.maintain_gauge_values(
        daily_values, Sinks(Output(spark, output_dir), interval)
    ).finish()
