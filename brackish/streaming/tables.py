"""Live tables. Each function starts the queries that maintain a table from any streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from brackish.operators.columns import UnusableInputError, blank_to_null
from brackish.operators.joins import null_safe_join
from brackish.operators.screening import filter_rejected
from brackish.plans.curation import archive, buzzards, nwis, ridoh, wqp
from brackish.plans.report.summary import summarize_stations
from brackish.schemas import OBSERVATION, WQP_RESULTS, to_ddl
from brackish.sources.delimited import read_files
from brackish.sources.files import materialize
from brackish.sources.listing import FileSet, is_hidden
from brackish.streaming.sinks import LiveTable, Sinks
from brackish.streaming.sources import stream_file_names

_PORTAL_ROW_SCHEMA = {"source_file": "string", **OBSERVATION}
_SALT_BUCKETS = 256


def maintain_portal_observations(
    results: DataFrame, sites: DataFrame, sinks: Sinks
) -> LiveTable:
    """Upsert curated portal rows with their `source_file`. A late result updates its visit."""
    return sinks.upsert(
        "live_portal_observations",
        wqp.compute_visit_means(results),
        wqp.VISIT_KEY,
        finish=lambda visits: wqp.enrich_visits(visits, sites, _PORTAL_ROW_SCHEMA),
    )


def maintain_portal_observations_from_files(
    path: str, separator: str, sites: DataFrame, sinks: Sinks
) -> LiveTable:
    """Upsert curated portal rows from text files by streaming their names to the batch reader.

    Each download is averaged independently, so no state is needed. A file whose `source_file` column
    refers to another download is therefore rejected. Spark skips hidden files, so they are listed
    separately at startup and on every micro-batch, and recorded once ingested.
    """
    name = "live_portal_observations"
    spark = sites.sparkSession
    table = sinks.output.keyed_table(name, wqp.VISIT_KEY)
    ingest_log = sinks.output.dataset(f"{name}_swept")

    def curate_files(files: FileSet) -> DataFrame:
        results = read_files(files, WQP_RESULTS, separator, numbered=False)
        visits = materialize(wqp.compute_visit_means(results))
        if unmatched := null_safe_join(
            visits, files.manifest, {"source_file": "file_name"}, "anti"
        ).first():
            raise UnusableInputError(
                f"a file in {path} holds rows of {unmatched.source_file}"
            )
        return wqp.enrich_visits(visits, sites, _PORTAL_ROW_SCHEMA)

    def ingest_hidden_files() -> None:
        hidden_files = (
            FileSet.at(spark, path)
            .table_parts()
            .where(lambda entry: is_hidden(entry.name))
        )
        ingested_names = (
            {row.file_name for row in ingest_log.read().collect()}
            if ingest_log.current()
            else set()
        )
        if (
            new_files := hidden_files.where(
                lambda entry: entry.name not in ingested_names
            )
        ).entries:
            table.upsert(curate_files(new_files))
            ingest_log.store(hidden_files.manifest)

    def process_batch(batch_df: DataFrame) -> DataFrame:
        ingest_hidden_files()
        file_names = (row.file_name for row in batch_df.collect())
        return curate_files(FileSet.named(batch_df.sparkSession, path, file_names))

    ingest_hidden_files()
    schema = StructType.fromDDL(to_ddl(_PORTAL_ROW_SCHEMA))
    return sinks.upsert(
        name, stream_file_names(spark, path), wqp.VISIT_KEY, process_batch, schema
    )


def maintain_volunteer_observations(
    samples: DataFrame, stations: DataFrame, sinks: Sinks
) -> LiveTable:
    """Append curated volunteer samples with their `row_id`, and quarantine rejected samples."""
    valid_df = buzzards.observations(
        samples, stations, schema={"row_id": "bigint", **OBSERVATION}
    )
    curated = sinks.append("live_volunteer_observations", valid_df)
    quarantine = sinks.append(
        "live_volunteer_quarantine", filter_rejected(samples, buzzards.rules())
    )
    return LiveTable([*curated.queries, *quarantine.queries], curated.read)


def maintain_daily_means(results: DataFrame, sinks: Sinks) -> LiveTable:
    """Upsert the Rhode Island daily means per station and parameter."""
    return sinks.upsert(
        "live_daily_means", ridoh.compute_daily_means(results), ridoh.PARAMETER_DAY_KEY
    )


def maintain_station_summary(observations: DataFrame, sinks: Sinks) -> LiveTable:
    """Upsert the station summary. The state store holds one row of exact sums per station."""
    summary = summarize_stations(archive.canonical(observations))
    return sinks.upsert("live_station_summary", summary, ["stn_id"])


def maintain_gauge_values(daily_values: DataFrame, sinks: Sinks) -> LiveTable:
    """Upsert the current daily gauge values, handling out-of-order revisions."""
    return sinks.upsert(
        "live_gauge_values", nwis.get_current_values(daily_values), nwis.VALUE_KEY
    )


def maintain_distinct_rows(df: DataFrame, sinks: Sinks) -> LiveTable:
    """Deduplicate rows, ignoring `row_id` and treating blank values as null.

    Every distinct row is kept in state. To limit skew, rows are first deduplicated within salt
    buckets, so the final task receives a bounded number of duplicates of each row.
    """
    dedup_columns = df.drop("row_id").columns
    salted_df = blank_to_null(df).withColumn(
        "row_id", pmod(xxhash64("row_id"), lit(_SALT_BUCKETS))
    )
    deduplicated_df = salted_df.dropDuplicates().dropDuplicates(dedup_columns)
    return sinks.append_versions(
        "live_distinct_results", deduplicated_df.select(*dedup_columns)
    )
