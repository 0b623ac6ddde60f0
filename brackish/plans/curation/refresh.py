"""Incrementally refresh the combined table as downloads are added, changed or withdrawn.

The table is partitioned by provider and year. A download is the set of WQP rows from one source
file, or another provider's entire export. Two metadata tables are stored with it. `holdings` has
row counts and content hashes per input file and download, so detecting changes only requires
reading files with a new size or modification time. `ledger` has each download's digest and the
partitions that contain its curated rows.

A refresh curates only the stale downloads, reading just the files that contain them, and rewrites
only the partitions they belong to now or belonged to before. Rows from other downloads in those
partitions are copied from the existing table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from brackish import schemas, study
from brackish.functions.aggregates import content_hash
from brackish.operators.columns import conform_schema, require_columns, stack
from brackish.operators.joins import null_safe_join
from brackish.plans.curation import buzzards, chesapeake, ridoh, wqp
from brackish.plans.curation.providers import PROVIDERS, Provider
from brackish.session import run_concurrently
from brackish.sources.datasets import Dataset, Output
from brackish.sources.files import materialize
from brackish.sources.parts import PartitionedTable
from brackish.sources.tables import (
    TableFiles,
    create_lookup_table,
    read_station_list,
    read_table,
)

log = logging.getLogger(__name__)

TABLE_NAME = "observation_parts"
NEW = "new"
CHANGED = "changed"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"
# The download is unchanged, but its provider's station list has changed.
RELISTED = "relisted"

_DOWNLOAD_KEY = ["coalition", "source_file"]
_STORED_ROW_SCHEMA = {**schemas.OBSERVATION, "source_file": "string"}
_LEDGER_SCHEMA = {
    **dict.fromkeys([*_DOWNLOAD_KEY, "digest", "status"], "string"),
    "parts": "array<string>",
}
_INPUT_FILE_SCHEMA = dict.fromkeys(["coalition", "file_name", "stamp"], "string")
_FILE_STATS_SCHEMA = {
    **_INPUT_FILE_SCHEMA,
    "source_file": "string",
    "n_rows": "bigint",
    "hash": "decimal(38, 0)",
}
_CURATION_FUNCTIONS = {
    study.CHESAPEAKE: chesapeake.observations,
    study.BUZZARDS: buzzards.observations,
    study.RIDOH: ridoh.observations,
}
# Maximum number of downloads to inline in an IN filter, which lets the scan skip other row groups.
_MAX_INLINE_DOWNLOADS = 1000


@dataclass(frozen=True)
class ProviderSource:
    """A provider's current export files and station list.

    `stamps` maps each file name to a fingerprint that changes whenever the file does. `read` loads
    the given files, and `file_name` derives a row's file name from its `origin` column.
    """

    coalition: str
    stations: DataFrame
    stamps: Mapping[str, str]
    read: Callable[[Collection[str]], DataFrame]
    file_name: Column

    def holdings(self, file_names: Collection[str]) -> DataFrame:
        """Compute the row count and content hash per file and download.

        `row_id` is excluded from the hash because changes to other files can shift it.
        """
        df = self.read(file_names).drop("row_id")
        keys = ["source_file"] if self.coalition == study.WQP else []
        require_columns(df, keys, "the portal's results")
        hash_col = content_hash(sorted(df.drop("origin").columns)).alias("hash")
        stats = df.groupBy("origin", *keys).agg(count("*").alias("n_rows"), hash_col)
        fingerprints = [
            (self.coalition, name, self.stamps[name]) for name in file_names
        ]
        fingerprints = create_lookup_table(
            df.sparkSession, fingerprints, _INPUT_FILE_SCHEMA
        )
        file_stats = stats.withColumn("file_name", self.file_name)
        return conform_schema(
            file_stats.join(fingerprints, "file_name"), _FILE_STATS_SCHEMA
        )

    def curate(self, file_names: Collection[str], stale_df: DataFrame) -> DataFrame:
        """Curate the stale downloads. `file_names` must list every file containing their rows."""
        df = self.read(file_names)
        if self.coalition != study.WQP:
            return conform_schema(
                _CURATION_FUNCTIONS[self.coalition](df, self.stations),
                _STORED_ROW_SCHEMA,
            )
        stale_df = stale_df.where(col("coalition") == study.WQP).select("source_file")
        downloads = [name for (name,) in stale_df.take(_MAX_INLINE_DOWNLOADS + 1)]
        if len(downloads) <= _MAX_INLINE_DOWNLOADS and None not in downloads:
            df = df.where(col("source_file").isin(downloads))
        else:
            df = null_safe_join(df, stale_df, "source_file", "semi")
        return wqp.enrich_visits(
            wqp.compute_visit_means(df), self.stations, _STORED_ROW_SCHEMA
        )


def read_provider_sources(spark: SparkSession, data_dir: str) -> list[ProviderSource]:
    """Load each provider's source, fingerprinting its files by size and modification time."""

    def read_source(provider: Provider) -> ProviderSource:
        if provider.coalition == study.WQP:
            stations = read_table(
                spark, data_dir, schemas.WQP_SITES, numbered=False
            ).drop("row_id")
        else:
            stations = read_station_list(spark, data_dir, provider.coalition)
        export = TableFiles(spark, data_dir, provider.export)
        fingerprints = {
            name: f"{size}@{mtime}" for name, size, mtime in export.files.entries
        }
        return ProviderSource(
            provider.coalition,
            stations,
            fingerprints,
            export.read,
            export.name_of("origin"),
        )

    return run_concurrently(
        spark, *(partial(read_source, provider) for provider in PROVIDERS)
    )


def open_table(output: Output) -> PartitionedTable:
    path = f"{output.path}/{TABLE_NAME}"
    return PartitionedTable(
        output.spark, path, _STORED_ROW_SCHEMA, exported=schemas.OBSERVATION
    )


def read_ledger(table: PartitionedTable) -> DataFrame:
    """Read each download's `digest`, `status` in the last run and partitions (`parts`)."""
    return _read_metadata_table(table, "ledger", _LEDGER_SCHEMA)


def refresh(table: PartitionedTable, supplies: Sequence[ProviderSource]) -> list[str]:
    """Refresh the table from the provider sources and return the replaced partition names."""
    spark = table.spark
    previous_digests = table.edition().notes.get("stations", {})
    (file_stats, file_stats_path), station_digests = run_concurrently(
        spark,
        partial(_refresh_file_stats, table, supplies),
        partial(_compute_station_digests, supplies),
    )
    relisted_providers = [
        name
        for name, digest in station_digests.items()
        if digest != previous_digests.get(name)
    ]
    status_df = materialize(
        _detect_download_changes(read_ledger(table), file_stats, relisted_providers)
    )
    stale_df = status_df.where(col("status") != UNCHANGED)

    # Safe to collect: these file names are a subset of those the sources have already listed.
    files_to_read = null_safe_join(file_stats, stale_df, _DOWNLOAD_KEY, "semi").groupBy(
        "coalition"
    )
    files_to_read = dict(files_to_read.agg(collect_set("file_name")).collect())
    curated_dfs = [
        s.curate(files_to_read[s.coalition], stale_df)
        for s in supplies
        if s.coalition in files_to_read
    ]
    updates_df = _materialize_per_provider(spark, curated_dfs)
    new_partitions = updates_df.groupBy(*_DOWNLOAD_KEY).agg(
        collect_set(_partition_key()).alias("reached")
    )
    partitions_col = when(col("status") == UNCHANGED, col("parts")).otherwise(
        col("reached")
    )
    ledger = null_safe_join(status_df, new_partitions, _DOWNLOAD_KEY).withColumn(
        "parts", sort_array(partitions_col)
    )
    ledger, ledger_path = _write_metadata_table(
        table, "ledger", ledger.select(*_LEDGER_SCHEMA)
    )

    # Safe to collect: there is at most one partition per provider and calendar year.
    changed_df = stack([status_df, ledger]).where(col("status") != UNCHANGED)
    affected_partitions = sorted(
        name for (name,) in changed_df.select(explode("parts")).distinct().collect()
    )
    retained_df = null_safe_join(
        table.read(affected_partitions).select(*_STORED_ROW_SCHEMA),
        stale_df,
        _DOWNLOAD_KEY,
        "anti",
    )
    metadata = {
        "ledger": ledger_path,
        "holdings": file_stats_path,
        "stations": station_digests,
    }
    version = table.publish(
        stack([updates_df, retained_df]).withColumn("part", _partition_key()),
        affected_partitions,
        metadata,
    )
    log.info(
        "run %d replaced %d of %d parts",
        version.run,
        len(affected_partitions),
        len(version.parts),
    )
    return affected_partitions


def refresh_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the combined table, rewriting only the partitions affected by changed downloads.

    Returns the same rows as `combined_observations`, plus the run that last wrote each row's
    partition. In the output directory, `observation_parts/CURRENT.json` lists the directories of
    the full table, its TSV export and the download ledger. An interrupted job is safe to rerun.
    """
    table = open_table(Output(spark, output_dir))
    refresh(table, read_provider_sources(spark, data_dir))
    return table.read().drop("source_file")


def _materialize_per_provider(
    spark: SparkSession, curated_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Materialize each provider's rows in a separate job, then union the results.

    Unioning first would make the providers' joins share a small number of tasks.
    """
    if not curated_dfs:
        return create_lookup_table(spark, [], _STORED_ROW_SCHEMA)
    return stack(
        run_concurrently(spark, *(partial(materialize, df) for df in curated_dfs))
    )


def _partition_key() -> Column:
    year = coalesce(F.year("date").cast("string"), lit("undated"))
    return concat_ws("-", "coalition", year)


def _read_metadata_table(
    table: PartitionedTable, name: str, schema: schemas.Schema
) -> DataFrame:
    path = table.edition().notes.get(name)
    if path is None:
        return create_lookup_table(table.spark, [], schema)
    return table.spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{table.path}/{path}"
    )


def _write_metadata_table(
    table: PartitionedTable, name: str, df: DataFrame
) -> tuple[DataFrame, str]:
    """Write a metadata table and return the stored DataFrame and its relative path.

    The write takes effect only once a published table version references the path in its `notes`.
    """
    dataset = Dataset(table.spark, f"{table.path}/{name}")
    return dataset.write(df), f"{name}/{dataset.published().name}"


def _refresh_file_stats(
    table: PartitionedTable, supplies: Sequence[ProviderSource]
) -> tuple[DataFrame, str]:
    """Write statistics for all current files, reading only those with a new fingerprint."""
    stored_stats = _read_metadata_table(table, "holdings", _FILE_STATS_SCHEMA)
    known_files = {
        *map(tuple, stored_stats.select(*_INPUT_FILE_SCHEMA).distinct().collect())
    }
    current_files = {
        (source.coalition, *file)
        for source in supplies
        for file in source.stamps.items()
    }
    stale_files = create_lookup_table(
        table.spark, known_files - current_files, _INPUT_FILE_SCHEMA
    )
    stats_dfs = [stored_stats.join(stale_files, [*_INPUT_FILE_SCHEMA], "anti")]
    for source in supplies:
        if files_to_read := [
            name
            for coalition, name, _ in current_files - known_files
            if coalition == source.coalition
        ]:
            stats_dfs.append(source.holdings(files_to_read))
    return _write_metadata_table(table, "holdings", stack(stats_dfs))


def _compute_station_digests(
    supplies: Sequence[ProviderSource],
) -> dict[str, str | None]:
    digests = (
        s.stations.agg(
            lit(s.coalition), content_hash(sorted(s.stations.columns)).cast("string")
        )
        for s in supplies
    )
    return dict(
        stack(digest.toDF("coalition", "digest") for digest in digests).collect()
    )


def _detect_download_changes(
    ledger: DataFrame, file_stats: DataFrame, relisted_providers: Sequence[str]
) -> DataFrame:
    """Return each known or new download with its current `digest`, `status` and prior `parts`."""
    active_entries = ledger.where(col("status") != WITHDRAWN)
    downloads = stack([active_entries, file_stats], fill_absent=True).groupBy(
        *_DOWNLOAD_KEY
    )
    merged_df = downloads.agg(
        F.max("digest").alias("known"),
        F.max("parts").alias("parts"),
        expr("concat(sum(n_rows), ':', sum(hash)) AS digest"),
    )
    status = (
        when(isnull("known"), NEW)
        .when(isnull("digest"), WITHDRAWN)
        .when(expr("digest != known"), CHANGED)
        .when(col("coalition").isin(relisted_providers), RELISTED)
        .otherwise(UNCHANGED)
    )
    return conform_schema(merged_df, _LEDGER_SCHEMA, status=status)
