"""End-to-end pipeline from the landing area to a single published observation table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, when

from brackish import schemas, study
from brackish.functions.cells import to_text
from brackish.operators.columns import conform_schema, stack
from brackish.operators.joins import null_safe_join
from brackish.plans.curation import chesapeake, ridoh, wqp
from brackish.plans.curation.combined import PARQUET_BY_PROVIDER
from brackish.plans.ingest import portal_files, tab_files
from brackish.plans.ingest import workbook_files as books
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.formats import TSV
from brackish.sources.landing import Landing, matches_file_pattern, open_landing
from brackish.sources.tables import (
    create_lookup_table,
    read_station_list,
    read_table,
    table_paths,
)
from brackish.sources.workbooks import Workbooks

LANDED_OBSERVATION_SCHEMA = {"file_name": "string", **schemas.OBSERVATION}

# File name pattern for each kind of file that the jobs ingest.
FILE_KINDS = {
    "portal": portal_files.PORTAL_FILE_PATTERN,
    "profiles": tab_files.PROFILE_FILE_PATTERN,
    "hand_sites": tab_files.HAND_SITE_FILE_PATTERN,
    "samples": books.SAMPLE_WORKBOOK_PATTERN,
    "sites": books.SUPPORTING_WORKBOOK_PATTERN,
}
_OBSERVATION_FILE_PATTERNS = [
    pattern for kind, pattern in FILE_KINDS.items() if kind != "hand_sites"
]
_FILE_SCHEMA = {"file_name": "string", "kind": "string"}
_FILE_CHECK_SCHEMA = {**_FILE_SCHEMA, "usable": "boolean", "problem": "string"}


class Delivery:
    """Per-provider access to the data in a landing area. Workbooks are unpacked at most once."""

    def __init__(self, landing: Landing):
        self._landing = landing

    @cached_property
    def _samples(self) -> Workbooks:
        contents = self._landing.contents(books.SAMPLE_WORKBOOK_PATTERN)
        return Workbooks(contents, [books.SAMPLE_STATIONS_SHEET, books.SAMPLES_SHEET])

    @cached_property
    def _supporting(self) -> Workbooks:
        return Workbooks(
            self._landing.contents(books.SUPPORTING_WORKBOOK_PATTERN),
            [books.SITES_SHEET],
        )

    def portal(self, sites: DataFrame) -> DataFrame:
        """Curate the portal downloads, computing visit means separately for each file."""
        results = portal_files.portal_fields(self._landing)
        visits = wqp.compute_visit_means(
            results.withColumnRenamed("file_name", "source_file")
        )
        visits = visits.withColumnRenamed("source_file", "file_name")
        return wqp.enrich_visits(visits, sites, LANDED_OBSERVATION_SCHEMA)

    def profiles(self, stations: DataFrame) -> DataFrame:
        results = tab_files.profile_records(self._landing)
        return chesapeake.observations(results, stations, LANDED_OBSERVATION_SCHEMA)

    def volunteers(self) -> DataFrame:
        return books.read_sample_observations(self._samples)

    def field_results(self, results: DataFrame, stations: DataFrame) -> DataFrame:
        """Curate the Rhode Island results, using the station list only for ids not in any sheet."""
        sheet_sites = books.read_site_sheets(self._supporting).select(
            *schemas.STATION_LIST
        )
        fallback_sites = stations.select(*sheet_sites.columns).withColumn(
            "station_id", to_text("station_id")
        )
        all_sites = sheet_sites.unionByName(
            null_safe_join(fallback_sites, sheet_sites, "station_id", "anti")
        )
        return conform_schema(
            ridoh.observations(results, all_sites), LANDED_OBSERVATION_SCHEMA
        )

    def row_counts(self, kinds: Collection[str] = FILE_KINDS) -> DataFrame:
        """Return `n_rows` per `file_name` and matching `kind`, omitting files with no rows."""
        loaders = {
            "portal": partial(portal_files.portal_fields, self._landing),
            "profiles": partial(tab_files.profile_records, self._landing),
            "hand_sites": partial(
                self._landing.lines, tab_files.HAND_SITE_FILE_PATTERN
            ),
            "samples": self.volunteers,
            "sites": lambda: books.read_site_sheets(self._supporting),
        }
        return (
            self._by_kind(loaders, kinds, _FILE_SCHEMA)
            .groupBy(*_FILE_SCHEMA)
            .agg(count("*").alias("n_rows"))
        )

    def findings(self, kinds: Collection[str] = FILE_KINDS) -> DataFrame:
        """Return the `kind`, `usable` flag and any `problem` per text file and damaged workbook.

        A text file with missing required columns is still usable; those columns are read as null.
        """
        missing_columns_expr = "IF(absent != '', concat('lacks ', absent), NULL)"

        def validate_text_files(
            check_headers: Callable[[Landing], DataFrame],
        ) -> DataFrame:
            return check_headers(self._landing).selectExpr(
                "file_name",
                "header IS NOT NULL AS usable",
                f"IF(header IS NULL, 'no content', {missing_columns_expr}) AS problem",
            )

        checks = {
            "portal": partial(validate_text_files, portal_files.checked_headers),
            "profiles": partial(validate_text_files, tab_files.checked_headers),
            "samples": lambda: self._samples.unusable().withColumn(
                "usable", lit(False)
            ),
            "sites": lambda: self._supporting.unusable().withColumn(
                "usable", lit(False)
            ),
        }
        return self._by_kind(checks, kinds, _FILE_CHECK_SCHEMA)

    def report(self) -> DataFrame:
        """Classify each `file_name` as used, ignored or unusable, and report any `problem`."""
        findings = (
            self.findings()
            .groupBy("file_name")
            .agg(bool_or("usable").alias("usable"), F.min("problem").alias("problem"))
        )
        is_input = greatest(
            *(
                matches_file_pattern("file_name", pattern)
                for pattern in _OBSERVATION_FILE_PATTERNS
            )
        )
        status = (
            when(~is_input, "ignored")
            .when(~col("usable"), "unusable")
            .otherwise("used")
        )
        landed_files = null_safe_join(self._landing.names("*"), findings, "file_name")
        return landed_files.select("file_name", status.alias("status"), "problem")

    def _by_kind(
        self,
        loaders: Mapping[str, Callable[[], DataFrame]],
        kinds: Collection[str],
        schema: schemas.Schema,
    ) -> DataFrame:
        """Run the loaders for `kinds` concurrently and union their rows, tagged with `kind`."""
        spark = self._landing.spark

        def load(kind: str) -> DataFrame:
            return conform_schema(loaders[kind](), schema, kind=lit(kind))

        steps = [partial(load, kind) for kind in loaders if kind in kinds]
        return (
            stack(run_concurrently(spark, *steps))
            if steps
            else create_lookup_table(spark, [], schema)
        )


def landed_files_to_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the landed downloads, profile files and workbooks into one observation table.

    Writes `landed_observations` (partitioned by provider, with each row's source file),
    `landed_observations_tsv` (the canonical columns as text) and `landed_file_report`. A rerun with
    the same output directory recomputes only steps that are incomplete or whose input files changed.
    For a landing directory, a provider is reprocessed only when its own files change.
    """
    landing = open_landing(spark, data_dir)
    delivery = Delivery(landing)
    output = Output(spark, output_dir)

    # Each step reads its tables after its inputs are fingerprinted, so the fingerprint never
    # covers a file that the step did not read.
    def curate_portal() -> DataFrame:
        return delivery.portal(
            read_table(spark, data_dir, schemas.WQP_SITES, numbered=False)
        )

    def curate_profiles() -> DataFrame:
        return delivery.profiles(read_station_list(spark, data_dir, study.CHESAPEAKE))

    def curate_field_results() -> DataFrame:
        results = read_table(spark, data_dir, schemas.RIDOH_RESULTS, numbered=False)
        return delivery.field_results(
            results, read_station_list(spark, data_dir, study.RIDOH)
        )

    def make_step(
        name: str, build: Callable[[], DataFrame], pattern: str, *tables: schemas.Table
    ) -> partial:
        inputs = [landing.source(pattern), *table_paths(spark, data_dir, tables)]
        return partial(output.refresh_from, f"landed_{name}", inputs, build)

    station_tables = (
        schemas.PROVIDER_STATIONS,
        schemas.CHESAPEAKE_STATIONS,
        schemas.RIDOH_STATIONS,
    )
    curated = run_concurrently(
        spark,
        make_step(study.WQP, curate_portal, FILE_KINDS["portal"], schemas.WQP_SITES),
        make_step(
            study.CHESAPEAKE, curate_profiles, FILE_KINDS["profiles"], *station_tables
        ),
        make_step(study.BUZZARDS, delivery.volunteers, FILE_KINDS["samples"]),
        make_step(
            study.RIDOH,
            curate_field_results,
            FILE_KINDS["sites"],
            schemas.RIDOH_RESULTS,
            *station_tables,
        ),
    )
    observations = stack(curated)
    published, *_ = run_concurrently(
        spark,
        partial(
            output.refresh, "landed_observations", observations, PARQUET_BY_PROVIDER
        ),
        partial(
            output.export,
            "landed_observations_tsv",
            observations.drop("file_name"),
            TSV,
        ),
        make_step("file_report", delivery.report, "*"),
    )
    return published
