"""Extracts by station and period, from tables clustered for data skipping."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brackish import schemas, study
from brackish.operators.columns import conform_schema
from brackish.plans.catalog.gauges import available_gauges
from brackish.plans.curation.archive import canonical
from brackish.plans.curation.nwis import pivot_series
from brackish.sources.clustered import ClusteredTable
from brackish.sources.datasets import Output
from brackish.sources.tables import (
    TableFiles,
    create_lookup_table,
    read_table,
    table_paths,
)


def load_archive_store(output: Output, data_dir: str) -> ClusteredTable:
    """Sync and return the output directory's canonical archive, clustered by station and date."""
    store = ClusteredTable(
        output.spark, f"{output.path}/archive_by_station", "stn_id", "date"
    )
    return _refresh_store(
        store, output.spark, data_dir, schemas.OBSERVATION_ARCHIVE, canonical
    )


def load_gauge_store(output: Output, data_dir: str) -> ClusteredTable:
    """Sync and return the store of all daily values and revisions, clustered by gauge and date."""
    store = ClusteredTable(
        output.spark, f"{output.path}/values_by_gauge", "site_no", "value_date"
    )
    apply_schema = partial(conform_schema, schema=schemas.NWIS_DAILY.schema)
    return _refresh_store(
        store, output.spark, data_dir, schemas.NWIS_DAILY, apply_schema
    )


def station_period_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the rows matching `station_requests` from the archive clustered by station and date.

    Each distinct (`stn_id`, `first_day`, `last_day`) returns that station's rows in the period,
    across all providers. The store is written once, and new archive Parquet files are added
    incrementally. If the data directory has no archive, the existing store is queried as is.
    """
    requests = read_table(spark, data_dir, schemas.STATION_REQUESTS)
    return load_archive_store(Output(spark, output_dir), data_dir).extract(requests)


def gauge_period_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gauges: Sequence[str] | None = None,
    first_day: date = study.GAUGE_PERIOD[0],
    last_day: date = study.GAUGE_PERIOD[1],
) -> DataFrame:
    """Return current daily values in wide format for `gauges` (all available gauges by default).

    Reads from a store clustered by gauge and date, maintained as in `station_period_extracts`.
    """
    if gauges is None:
        sites = available_gauges(spark, data_dir)
    else:
        sites = create_lookup_table(spark, zip(gauges), {"site_no": "string"})
    requests = sites.withColumns(
        {"first_day": lit(first_day), "last_day": lit(last_day)}
    )
    values = load_gauge_store(Output(spark, output_dir), data_dir).extract(requests)
    return pivot_series(values, period=(first_day, last_day))


def _refresh_store(
    store: ClusteredTable,
    spark: SparkSession,
    data_dir: str,
    table: schemas.Table,
    transform: Callable[[DataFrame], DataFrame],
) -> ClusteredTable:
    if not table_paths(spark, data_dir, [table]):
        return store
    source = TableFiles(spark, data_dir, table)

    def read_files(file_names: Collection[str]) -> DataFrame:
        return transform(source.read(file_names, numbered=True))

    store.sync(source.files, read_files, source.separable)
    return store
