"""The whole report as one job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brackish import schemas
from brackish.plans.report.markers import (
    facility_markers,
    build_grid_clusters,
    build_station_markers,
)
from brackish.plans.report.previews import provider_previews
from brackish.plans.report.series import (
    area_mean_series,
    timeseries_points,
    top_station_series,
)
from brackish.plans.report.summary import station_catalog
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.formats import COUNTED_PARQUET
from brackish.sources.tables import create_lookup_table, table_paths

Job = Callable[[SparkSession, str], DataFrame]

_MANIFEST_SCHEMA = {"dataset": "string", "n_rows": "bigint", "n_columns": "int"}

# The input tables of each dataset that is built straight from the data folder.
_JOB_INPUTS = {
    station_catalog: (schemas.OBSERVATION_ARCHIVE, schemas.LANDED_FILES),
    facility_markers: (schemas.FACILITY_SNAPSHOTS,),
    timeseries_points: (schemas.OBSERVATION_ARCHIVE,),
    top_station_series: (schemas.WQP_RESULTS, schemas.WQP_SITES),
    area_mean_series: (
        schemas.BUZZARDS_SAMPLES,
        schemas.BUZZARDS_STATIONS,
        schemas.CHESAPEAKE_RESULTS,
        schemas.CHESAPEAKE_STATIONS,
        schemas.PROVIDER_STATIONS,
    ),
    provider_previews: (schemas.OBSERVATION_ARCHIVE,),
}


def publish_report_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every table behind the report's map, plots and previews, and return their manifest.

    The `manifest` is written last, with the numbers of rows that the writes observed. Run again
    with the same output folder, the job rebuilds only what is unfinished or has changed inputs.
    """
    output = Output(spark, output_dir)
    published: dict[str, DataFrame] = {}

    def publish_job(job: Job) -> DataFrame:
        name = job.__name__
        inputs = table_paths(spark, data_dir, _JOB_INPUTS[job])
        build = partial(job, spark, data_dir)
        published[name] = output.refresh_from(name, inputs, build, COUNTED_PARQUET)
        return published[name]

    def publish_step(name: str, rows: DataFrame) -> DataFrame:
        published[name] = output.refresh(name, rows, COUNTED_PARQUET)
        return published[name]

    def publish_map() -> None:
        # Each step reads the table that the one before wrote, so the archive is summarised once.
        stations = publish_step(
            "station_markers", build_station_markers(publish_job(station_catalog))
        )
        markers = stations.unionByName(publish_job(facility_markers))
        publish_step("marker_clusters", build_grid_clusters(markers))

    def manifest() -> DataFrame:
        sizes = [
            (n, output.dataset(n).count(), len(rows.columns))
            for n, rows in published.items()
        ]
        return create_lookup_table(spark, sorted(sizes), _MANIFEST_SCHEMA).coalesce(1)

    standalone = (
        top_station_series,
        area_mean_series,
        timeseries_points,
        provider_previews,
    )
    run_concurrently(
        spark, publish_map, *(partial(publish_job, job) for job in standalone)
    )
    marks = [f"{output.dataset(name).published().path}/_SUCCESS" for name in published]
    return output.refresh_from("manifest", marks, manifest)
