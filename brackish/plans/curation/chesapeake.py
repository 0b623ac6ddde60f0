"""Chesapeake Bay depth profiles: one measurement per row, already validated by the provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from brackish import study
from brackish.functions.cells import finite, to_text
from brackish.functions.dates import HMS, MDY, sample_time
from brackish.operators.columns import conform_schema, require_columns
from brackish.operators.joins import null_safe_join
from brackish.operators.reshape import pivot, pivot_sparse
from brackish.operators.screening import Rules, filter_accepted
from brackish.plans.curation.stations import select_station_list_details
from brackish.schemas import CHESAPEAKE_RESULTS, OBSERVATION, Schema
from brackish.sources.datasets import Output
from brackish.sources.formats import QUOTED_TSV
from brackish.sources.tables import read_station_list, read_table

STATION = "station"
EXPORT_FORMAT = QUOTED_TSV

# The provider pads its layer codes to two characters.
SURFACE = "S "
BOTTOM = "B "


def rules() -> Rules:
    """Return a rule keeping the surface layer, the only one comparable across providers."""
    return {"layer": col("layer") == SURFACE}


def observations(
    results: DataFrame, stations: DataFrame, schema: Schema = OBSERVATION
) -> DataFrame:
    """Build one canonical row per surface measurement, using its actual sampling coordinates.

    Extra columns in `schema` are passed through from `results`.
    """
    measures = pivot_sparse("parameter_name", "value", study.CHESAPEAKE_MEASURES)
    extra_columns = [name for name in schema if name not in OBSERVATION]
    readings = _select_surface_readings(results, *extra_columns).select("*", *measures)
    enriched = null_safe_join(
        readings, select_station_list_details(stations).drop("lat", "long"), "stn_id"
    )
    return conform_schema(enriched, schema, coalition=lit(study.CHESAPEAKE))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lazy `observations` plan for the results in `data_dir`."""
    results = read_table(spark, data_dir, CHESAPEAKE_RESULTS, numbered=False)
    return observations(results, read_station_list(spark, data_dir, study.CHESAPEAKE))


def curate_chesapeake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the profiles' surface measurements to TSV as canonical observations.

    Measurements are not aggregated, so each row has at most one non-null measure. See
    `chesapeake_visits` for the aggregated form.
    """
    curated = read_observations(spark, data_dir)
    return Output(spark, output_dir).publish(study.CHESAPEAKE, curated, EXPORT_FORMAT)


def aggregate_surface_visits(results: DataFrame) -> DataFrame:
    """Pivot to one row per station and time, with each measure's mean and the maximum depth."""
    return pivot(
        _select_surface_readings(results),
        ["stn_id", "date", "timestamp"],
        "parameter_name",
        "value",
        study.CHESAPEAKE_MEASURES,
        also=[F.max("depth").alias("depth"), count("*").alias("n_rows")],
    )


def chesapeake_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate surface measurements to one row per visit, matching the other providers' grain."""
    return aggregate_surface_visits(
        read_table(spark, data_dir, CHESAPEAKE_RESULTS, numbered=False)
    )


def _select_surface_readings(results: DataFrame, *extra_columns: str) -> DataFrame:
    require_columns(results, CHESAPEAKE_RESULTS.required, "the depth profiles")
    return filter_accepted(results, rules()).select(
        *extra_columns,
        to_text(STATION).alias("stn_id"),
        *sample_time("sample_date", MDY, "sample_time", HMS),
        "parameter_name",
        finite("measure_value").alias("value"),
        finite("total_depth").alias("depth"),
        finite("latitude").alias("lat"),
        finite("longitude").alias("long"),
    )
