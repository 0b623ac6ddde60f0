"""Curate Water Quality Portal (WQP) downloads.

The input is in long format, with one measurement per row and mixed units.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brackish import study
from brackish.functions.cells import to_number, to_text
from brackish.functions.dates import HMS, YMD, sample_time
from brackish.operators.columns import conform_schema, require_columns
from brackish.operators.joins import null_safe_join
from brackish.operators.reshape import pivot
from brackish.operators.screening import Rules, filter_accepted, is_valid_unit
from brackish.plans.curation.stations import select_portal_details
from brackish.schemas import OBSERVATION, WQP_RESULTS, WQP_SITES, Schema
from brackish.sources.datasets import Output
from brackish.sources.formats import PARQUET
from brackish.sources.tables import read_table

STATION = "monitoring_location_identifier"
EXPORT_FORMAT = PARQUET
# Downloads overlap, so the key includes `source_file` to average each one separately.
VISIT_KEY = ("source_file", "stn_id", "date", "timestamp")


def is_target_characteristic(
    characteristics: Iterable[str] = study.WQP_CHARACTERISTICS,
) -> Column:
    """Return a predicate for results that exactly match one of the given characteristic names."""
    return col("characteristic_name").isin(*characteristics)


def rules(characteristics: Iterable[str] = study.WQP_CHARACTERISTICS) -> Rules:
    """Return screening rules requiring a target characteristic and a valid unit."""
    return {
        "parameter": is_target_characteristic(characteristics),
        "unit": is_valid_unit("measure_unit_code", study.REJECTED_UNITS),
    }


def parse_date_and_timestamp() -> tuple[Column, Column]:
    """Return expressions for the canonical `date` and `timestamp` columns."""
    return sample_time("activity_start_date", YMD, "activity_start_time", HMS)


def compute_visit_means(
    results: DataFrame,
    measures: Mapping[str, str] = study.WQP_MEASURES,
    per: Sequence[str] = VISIT_KEY,
) -> DataFrame:
    """Average the accepted results and pivot them to one wide row per group.

    `per` is the grouping key: `VISIT_KEY` or a subset of its columns. `measures` maps each
    characteristic to its output column. Supports streaming input.
    """
    require_columns(
        results, ["source_file", *WQP_RESULTS.required], "the portal's results"
    )
    characteristics = dict.fromkeys([*study.WQP_CHARACTERISTICS, *measures])
    readings = filter_accepted(results, rules(characteristics)).select(
        "source_file",
        to_text(STATION).alias("stn_id"),
        *parse_date_and_timestamp(),
        "characteristic_name",
        to_number("result_measure_value").alias("value"),
    )
    return pivot(readings, per, "characteristic_name", "value", measures)


def enrich_visits(
    visits: DataFrame, sites: DataFrame, schema: Schema = OBSERVATION
) -> DataFrame:
    """Join station details to the output of `compute_visit_means` and conform it to `schema`."""
    enriched_df = null_safe_join(visits, select_portal_details(sites), "stn_id")
    return conform_schema(enriched_df, schema, coalition=lit(study.WQP))


def observations(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one canonical observation per visit and matching catalogue row."""
    return enrich_visits(compute_visit_means(results), sites)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of the curated WQP observations in `data_dir`."""
    results = read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    return observations(results, read_table(spark, data_dir, WQP_SITES, numbered=False))


def curate_wqp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform WQP downloads into canonical observations and publish them as a table.

    Only target characteristics with valid units are included. Measurements with the same file,
    station and time are averaged. Results with no parseable date or time form separate visits.
    """
    curated_df = read_observations(spark, data_dir)
    return Output(spark, output_dir).publish(study.WQP, curated_df, EXPORT_FORMAT)
