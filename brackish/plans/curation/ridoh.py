"""Curate Rhode Island (RIDOH) field and lab results.

The input has one measurement per row, with multiple depths and sample times per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit, when

from brackish import study
from brackish.functions.aggregates import mean_timestamp
from brackish.functions.cells import to_number, to_text
from brackish.functions.dates import HMS, MDY, parse_date, parse_time_of_day
from brackish.functions.text import code_suffix
from brackish.operators.columns import conform_schema, require_columns
from brackish.operators.joins import null_safe_join
from brackish.operators.reshape import pivot
from brackish.operators.screening import (
    Rules,
    filter_accepted,
    rejection_reason,
    has_no_excluded_flags,
)
from brackish.plans.curation.stations import select_station_list_details
from brackish.schemas import OBSERVATION, RIDOH_RESULTS
from brackish.sources.datasets import Output
from brackish.sources.formats import TSV
from brackish.sources.tables import read_station_list, read_table

STATION = "ww_id"
EXPORT_FORMAT = TSV
PARAMETER_DAY_KEY = ("stn_id", "date", "parameter_code")


def rules() -> Rules:
    """Return screening rules requiring a target parameter code and no excluded qualifier."""
    return {
        "parameter": code_suffix("parameter_label").isin(*study.RIDOH_MEASURES),
        "qualifier": has_no_excluded_flags(
            ["qualifier_code"], study.EXCLUDED_QUALIFIERS
        ),
    }


def parse_station_and_date() -> tuple[Column, Column]:
    """Return expressions for the canonical `stn_id` and `date` columns."""
    return to_text(STATION).alias("stn_id"), parse_date("date_of_sample", MDY).alias(
        "date"
    )


def observations(results: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one canonical observation per station and day with at least one accepted result.

    Rejected results still contribute to the mean sampling time. They go through the same
    aggregation with a null parameter code, which avoids a second scan and a join.
    """
    require_columns(results, RIDOH_RESULTS.required, "the field and lab results")
    is_accepted = rejection_reason(rules()).isNull()
    readings = results.select(
        *parse_station_and_date(),
        parse_time_of_day("sample_time", HMS).alias("seconds"),
        when(is_accepted, code_suffix("parameter_label")).alias("code"),
        to_number("concentration").alias("value"),
    )
    daily_df = pivot(
        readings,
        ["stn_id", "date"],
        "code",
        "value",
        study.RIDOH_MEASURES,
        also=[
            mean_timestamp("date", "seconds").alias("timestamp"),
            count("code").alias("kept"),
        ],
    )
    enriched_df = null_safe_join(
        daily_df.where("kept > 0"), select_station_list_details(stations), "stn_id"
    )
    return conform_schema(enriched_df, OBSERVATION, coalition=lit(study.RIDOH))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of the curated RIDOH observations in `data_dir`."""
    results = read_table(spark, data_dir, RIDOH_RESULTS, numbered=False)
    return observations(results, read_station_list(spark, data_dir, study.RIDOH))


def curate_ridoh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate field and lab results to one observation per station and day, and export as TSV.

    Values are averaged across depths and replicates, and the timestamp is the mean sampling time.
    """
    curated_df = read_observations(spark, data_dir)
    return Output(spark, output_dir).publish(study.RIDOH, curated_df, EXPORT_FORMAT)


def compute_daily_means(results: DataFrame) -> DataFrame:
    """Count and average accepted results by `PARAMETER_DAY_KEY`. Supports streaming input."""
    readings = filter_accepted(results, rules()).select(
        *parse_station_and_date(),
        code_suffix("parameter_label").alias("parameter_code"),
        to_number("concentration").alias("value"),
    )
    return readings.groupBy(*PARAMETER_DAY_KEY).agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
    )


def ridoh_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily means underlying the curated rows in long format, with result counts."""
    return compute_daily_means(
        read_table(spark, data_dir, RIDOH_RESULTS, numbered=False)
    )
