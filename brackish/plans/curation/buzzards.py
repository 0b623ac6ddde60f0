"""Buzzards Bay volunteer samples: one wide row per sample, with a quality code per sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from brackish import study
from brackish.functions.cells import finite, present
from brackish.functions.dates import HM, MDY, sample_time
from brackish.operators.columns import conform_schema, require_columns
from brackish.operators.joins import null_safe_join
from brackish.operators.screening import Rules, filter_accepted, has_no_excluded_flags
from brackish.plans.curation.stations import select_station_list_details
from brackish.schemas import BUZZARDS_SAMPLES, OBSERVATION, Schema
from brackish.sources.datasets import Output
from brackish.sources.formats import TSV
from brackish.sources.tables import read_station_list, read_table

STATION = "stn_id"
EXPORT_FORMAT = TSV

# Source columns for each measure's reading and quality code.
READINGS = {"TEMP": "temp_c", "DO": "do_mgl", "PH": "ph", "SAL": "sal_field"}
FLAGS = {"TEMP": "temp_qc", "DO": "do_qc", "PH": "ph_qc", "SAL": "sal_qc"}
MEASURE_FLAGS = tuple(FLAGS.values())
ALL_FLAGS = (*MEASURE_FLAGS, "time_qc")


def rules(flags: Sequence[str] = MEASURE_FLAGS) -> Rules:
    """Return rules requiring a station ID and no excluded quality code in any `flags` column."""
    return {
        "qc_code": has_no_excluded_flags(flags, study.EXCLUDED_QC_CODES),
        "no_station": present(STATION),
    }


def parse_date_and_timestamp() -> tuple[Column, Column]:
    """Parse a sample's date and time into the canonical `date` and `timestamp` columns."""
    return sample_time("samp_date", MDY, "samp_time", HM)


def observations(
    samples: DataFrame,
    stations: DataFrame,
    flags: Sequence[str] = MEASURE_FLAGS,
    schema: Schema = OBSERVATION,
) -> DataFrame:
    """Build canonical rows from samples with a station ID and no excluded quality code in `flags`.

    `samples` may be a streaming DataFrame. Extra columns in `schema` are passed through from it.
    """
    require_columns(
        samples, [*BUZZARDS_SAMPLES.required, *flags], "the volunteer samples"
    )
    readings = filter_accepted(samples, rules(flags)).select(
        *(name for name in schema if name not in OBSERVATION),
        STATION,
        *(finite(column).alias(measure) for measure, column in READINGS.items()),
        finite("totdep_m").alias("depth"),
        *parse_date_and_timestamp(),
    )
    enriched = null_safe_join(readings, select_station_list_details(stations), "stn_id")
    return conform_schema(enriched, schema, coalition=lit(study.BUZZARDS))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lazy `observations` plan for the samples in `data_dir`."""
    samples = read_table(spark, data_dir, BUZZARDS_SAMPLES, numbered=False)
    return observations(samples, read_station_list(spark, data_dir, study.BUZZARDS))


def curate_buzzards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the volunteer samples and export them to TSV as canonical observations.

    A sample is dropped entirely if any of its four sensors has an excluded quality code.
    """
    curated = read_observations(spark, data_dir)
    return Output(spark, output_dir).publish(study.BUZZARDS, curated, EXPORT_FORMAT)
