"""Audit the portal's inconsistent names and units, which curation filters but never normalizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    get,
    lit,
    lower,
    when,
)

from brackish import study
from brackish.functions.cells import null_safe_isin, to_number, to_text
from brackish.functions.text import first_word
from brackish.operators.screening import is_valid_unit
from brackish.plans.curation import wqp
from brackish.schemas import WQP_RESULTS
from brackish.sources.tables import create_lookup_table, read_table

# Conversions for rejected units: characteristic, source unit, target measure, zero offset and
# scale factor. Percent saturation is omitted because its conversion depends on temperature and
# salinity.
_CONVERSIONS = (
    ("Temperature, water", "deg F", "TEMP", 32.0, 5 / 9),
    ("Dissolved oxygen (DO)", "ppm", "DO", 0.0, 1.0),
    ("Salinity", "ppth", "SAL", 0.0, 1.0),
    ("Salinity", "ppm", "SAL", 0.0, 0.001),
)
_CONVERSION_SCHEMA = {
    "characteristic_name": "string",
    "measure_unit_code": "string",
    "measure": "string",
    "zero": "double",
    "factor": "double",
}


def summarize_unit_ranges(results: DataFrame) -> DataFrame:
    """Compute counts and value ranges per target characteristic and unit."""
    readings = results.where(wqp.is_target_characteristic()).select(
        col("characteristic_name").alias("characteristic"),
        to_text("measure_unit_code").alias("unit"),
        to_text(wqp.STATION).alias("stn_id"),
        to_number("result_measure_value").alias("value"),
    )
    return readings.groupBy("characteristic", "unit").agg(
        is_valid_unit("unit", study.REJECTED_UNITS).alias("accepted"),
        count("*").alias("n_rows"),
        count_distinct("stn_id").alias("n_stations"),
        count("value").alias("n_numbers"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def wqp_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and value ranges per target characteristic, as curation does not convert units."""
    return summarize_unit_ranges(
        read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    )


def convert_units(results: DataFrame) -> DataFrame:
    """Return numeric results that have a convertible unit, with `value` in the canonical unit."""
    conversions = create_lookup_table(
        results.sparkSession, _CONVERSIONS, _CONVERSION_SCHEMA
    )
    converted_value = (to_number("result_measure_value") - col("zero")) * col("factor")
    return (
        results.where(col("measure_unit_code").isin(*study.REJECTED_UNITS))
        .join(broadcast(conversions), ["characteristic_name", "measure_unit_code"])
        .select(
            "row_id",
            to_text(wqp.STATION).alias("stn_id"),
            *wqp.parse_date_and_timestamp(),
            "measure",
            converted_value.alias("value"),
            col("measure_unit_code").alias("from_unit"),
        )
        .dropna(subset=["value"])
    )


def converted_unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover portal readings that curation drops only for their unit, where it is convertible."""
    return convert_units(read_table(spark, data_dir, WQP_RESULTS))


def match_characteristic_names(results: DataFrame) -> DataFrame:
    """Count rows per characteristic, matching non-target names to a target name by first word."""
    target_names = lit([*study.WQP_CHARACTERISTICS])
    name = col("characteristic")
    is_target = null_safe_isin(name, study.WQP_CHARACTERISTICS)
    matches = F.filter(
        target_names,
        lambda target: lower(first_word(target)) == lower(first_word(name)),
    )
    counts = results.groupBy(
        to_text("characteristic_name").alias("characteristic")
    ).count()
    return counts.select(
        name,
        is_target.alias("wanted"),
        when(~is_target, get(matches, 0)).alias("resembles"),
        col("count").alias("n_rows"),
    )


def characteristic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portal's characteristic names, flagging dropped ones that may be misspelt."""
    return match_characteristic_names(
        read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    )
