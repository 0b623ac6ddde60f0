"""Parameter code dictionary lookups, searches and usage counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    explode,
    expr,
    when,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import present, to_text
from brackish.operators.joins import null_safe_join
from brackish.schemas import NWIS_CATALOG, NWIS_DAILY, PARAMETER_DICTIONARY, WQP_RESULTS
from brackish.sources.tables import read_table

# The empty pattern matches every name in the dictionary.
STUDY_PATTERNS = ("oxygen", "temperature|salinity", "")


def count_code_usage(
    dictionary: DataFrame, daily: DataFrame, results: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Return the dictionary entries for `codes`, with gauge and portal row counts for each."""
    is_target_code = col("parameter_cd").isin(*codes)
    gauge_rows = daily.selectExpr("parm_cd AS parameter_cd", "true AS from_gauge")
    portal_rows = results.selectExpr("parameter_cd", "false AS from_gauge")
    counts = (
        gauge_rows.unionByName(portal_rows)
        .where(is_target_code)
        .groupBy("parameter_cd")
        .agg(
            expr("count_if(from_gauge) AS gauge"),
            expr("count_if(NOT from_gauge) AS portal"),
        )
    )
    return null_safe_join(
        dictionary.where(is_target_code), counts, "parameter_cd"
    ).select(
        "parameter_cd",
        to_text("parameter_nm").alias("parameter_nm"),
        zeroifnull("gauge").alias("n_gauge_rows"),
        zeroifnull("portal").alias("n_portal_rows"),
    )


def parameter_lookup(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = study.DICTIONARY_PARAMETERS,
) -> DataFrame:
    """Look up the names of the study's parameter codes and count the rows that use each code."""
    return count_code_usage(
        read_table(spark, data_dir, PARAMETER_DICTIONARY),
        read_table(spark, data_dir, NWIS_DAILY),
        read_table(spark, data_dir, WQP_RESULTS, numbered=False),
        codes,
    )


def search_parameter_names(dictionary: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per regex and matching name. Matching ignores case for ASCII letters only."""
    name = col("parameter_nm")
    matches = [
        when(name.rlike(f"(?i){pattern}"), pattern)
        for pattern in dict.fromkeys(patterns)
    ]
    return dictionary.where(present(name)).select(
        explode(array_compact(array(*matches))).alias("pattern"), "parameter_cd", name
    )


def search_dictionary(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = STUDY_PATTERNS
) -> DataFrame:
    """Search parameter names by regex and count the gauges that provide each matching parameter."""
    matches = search_parameter_names(
        read_table(spark, data_dir, PARAMETER_DICTIONARY), patterns
    )
    catalog = read_table(spark, data_dir, NWIS_CATALOG, numbered=False)
    site_counts = catalog.groupBy("parm_cd").agg(
        count_distinct("site_no").alias("n_sites")
    )
    return null_safe_join(matches, site_counts, {"parameter_cd": "parm_cd"}).fillna(
        {"n_sites": 0}
    )
