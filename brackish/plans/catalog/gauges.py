"""The gauge catalogue: the series available at each gauge and their date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from brackish import study
from brackish.functions.aggregates import ordered_concat
from brackish.operators.columns import blank_to_null
from brackish.operators.ranking import first_per_key
from brackish.schemas import NWIS_CATALOG
from brackish.sources.tables import read_table

_IDENTITY_COLUMNS = ("station_nm", "huc", "parm_cd")
_DETAIL_COLUMNS = ("begin_date", "end_date", "loc_web_ds", "dec_lat_va", "dec_long_va")


def filter_catalog_series(
    catalog: DataFrame,
    watersheds: Sequence[str] = study.WATERSHEDS,
    parameters: Sequence[str] = study.GAUGE_PARAMETERS,
    service: str = study.DAILY_SERVICE,
) -> DataFrame:
    """Filter the catalogue to one data type and the given watersheds and parameters."""
    is_target_series = (
        (col("data_type_cd") == service)
        & col("parm_cd").isin(*parameters)
        & col("huc").isin(*watersheds)
    )
    return blank_to_null(catalog.where(is_target_series), always_filled=["site_no"])


def series_by_watershed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily series for the target parameters at gauges in the study watersheds."""
    return filter_catalog_series(read_table(spark, data_dir, NWIS_CATALOG))


def select_eligible_gauges(
    series: DataFrame,
    min_parameters: int = 3,
    active_since: date = study.GAUGE_ACTIVE_SINCE,
) -> DataFrame:
    """Return one row per gauge with `min_parameters` or more parameters, at least one still active.

    Series are deduplicated to the first catalogue row per gauge and parameter. `params` lists the
    parameters and `times` counts them. The other columns come from the first active row.
    """
    active_row_id = when(col("end_date") >= active_since, col("row_id"))
    gauges = (
        first_per_key(series, ["site_no", "parm_cd"])
        .groupBy("site_no")
        .agg(
            min_by(struct(*_IDENTITY_COLUMNS, *_DETAIL_COLUMNS), active_row_id).alias(
                "active"
            ),
            ordered_concat("parm_cd", order="row_id").alias("params"),
            count("*").alias("times"),
        )
    )
    return (
        gauges.where(col("active").isNotNull() & (col("times") >= min_parameters))
        .select("*", "active.*")
        .select("site_no", *_IDENTITY_COLUMNS, "params", "times", *_DETAIL_COLUMNS)
    )


def available_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study gauges with three or more target daily parameters and still active in 2019."""
    return select_eligible_gauges(series_by_watershed(spark, data_dir))
