"""Seasonal climatology, monthly anomalies and trends per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    month,
    size,
    stddev_samp,
    struct,
    transform,
    trunc,
    when,
    year,
)

from brackish.functions.cells import snap_to_zero
from brackish.operators.regression import fit_seasonal_trend
from brackish.plans.curation.archive import STATION, unpivot_readings, read_station_rows
from brackish.schemas import MEASURES

_SERIES_KEY = (*STATION, "measure")


def compute_climatology(observations: DataFrame) -> DataFrame:
    """Compute statistics per station, measure and calendar month across all years."""
    dated = observations.where("date IS NOT NULL").withColumns(
        {"year": year("date"), "month": month("date")}
    )
    # Merging partial variances can leave floating-point error even when all readings are equal.
    all_equal = (F.min("value") == F.max("value")) & (count("*") > 1)
    return (
        unpivot_readings(dated, [*STATION, "year", "month"])
        .groupBy(*_SERIES_KEY, "month")
        .agg(
            count("*").alias("n"),
            count_distinct("year").alias("n_years"),
            snap_to_zero(avg("value")).alias("mean_value"),
            when(all_equal, 0.0).otherwise(stddev_samp("value")).alias("sd_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def seasonal_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's typical conditions and sampling coverage by calendar month."""
    return compute_climatology(read_station_rows(spark, data_dir))


def compute_monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compare each monthly mean with its calendar month's `norm`, weighting years equally."""
    monthly_means = _compute_period_means(
        observations, trunc("date", "month"), "month_start"
    )
    month_window = Window.partitionBy(*_SERIES_KEY, month("month_start"))
    monthly_means = monthly_means.withColumns(
        {
            "norm": avg("value").over(month_window),
            "n_years": count("*").over(month_window),
        }
    )
    return monthly_means.select(
        *_SERIES_KEY,
        "month_start",
        snap_to_zero("value").alias("mean_value"),
        snap_to_zero("norm").alias("norm"),
        "n_years",
        snap_to_zero(col("value") - col("norm")).alias("anomaly"),
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each station's monthly mean from its norm for that month."""
    return compute_monthly_anomalies(read_station_rows(spark, data_dir))


def fit_trend_models(
    observations: DataFrame, min_days: int = 24, min_years: int = 3, min_months: int = 4
) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to the daily means of each well-sampled series."""
    # Aggregating to one row per day bounds each collected array by the station's date range.
    series = (
        _compute_period_means(observations, col("date"), "day")
        .groupBy(*_SERIES_KEY)
        .agg(collect_list(struct("day", "value")).alias("days"))
    )
    dates = col("days.day")
    well_sampled = series.where(
        (size("days") >= min_days)
        & (size(array_distinct(transform(dates, year))) >= min_years)
        & (size(array_distinct(transform(dates, month))) >= min_months)
    )
    fitted = well_sampled.withColumn(
        "fit", fit_seasonal_trend(dates, col("days.value"))
    )
    return fitted.select(
        *_SERIES_KEY,
        size("days").cast("bigint").alias("n_days"),
        *(
            snap_to_zero(f"fit.{c}").alias(c)
            for c in ("trend_per_year", "amplitude", "rmse")
        ),
    )


def station_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's trend and annual cycle, so seasonal sampling does not bias the trend."""
    return fit_trend_models(read_station_rows(spark, data_dir))


def _compute_period_means(
    observations: DataFrame, period: Column, period_name: str
) -> DataFrame:
    """Compute the mean `value` per station, period and `measure`, unpivoting after the shuffle."""
    dated = observations.where("date IS NOT NULL")
    means = dated.groupBy(*STATION, period.alias(period_name)).agg(
        *(avg(m).alias(m) for m in MEASURES)
    )
    return unpivot_readings(means, [*STATION, period_name])
