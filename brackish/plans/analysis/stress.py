"""Low oxygen and low pH: when they occur, for how long, and at what depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    unix_date,
    year,
)

from brackish import study
from brackish.functions.cells import finite, present, snap_to_zero
from brackish.functions.dates import MDY, parse_date
from brackish.operators.reshape import pivot
from brackish.plans.curation.archive import STATION, read_station_rows
from brackish.plans.curation.chesapeake import BOTTOM, SURFACE
from brackish.plans.curation.nwis import get_current_means
from brackish.schemas import CHESAPEAKE_RESULTS, NWIS_DAILY
from brackish.sources.tables import read_table


def with_rolling_means(means: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add `mean_<span>` and `n_<span>` over a trailing window of each span, in calendar days.

    `means` has one row per series and day, so the date range bounds each window partition's size.
    """
    series_window = Window.partitionBy("site_no", "parm_cd").orderBy("day")
    rolling_columns = {}
    for span in spans:
        trailing_window = series_window.rangeBetween(1 - span, 0)
        rolling_columns[f"mean_{span}"] = avg("daily_value").over(trailing_window)
        rolling_columns[f"n_{span}"] = count("*").over(trailing_window).cast("int")
    return (
        means.withColumn("day", unix_date("value_date"))
        .select(
            *means.columns,
            *(column.alias(name) for name, column in rolling_columns.items()),
        )
        .withColumns({f"mean_{span}": snap_to_zero(f"mean_{span}") for span in spans})
    )


def rolling_gauge_means(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute rolling averages of each gauge's daily means (7 and 30 calendar days by default)."""
    return with_rolling_means(
        get_current_means(read_table(spark, data_dir, NWIS_DAILY)), spans
    )


def find_low_oxygen_periods(daily_oxygen: DataFrame, threshold: float) -> DataFrame:
    """Find runs of consecutive days below the threshold, given one row per gauge and day."""
    # Gaps and islands: the date minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("site_no").orderBy("value_date")
    )
    return (
        daily_oxygen.where(col("daily_value") < threshold)
        .withColumn("run", unix_date("value_date") - row_number)
        .groupBy("site_no", "run")
        .agg(
            F.min("value_date").alias("begin_date"),
            F.max("value_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.min("daily_value").alias("min_do"),
            min_by("value_date", struct("daily_value", "value_date")).alias("min_date"),
            avg("daily_value").alias("mean_do"),
        )
        .drop("run")
    )


def low_oxygen_episodes(
    spark: SparkSession, data_dir: str, threshold: float = study.LOW_OXYGEN
) -> DataFrame:
    """Find each gauge's episodes of low dissolved oxygen. A day without a value ends an episode."""
    daily = read_table(spark, data_dir, NWIS_DAILY)
    return find_low_oxygen_periods(
        get_current_means(daily, study.OXYGEN_PARAMETER), threshold
    )


def count_stress_days(
    observations: DataFrame, low_oxygen: float, low_ph: float
) -> DataFrame:
    """Count days with both oxygen and pH readings, and how many were low, per station and year."""
    daily_flags = (
        observations.where("date IS NOT NULL")
        .groupBy(*STATION, "date")
        .agg(
            (F.min("DO") < low_oxygen).alias("low_do"),
            (F.min("PH") < low_ph).alias("low_ph"),
        )
        .dropna(subset=["low_do", "low_ph"])
    )
    return daily_flags.groupBy(*STATION, year("date").alias("year")).agg(
        count("*").alias("n_days"),
        count_if("low_do").alias("n_low_do"),
        count_if("low_ph").alias("n_low_ph"),
        count_if(col("low_do") & col("low_ph")).alias("n_both"),
    )


def low_oxygen_low_ph_days(
    spark: SparkSession,
    data_dir: str,
    low_oxygen: float = study.LOW_OXYGEN,
    low_ph: float = study.LOW_PH,
) -> DataFrame:
    """Count days with low oxygen, low pH and both, per station and year."""
    return count_stress_days(read_station_rows(spark, data_dir), low_oxygen, low_ph)


def compare_surface_and_bottom(results: DataFrame) -> DataFrame:
    """Compare surface and bottom means per station, day and parameter, where both exist."""
    layer_columns = {SURFACE: "surface_value", BOTTOM: "bottom_value"}
    readings = results.where(
        present("station")
        & col("layer").isin(*layer_columns)
        & col("parameter_name").isin(*study.CHESAPEAKE_MEASURES)
    ).withColumns(
        {"date": parse_date("sample_date", MDY), "value": finite("measure_value")}
    )
    means = pivot(
        readings, ["station", "date", "parameter_name"], "layer", "value", layer_columns
    )
    return means.dropna().withColumn(
        "difference", snap_to_zero(col("surface_value") - col("bottom_value"))
    )


def surface_bottom_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare surface and bottom water to show what the surface-only curation omits."""
    return compare_surface_and_bottom(
        read_table(spark, data_dir, CHESAPEAKE_RESULTS, numbered=False)
    )
