"""Data coverage per provider and active sampling periods per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lag, lit, when, year

from brackish.operators.columns import stack
from brackish.plans.curation.archive import STATION, read_archive, read_station_rows
from brackish.schemas import MEASURES


def coverage_by_level(observations: DataFrame) -> DataFrame:
    """Count rows, stations and readings per provider and year, per provider, and overall."""
    reading_counts = {
        f"n_{measure.lower()}": f"count(`{measure}`)" for measure in MEASURES
    }
    reading_counts["n_complete"] = (
        f"count({', '.join(f'`{measure}`' for measure in MEASURES)})"
    )
    count_exprs = {"n_rows": "count(*)", **reading_counts}
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs]

    # All three levels reuse this aggregation, so stations can be counted without `distinct`.
    station_years = observations.groupBy(*STATION, year("date").alias("year")).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    stations = station_years.groupBy(*STATION).agg(*sum_exprs)
    levels = {
        "year": station_years.groupBy("coalition", "year"),
        "provider": stations.groupBy("coalition"),
        "all": stations.groupBy(),
    }
    totals = (
        grouped.agg(
            lit(level).alias("level"), count("stn_id").alias("n_stations"), *sum_exprs
        )
        for level, grouped in levels.items()
    )
    columns = ("level", "coalition", "year", "n_rows", "n_stations", *reading_counts)
    return stack(totals, fill_absent=True).select(*columns)


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data coverage per provider and year, with subtotals and a grand total."""
    return coverage_by_level(read_archive(spark, data_dir, numbered=False))


def find_deployment_periods(observations: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each station's sampling dates, splitting on gaps longer than `max_gap_days`."""
    # Aggregating to one row per day bounds each window partition by the station's date range.
    daily_counts = (
        observations.where("date IS NOT NULL").groupBy(*STATION, "date").count()
    )
    station_window = Window.partitionBy(*STATION).orderBy("date")
    gap = datediff("date", lag("date").over(station_window))
    return (
        daily_counts.withColumn("long_gap", when(gap > max_gap_days, gap))
        .withColumn(
            "deployment_no", count("long_gap").over(station_window).cast("int") + 1
        )
        .groupBy(*STATION, "deployment_no")
        .agg(
            F.min("date").alias("begin_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            F.sum("count").alias("n_rows"),
            F.max("long_gap").alias("gap_days"),
        )
    )


def station_deployments(
    spark: SparkSession, data_dir: str, max_gap_days: int = 90
) -> DataFrame:
    """Split each station's date range into periods of active sampling."""
    return find_deployment_periods(read_station_rows(spark, data_dir), max_gap_days)
