"""Comparison of water quality near each wastewater facility and farther away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    trunc,
    when,
    zeroifnull,
)

from brackish.functions.cells import snap_to_zero
from brackish.operators.joins import null_safe_join
from brackish.plans.analysis.proximity import facilities_near_stations
from brackish.plans.curation.archive import unpivot_readings, read_station_rows
from brackish.schemas import MEASURES
from brackish.sources.files import materialize

_SIDES = ("near", "far")


def compare_near_far_means(
    observations: DataFrame, stations: DataFrame, near_m: float
) -> DataFrame:
    """Compute near and far means per permit and measure, over months with data on both sides.

    `stations` maps each `stn_id` to its `nearest_id` and `distance_m`. Stations are weighted
    equally within each side and month, and months are weighted equally, so neither a frequently
    sampled station nor a side sampled only in summer biases the comparison.
    """
    station_sides = stations.dropna(subset=["stn_id", "nearest_id"]).select(
        "stn_id",
        col("nearest_id").alias("pgm_sys_id"),
        when(col("distance_m") <= near_m, "near").otherwise("far").alias("side"),
    )
    monthly = (
        observations.where("date IS NOT NULL")
        .groupBy("stn_id", trunc("date", "month").alias("month"))
        .agg(*(avg(measure).alias(measure) for measure in MEASURES))
    )
    monthly_with_side = materialize(monthly.join(station_sides, "stn_id"))
    readings = unpivot_readings(
        monthly_with_side, ["pgm_sys_id", "side", "stn_id", "month"]
    )

    def when_side(side: str, column: str) -> Column:
        return when(col("side") == side, col(column))

    series_keys = ["pgm_sys_id", "measure"]
    side_means = readings.groupBy(*series_keys, "month").agg(
        *(avg(when_side(s, "value")).alias(s) for s in _SIDES)
    )
    has_both_sides = isnotnull("near") & isnotnull("far")
    means = side_means.groupBy(*series_keys).agg(
        count_if(has_both_sides).alias("n_months"),
        *(
            snap_to_zero(avg(when(has_both_sides, col(s)))).alias(f"{s}_mean")
            for s in _SIDES
        ),
    )
    station_counts = (
        null_safe_join(
            readings, side_means.where(has_both_sides), [*series_keys, "month"], "semi"
        )
        .select(*series_keys, "side", "stn_id")
        .distinct()
        .groupBy(*series_keys)
        .agg(*(count(when_side(side, "stn_id")).alias(side) for side in _SIDES))
    )
    return means.join(station_counts, series_keys, "left").select(
        *series_keys,
        "n_months",
        *(zeroifnull(side).alias(f"n_{side}") for side in _SIDES),
        *(f"{side}_mean" for side in _SIDES),
    )


def facility_water_contrast(
    spark: SparkSession, data_dir: str, near_m: float = 2_000.0
) -> DataFrame:
    """Compare readings within 2 km of each facility with those 2-5 km away, matched by month."""
    stations = facilities_near_stations(spark, data_dir)
    return compare_near_far_means(read_station_rows(spark, data_dir), stations, near_m)
