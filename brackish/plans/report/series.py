"""Dissolved oxygen time series for the report's plots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    xxhash64,
)

from brackish import study
from brackish.functions.cells import present, to_text
from brackish.functions.dates import format_axis_label, half_year_start
from brackish.operators.joins import null_safe_join
from brackish.operators.ranking import most_frequent_keys, first_per_key, top_n_per_key
from brackish.operators.screening import in_period, filter_without_pushdown
from brackish.plans.curation import buzzards, chesapeake, wqp
from brackish.plans.curation.archive import read_archive
from brackish.schemas import WQP_RESULTS, WQP_SITES
from brackish.sources.files import materialize
from brackish.sources.tables import create_lookup_table, read_station_list, read_table

SERIES_PER_PLOT = 4


def is_plottable(
    measure: str = "DO", period: tuple[datetime, datetime] = study.PLOT_PERIOD
) -> Column:
    """Check that the measure is not null and the timestamp is within the plot period."""
    return isnotnull(measure) & in_period("timestamp", period)


def to_plot_points(observations: DataFrame, measure: str = "DO") -> DataFrame:
    """Rename the location, timestamp and measure columns to `series`, `ts` and `value`."""
    column_mapping = {"location": "series", "timestamp": "ts", measure: "value"}
    return observations.withColumnsRenamed(column_mapping)


def timeseries_points(
    spark: SparkSession, data_dir: str, measure: str = "DO"
) -> DataFrame:
    """Prepare archived oxygen readings for plotting, each with its half-year bucket."""
    half_year = half_year_start("ts")
    return to_plot_points(
        read_archive(spark, data_dir).where(is_plottable(measure)), measure
    ).select(
        "row_id",
        "stn_id",
        "series",
        "ts",
        "value",
        half_year.alias("half_year"),
        format_axis_label(half_year).alias("label"),
    )


def downsample_points(points: DataFrame, size: int, seed: int) -> DataFrame:
    """Randomly sample up to `size` points per station, adding the station's total as `n_points`.

    Sampling selects the points with the smallest `row_id` hashes, so the result is deterministic
    regardless of partitioning or task retries.
    """
    row_hash = xxhash64("row_id", lit(seed))
    sampled = top_n_per_key(points, ["stn_id"], [row_hash, "row_id"], size)
    counts = points.groupBy("stn_id").agg(count("*").alias("n_points"))
    return null_safe_join(sampled, counts, "stn_id").select(
        "row_id", "stn_id", "n_points", "ts", "value"
    )


def sample_plot_points(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Downsample each station's oxygen series to a reproducible random sample for plotting."""
    return downsample_points(timeseries_points(spark, data_dir), size, seed)


def get_top_station_points(results: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return plot points for the top `k` WQP stations by curated row count."""
    top_stations = broadcast(
        most_frequent_keys(wqp.observations(results, sites), "stn_id", k)
    )
    # Ranking needs no measurements, so only the top stations' values are parsed and averaged.
    filtered = wqp.observations(
        null_safe_join(results, top_stations, {wqp.STATION: "stn_id"}, "semi"), sites
    )
    return null_safe_join(
        to_plot_points(filter_without_pushdown(filtered, is_plottable())),
        top_stations,
        "stn_id",
    ).selectExpr("stn_id", "n AS station_rows", "series", "ts", "value")


def top_station_series(
    spark: SparkSession, data_dir: str, k: int = SERIES_PER_PLOT
) -> DataFrame:
    """Return oxygen series for the most sampled WQP stations, labelled by location."""
    results = read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    sites = read_table(spark, data_dir, WQP_SITES, numbered=False)
    return get_top_station_points(results, sites, k)


def get_top_area_means(observations: DataFrame, k: int) -> DataFrame:
    """Average oxygen across stations per timestamp in each provider's `k` most sampled areas."""
    area_keys = ["coalition", "location"]
    area_counts = observations.where("location IS NOT NULL").groupBy(*area_keys).count()
    top_areas = top_n_per_key(
        area_counts, ["coalition"], [desc("count"), "location"], k
    )
    # Safe to broadcast: at most `k` rows for each of a few providers.
    filtered = null_safe_join(
        observations, broadcast(top_areas.select(*area_keys)), area_keys, "semi"
    )
    return (
        to_plot_points(filter_without_pushdown(filtered, is_plottable()))
        .groupBy("coalition", col("series").alias("area"), "ts")
        .agg(
            avg("value").alias("value"),
            count("*").alias("n"),
            count_distinct("stn_id").alias("n_stations"),
        )
    )


def area_mean_series(
    spark: SparkSession, data_dir: str, k: int = SERIES_PER_PLOT
) -> DataFrame:
    """Average oxygen across stations per timestamp for the most sampled areas of each bay."""
    buzzards_df = buzzards.read_observations(spark, data_dir)
    chesapeake_df = chesapeake.read_observations(spark, data_dir)
    return get_top_area_means(buzzards_df.unionByName(chesapeake_df), k)


def get_top_station_means_by_county(
    results: DataFrame, sites: DataFrame, k: int
) -> DataFrame:
    """Return daily mean oxygen for each county's top `k` WQP stations by days with results."""
    daily_means = wqp.compute_visit_means(
        results.where(present(wqp.STATION)), per=["stn_id", "date"]
    )
    daily_means = materialize(daily_means.selectExpr("stn_id", "date", "`DO` AS value"))
    station_lookup = first_per_key(
        sites.where(present(wqp.STATION)), [wqp.STATION]
    ).select(
        col(wqp.STATION).alias("stn_id"),
        to_text("statecode").alias("statecode"),
        to_text("county_name").alias("county"),
        to_text("monitoring_location_name").alias("series"),
    )
    stations = null_safe_join(
        daily_means.groupBy("stn_id").count(), station_lookup, "stn_id"
    )
    top_stations = top_n_per_key(
        stations, ["statecode", "county"], [desc("count"), "stn_id"], k
    )
    in_plot_period = col("date").between(*(bound.date() for bound in study.PLOT_PERIOD))
    return null_safe_join(
        daily_means.where(in_plot_period & isnotnull("value")),
        top_stations,
        "stn_id",
        "inner",
    ).selectExpr(
        "statecode",
        "county",
        "stn_id",
        "row_no AS station_rank",
        "count AS station_days",
        "series",
        "date",
        "value",
    )


def county_station_series(
    spark: SparkSession, data_dir: str, k: int = SERIES_PER_PLOT
) -> DataFrame:
    """Return daily oxygen series for the most sampled WQP stations in each county."""
    results = read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    return get_top_station_means_by_county(
        results, read_table(spark, data_dir, WQP_SITES), k
    )


def get_requested_points(
    observations: DataFrame, key_col: str, names: DataFrame
) -> DataFrame:
    """Return plot points whose `key_col` matches a `requested` name, ignoring duplicate names."""
    matched = observations.withColumn("requested", col(key_col)).join(
        names, "requested", "semi"
    )
    points = to_plot_points(filter_without_pushdown(matched, is_plottable()))
    return points.select("coalition", "requested", "stn_id", "series", "ts", "value")


def named_site_series(
    spark: SparkSession,
    data_dir: str,
    areas: Sequence[str] | None = None,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """Return raw oxygen series for the given Buzzards Bay areas and Chesapeake Bay stations.

    Defaults to the areas ending in ' Inner' and the stations ending in '.1'.
    """

    def resolve_names(
        names: Sequence[str] | None, coalition: str, column: str, suffix: str
    ) -> DataFrame:
        if names is not None:
            return create_lookup_table(spark, zip(names), {"requested": "string"})
        candidates = read_station_list(spark, data_dir, coalition).selectExpr(
            f"{column} AS requested"
        )
        return candidates.where(col("requested").endswith(suffix))

    area_names = resolve_names(areas, study.BUZZARDS, "site_name", " Inner")
    station_names = resolve_names(stations, study.CHESAPEAKE, "station_id", ".1")
    buzzards_df = get_requested_points(
        buzzards.read_observations(spark, data_dir), "location", area_names
    )
    chesapeake_df = get_requested_points(
        chesapeake.read_observations(spark, data_dir), "stn_id", station_names
    )
    return buzzards_df.unionByName(chesapeake_df)
