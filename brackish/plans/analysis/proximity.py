"""Proximity analysis: facilities and gauges near stations, and colocated stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import snap_to_zero
from brackish.functions.geo import cartesian_m, chord_m, has_valid_coordinates
from brackish.operators.columns import stack
from brackish.operators.components import connected_components
from brackish.operators.joins import null_safe_join
from brackish.operators.spatial import RadiusIndex
from brackish.plans.curation.archive import STATION, read_archive
from brackish.plans.curation.nwis import get_current_means
from brackish.plans.curation.stations import read_all_stations
from brackish.plans.facilities.wastewater import read_facilities
from brackish.plans.ingest.tab_files import hand_listed_sites
from brackish.plans.report.summary import station_summary
from brackish.schemas import MEASURES, NWIS_CATALOG, NWIS_DAILY
from brackish.sources.files import materialize
from brackish.sources.tables import read_table

_MAX_DOMINATORS = 16
# Floor on the weighting distance, so a station right at a site does not dominate the estimate.
_MIN_WEIGHTING_DISTANCE_M = 100.0


def summarize_nearby_permits(
    stations: DataFrame, facilities: DataFrame, radius_m: float
) -> DataFrame:
    """Count the distinct permits in range of each geolocated station and find the nearest."""
    outfalls = (
        facilities.where(
            isnotnull("pgm_sys_id") & has_valid_coordinates("latitude", "longitude")
        )
        .selectExpr("pgm_sys_id AS target", "latitude AS lat", "longitude AS long")
        .distinct()
    )
    outfalls = materialize(outfalls)
    # Count each permit once, at its first outfall in range, by passing earlier outfalls as shadows
    # (exclusion points). The rare permit with too many outfalls is grouped by its own id instead.
    large_permits = (
        outfalls.groupBy("target").count().where(col("count") > _MAX_DOMINATORS)
    )
    preceding_window = (
        Window.partitionBy("target")
        .orderBy("lat", "long")
        .rowsBetween(-_MAX_DOMINATORS, -1)
    )
    small_permit_outfalls = null_safe_join(
        outfalls, large_permits, "target", "anti"
    ).withColumn("shadows", collect_list(struct("lat", "long")).over(preceding_window))
    large_permit_outfalls = null_safe_join(
        outfalls, large_permits, "target", "semi"
    ).withColumns(
        {
            "scattered": col("target"),
            "shadows": array().cast(small_permit_outfalls.schema["shadows"].dataType),
        }
    )
    # Index first and later outfalls separately, so whole subcells can be counted or pruned.
    targets = stack(
        [small_permit_outfalls, large_permit_outfalls], fill_absent=True
    ).withColumn("later", size("shadows") > 0)
    index = RadiusIndex(targets, radius_m, per=["scattered", "later"])

    coord_cols = ["lat", "long"]
    valid_stations = materialize(
        stations.where(has_valid_coordinates()).select("stn_id", *coord_cols)
    )
    probes = valid_stations.select(*coord_cols).distinct()
    permit_count = F.sum(expr("IF(scattered IS NULL, n, 1)"))
    counts = index.count(probes).groupBy(*coord_cols).agg(permit_count.alias("n"))
    matches = counts.join(index.nearest(probes), coord_cols)
    return null_safe_join(valid_stations, matches, coord_cols).selectExpr(
        "stn_id", "coalesce(n, 0) AS n_facilities", "target AS nearest_id", "distance_m"
    )


def facilities_near_stations(
    spark: SparkSession, data_dir: str, radius_m: float = 5_000.0
) -> DataFrame:
    """For each station, count the wastewater facilities within 5 km and find the nearest."""
    facilities = read_facilities(spark, data_dir)
    return summarize_nearby_permits(
        station_summary(spark, data_dir), facilities, radius_m
    )


def interpolate_site_conditions(
    sites: DataFrame, stations: DataFrame, radius_m: float
) -> DataFrame:
    """Estimate each measure at each distinct site from the means of the stations in range.

    Uses inverse distance weighting with a power of 2. Sites and stations are first grouped by
    coordinates, and the location pairs are aggregated map-side to avoid shuffling them.
    """
    coord_cols = ["lat", "long"]
    measures = [measure.lower() for measure in MEASURES]
    agg_exprs = (
        f"{func}(avg_{m}) AS {func}_{m}" for m in measures for func in ("sum", "count")
    )
    location_stats = (
        stations.where(isnotnull("stn_id") & has_valid_coordinates())
        .groupBy(*coord_cols)
        .agg(struct(count("*").alias("n"), *map(expr, agg_exprs)).alias("target"))
    )
    valid_sites = materialize(
        sites.where(has_valid_coordinates()).select("stn_id", *coord_cols).distinct()
    )
    pairs = RadiusIndex(location_stats, radius_m, leaf_size=4096).pairs(
        valid_sites.select(*coord_cols).distinct()
    )

    def weighted_sum(field: str) -> Column:
        distance = greatest("distance_m", lit(_MIN_WEIGHTING_DISTANCE_M))
        return F.sum(col(f"target.{field}") / (distance * distance))

    means = {
        m: try_divide(weighted_sum(f"sum_{m}"), weighted_sum(f"count_{m}"))
        for m in measures
    }
    estimates = pairs.groupBy(*coord_cols).agg(
        F.sum("target.n").alias("n_stations"),
        F.min("distance_m").alias("distance_m"),
        *(snap_to_zero(mean).alias(f"est_{m}") for m, mean in means.items()),
    )
    return null_safe_join(valid_sites, estimates, coord_cols).withColumn(
        "n_stations", zeroifnull("n_stations")
    )


def hand_site_conditions(
    spark: SparkSession, data_dir: str, radius_m: float = 10_000.0
) -> DataFrame:
    """Estimate the four measures at each hand-listed site from the stations within 10 km."""
    stations = station_summary(spark, data_dir)
    return interpolate_site_conditions(
        hand_listed_sites(spark, data_dir), stations, radius_m
    )


def match_gauge_readings(
    observations: DataFrame,
    catalog: DataFrame,
    gauge_readings: DataFrame,
    radius_m: float,
    max_age_days: int,
) -> DataFrame:
    """Match each oxygen sample to the latest reading from the nearest gauge with recent data."""
    gauge_locations = (
        catalog.where(has_valid_coordinates("dec_lat_va", "dec_long_va"))
        .groupBy("site_no")
        .agg(
            min_by("dec_lat_va", "row_id").alias("lat"),
            min_by("dec_long_va", "row_id").alias("long"),
        )
    )
    # Forward-fill each reading until it expires or is superseded. Exploding those days turns
    # the as-of join into an equi-join on the date, with about one row per reading.
    next_date = lead("value_date").over(
        Window.partitionBy("site_no").orderBy("value_date")
    )
    valid_until = least(date_add("value_date", max_age_days), date_sub(next_date, 1))
    readings = gauge_readings.withColumn("last_day", valid_until).join(
        gauge_locations, "site_no"
    )
    filled_readings = readings.select(
        "lat",
        "long",
        explode(sequence("value_date", "last_day")).alias("date"),
        struct("site_no", "value_date", "daily_value").alias("target"),
    )

    samples = observations.where(has_valid_coordinates()).select(
        "row_id", "DO", "date", "lat", "long"
    )
    return (
        RadiusIndex(filled_readings, radius_m, on=["date"])
        .nearest(samples.dropna())
        .selectExpr(
            "row_id",
            "`DO` AS sample_do",
            "target.site_no",
            "distance_m",
            "target.value_date AS gauge_date",
            "target.daily_value AS gauge_do",
        )
    )


def nearest_gauge_readings(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 10_000.0,
    max_age_days: int = 7,
) -> DataFrame:
    """Cross-check sampled oxygen against the latest daily mean of the nearest active gauge."""
    return match_gauge_readings(
        read_archive(spark, data_dir),
        read_table(spark, data_dir, NWIS_CATALOG),
        get_current_means(
            read_table(spark, data_dir, NWIS_DAILY), study.OXYGEN_PARAMETER
        ),
        radius_m,
        max_age_days,
    )


def group_colocated_stations(stations: DataFrame, radius_m: float) -> DataFrame:
    """Group stations into connected components, linking locations at most `radius_m` apart.

    Locations are assigned to grid cells small enough that all points in a cell are linked. These
    cells are the graph's nodes, so extra stations at the same location add no edges.
    """
    cell_size = chord_m(radius_m) / math.sqrt(3) * 0.999
    cell_id = concat_ws(":", *(floor(axis / cell_size) for axis in cartesian_m()))
    station_cells = materialize(
        stations.where("stn_id IS NOT NULL").select(
            *STATION,
            "lat",
            "long",
            when(has_valid_coordinates(), cell_id).alias("patch"),
        )
    )
    valid_stations = station_cells.where("patch IS NOT NULL")
    station_nodes = station_cells.groupBy(*STATION).agg(F.min("patch").alias("node"))

    targets = valid_stations.selectExpr("lat", "long", "patch AS b", "0 AS target")
    probes = valid_stations.selectExpr("lat", "long", "patch AS a").distinct()
    distance_edges = (
        RadiusIndex(targets, radius_m, per=["b"]).contacts(probes).select("a", "b")
    )
    station_edges = null_safe_join(valid_stations, station_nodes, STATION).selectExpr(
        "patch AS a", "node AS b"
    )
    components = connected_components(distance_edges.unionByName(station_edges))

    members = null_safe_join(station_nodes, components, "node").select(
        *STATION, coalesce("component", "node").alias("place")
    )
    groups = (
        members.where("place IS NOT NULL")
        .groupBy("place")
        .agg(F.min(struct(*STATION)).alias("smallest"), count("*").alias("size"))
    )
    return null_safe_join(members, groups, "place").select(
        *STATION,
        *(
            coalesce(f"smallest.{name}", name).alias(f"group_{name}")
            for name in STATION
        ),
        coalesce("size", lit(1)).alias("group_size"),
    )


def colocated_station_groups(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Find stations that sample one location under different ids, within or across providers."""
    return group_colocated_stations(read_all_stations(spark, data_dir), radius_m)
