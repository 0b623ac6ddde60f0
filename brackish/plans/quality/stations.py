"""Consistency checks between measurements and their station and gauge catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import present
from brackish.functions.geo import distance_m, has_valid_coordinates
from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.plans.curation.archive import read_archive
from brackish.plans.curation.nwis import get_current_values
from brackish.plans.curation.providers import read_station_ids
from brackish.plans.curation.stations import read_station_details
from brackish.schemas import CHESAPEAKE_RESULTS, NWIS_CATALOG, NWIS_DAILY
from brackish.sources.tables import read_station_list, read_table


def match_stations(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Return row counts on both sides and the join status for each `coalition` and `stn_id`."""
    sides = [
        measurements.withColumn("listed", lit(False)),
        stations.withColumn("listed", lit(True)),
    ]
    n_rows = count_if(~col("listed"))
    n_listed = count_if("listed")
    status = (
        when(n_listed == 0, "unlisted")
        .when(n_rows == 0, "unused")
        .when(n_listed > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        stack(side.select("coalition", "stn_id", "listed") for side in sides)
        .groupBy("coalition", "stn_id")
        .agg(n_rows.alias("n_rows"), n_listed.alias("n_listed"), status.alias("status"))
    )


def station_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids that are unmatched or cause fan-out when curation joins station details."""
    stations = stack(
        read_station_details(spark, data_dir, coalition).withColumn(
            "coalition", lit(coalition)
        )
        for coalition in study.PROVIDERS
    )
    return match_stations(read_station_ids(spark, data_dir), stations)


def find_conflicting_positions(results: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's distinct pairs of differing measured (`_x`) and listed (`_y`) positions."""
    coord_columns = ("latitude", "longitude")
    measured_positions = (
        results.where(present("station") & has_valid_coordinates(*coord_columns))
        .groupBy("station", *coord_columns)
        .agg(count("*").alias("n_rows"))
    )
    listed_positions = (
        stations.where(has_valid_coordinates(*coord_columns))
        .select("station_id", *coord_columns)
        .distinct()
    )
    pair_columns = ("latitude_x", "longitude_x", "latitude_y", "longitude_y")
    return (
        null_safe_join(
            measured_positions, listed_positions, {"station": "station_id"}, "inner"
        )
        .where("latitude_x != latitude_y OR longitude_x != longitude_y")
        .select(
            "station",
            *pair_columns,
            "n_rows",
            distance_m(*pair_columns).alias("distance_m"),
        )
    )


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profile measurements whose coordinates disagree with the station list."""
    results = read_table(spark, data_dir, CHESAPEAKE_RESULTS, numbered=False)
    return find_conflicting_positions(
        results, read_station_list(spark, data_dir, study.CHESAPEAKE)
    )


def find_shared_station_ids(observations: DataFrame) -> DataFrame:
    """Count rows per provider for shared station ids, flagging the provider shown in the summary."""
    detail_columns = ("location", "lat", "long")
    # Pre-aggregate by the detail columns so that the sort-based aggregation has few rows to process.
    variants = (
        observations.where("stn_id IS NOT NULL")
        .groupBy("stn_id", "coalition", *detail_columns)
        .agg(count("*").alias("n"), F.min("row_id").alias("row_id"))
    )
    provider_counts = variants.groupBy("stn_id", "coalition").agg(
        F.sum("n").alias("n_rows"),
        F.min("row_id").alias("row_id"),
        min_by(struct(*detail_columns), "row_id").alias("first_row"),
    )
    station_window = Window.partitionBy("stn_id")
    return provider_counts.select(
        "stn_id",
        "coalition",
        "n_rows",
        count("*").over(station_window).cast("int").alias("n_providers"),
        "first_row.*",
        (col("row_id") == F.min("row_id").over(station_window)).alias("shown"),
    ).where("n_providers > 1")


def shared_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids used by several providers, which the station summary merges into one."""
    return find_shared_station_ids(read_archive(spark, data_dir))


def compare_catalog_coverage(catalog: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Compare the catalogued period with the days that have a value, per gauge and parameter."""
    series_keys = ["site_no", "parm_cd"]
    expected_coverage = (
        catalog.where((col("data_type_cd") == study.DAILY_SERVICE) & present("parm_cd"))
        .groupBy(*series_keys)
        .agg(
            count("*").alias("n_listed"),
            F.min("begin_date").alias("listed_begin"),
            F.max("end_date").alias("listed_end"),
        )
    )
    observed_date = when(isnotnull("daily_value"), col("value_date"))
    actual_coverage = (
        get_current_values(daily_values)
        .groupBy(*series_keys)
        .agg(
            count_distinct(observed_date).alias("n_days"),
            F.min(observed_date).alias("first_day"),
            F.max(observed_date).alias("last_day"),
        )
    )
    status = (
        when(isnull("n_days"), "undelivered")
        .when(isnull("n_listed"), "unlisted")
        .otherwise("ok")
    )
    return expected_coverage.join(actual_coverage, series_keys, "full").select(
        *series_keys,
        status.alias("status"),
        "listed_begin",
        "listed_end",
        zeroifnull("n_days").alias("n_days"),
        "first_day",
        "last_day",
    )


def gauge_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gauge catalogue with the daily values actually received."""
    catalog = read_table(spark, data_dir, NWIS_CATALOG, numbered=False)
    return compare_catalog_coverage(catalog, read_table(spark, data_dir, NWIS_DAILY))
