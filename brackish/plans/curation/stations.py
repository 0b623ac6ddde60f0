"""Read station lists and map their columns to the canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brackish import study
from brackish.operators.columns import blank_to_null, require_columns, select_rename
from brackish.schemas import PROVIDER_STATIONS, WQP_SITES
from brackish.sources.tables import read_station_list, read_table

_PORTAL_COLUMN_MAP = {
    "monitoring_location_identifier": "stn_id",
    "monitoring_location_name": "location",
    "county_name": "town",
    "lat": "lat",
    "lon": "long",
}
_STATION_LIST_COLUMN_MAP = {
    "station_id": "stn_id",
    "site_name": "location",
    "town": "town",
    "latitude": "lat",
    "longitude": "long",
}


def select_portal_details(sites: DataFrame) -> DataFrame:
    """Select `stn_id`, `location`, `town`, `lat` and `long` from the WQP station catalogue."""
    require_columns(sites, _PORTAL_COLUMN_MAP, "the portal's station catalogue")
    return blank_to_null(select_rename(sites, _PORTAL_COLUMN_MAP))


def select_station_list_details(stations: DataFrame) -> DataFrame:
    """Select `stn_id`, `location`, `town`, `lat` and `long` from a non-WQP station list."""
    require_columns(stations, _STATION_LIST_COLUMN_MAP, "the station list")
    return blank_to_null(select_rename(stations, _STATION_LIST_COLUMN_MAP))


def read_station_details(
    spark: SparkSession, data_dir: str, coalition: str
) -> DataFrame:
    """Read the station details used to enrich a provider's observations."""
    if coalition == study.WQP:
        return select_portal_details(
            read_table(spark, data_dir, WQP_SITES, numbered=False)
        )
    return select_station_list_details(read_station_list(spark, data_dir, coalition))


def read_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the WQP catalogue and the shared station list, including each row's `coalition`."""
    portal_stations = read_station_details(spark, data_dir, study.WQP).withColumn(
        "coalition", lit(study.WQP)
    )
    provider_stations = read_table(spark, data_dir, PROVIDER_STATIONS)
    provider_stations = select_rename(
        provider_stations, {**_STATION_LIST_COLUMN_MAP, "coalition": "coalition"}
    )
    return portal_stations.unionByName(
        blank_to_null(provider_stations, always_filled=["coalition"])
    )
