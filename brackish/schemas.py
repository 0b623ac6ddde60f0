"""Schemas for the input tables and the canonical tables shared by all providers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


MEASURES = ("TEMP", "DO", "PH", "SAL")

OBSERVATION: Schema = {
    "stn_id": "string",
    "location": "string",
    "town": "string",
    "TEMP": "double",
    "DO": "double",
    "PH": "double",
    "SAL": "double",
    "depth": "double",
    "lat": "double",
    "long": "double",
    "coalition": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

STATION_SUMMARY: Schema = {
    "stn_id": "string",
    "location": "string",
    "avg_temp": "double",
    "avg_do": "double",
    "avg_ph": "double",
    "avg_sal": "double",
    "depth": "double",
    "lat": "double",
    "long": "double",
    "coalition": "string",
    "begin_date": "date",
    "end_date": "date",
    "n": "bigint",
}


@dataclass(frozen=True)
class Table:
    """Definition of an input table.

    `headers` maps column names to the headers in the provider's text files, where they differ.
    `optional` columns are used only by some jobs and may be missing from the input. `quoted`
    indicates whether fields in the table's TSV files may be quoted. `published_as` is the name of
    the TSV dataset that another job writes this table to.
    """

    name: str
    schema: Schema
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ("row_id",)
    quoted: bool = True
    published_as: str | None = None

    @property
    def required(self) -> list[str]:
        return [column for column in self.schema if column not in self.optional]

    @property
    def spellings(self) -> dict[str, tuple[str, str]]:
        """Accepted header aliases for each column: the provider's header and the column name."""
        return {
            column: (self.headers.get(column, column), column) for column in self.schema
        }


WQP_RESULTS = Table(
    "wqp_results",
    {
        "row_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp_ntz",
        "monitoring_location_identifier": "string",
        "characteristic_name": "string",
        "activity_start_date": "string",
        "activity_start_time": "string",
        "result_measure_value": "string",
        "measure_unit_code": "string",
        "parameter_cd": "string",
        "result_comment": "string",
    },
    headers={
        "monitoring_location_identifier": "MonitoringLocationIdentifier",
        "characteristic_name": "CharacteristicName",
        "activity_start_date": "ActivityStartDate",
        "activity_start_time": "ActivityStartTime/Time",
        "result_measure_value": "ResultMeasureValue",
        "measure_unit_code": "ResultMeasure/MeasureUnitCode",
        "parameter_cd": "USGSPCode",
        "result_comment": "ResultCommentText",
    },
    optional=("row_id", "source_file", "received_at", "parameter_cd", "result_comment"),
)

WQP_SITES = Table(
    "wqp_sites",
    {
        "row_id": "bigint",
        "monitoring_location_identifier": "string",
        "monitoring_location_name": "string",
        "county_name": "string",
        "lat": "double",
        "lon": "double",
        "statecode": "string",
    },
    headers={
        "monitoring_location_identifier": "MonitoringLocationIdentifier",
        "monitoring_location_name": "MonitoringLocationName",
        "county_name": "CountyName",
    },
    optional=("row_id", "statecode"),
)

BUZZARDS_SAMPLES = Table(
    "buzzards_samples",
    {
        "row_id": "bigint",
        "stn_id": "string",
        "samp_date": "string",
        "samp_time": "string",
        "temp_c": "double",
        "do_mgl": "double",
        "ph": "double",
        "sal_field": "double",
        "totdep_m": "double",
        "temp_qc": "int",
        "sal_qc": "int",
        "do_qc": "int",
        "ph_qc": "int",
        "time_qc": "int",
    },
    headers={"samp_time": "TIME"},
    optional=("row_id", "time_qc"),
)

CHESAPEAKE_RESULTS = Table(
    "chesapeake_results",
    {
        "row_id": "bigint",
        "station": "string",
        "sample_date": "string",
        "sample_time": "string",
        "layer": "string",
        "parameter_name": "string",
        "measure_value": "double",
        "total_depth": "double",
        "latitude": "double",
        "longitude": "double",
    },
    headers={
        "sample_date": "SampleDate",
        "sample_time": "SampleTime",
        "parameter_name": "Parameter",
        "measure_value": "MeasureValue",
        "total_depth": "TotalDepth",
    },
    quoted=False,
)

RIDOH_RESULTS = Table(
    "ridoh_results",
    {
        "row_id": "bigint",
        "ww_id": "string",
        "date_of_sample": "string",
        "sample_time": "string",
        "parameter_label": "string",
        "concentration": "string",
        "qualifier_code": "string",
        "sample_comment": "string",
    },
    headers={
        "sample_time": "Time",
        "parameter_label": "Parameter #",
        "sample_comment": "Comments",
    },
    optional=("row_id", "sample_comment"),
)

STATION_LIST: Schema = {
    "station_id": "string",
    "site_name": "string",
    "town": "string",
    "latitude": "double",
    "longitude": "double",
}

PROVIDER_STATIONS = Table("provider_stations", {"coalition": "string", **STATION_LIST})

# Provider-specific station lists, used in place of that provider's rows in `provider_stations`.
BUZZARDS_STATIONS = Table(
    "buzzards_stations",
    STATION_LIST,
    headers={"station_id": "STN_ID", "site_name": "WQI_Area"},
)
CHESAPEAKE_STATIONS = Table(
    "chesapeake_stations",
    STATION_LIST,
    headers={
        "station_id": "Station",
        "site_name": "StationDescription",
        "town": "CountyCity",
    },
    quoted=False,
)
RIDOH_STATIONS = Table(
    "ridoh_stations",
    STATION_LIST,
    headers={
        "station_id": "WW_Station",
        "site_name": "Site_DESCR",
        "town": "Town",
        "latitude": "LAT_DD",
        "longitude": "LON_DD",
    },
)

OBSERVATION_ARCHIVE = Table(
    "observation_archive",
    {
        "row_id": "bigint",
        "stn_id": "string",
        "location_name": "string",
        "town": "string",
        "temp_c": "double",
        "do_mgl": "double",
        "ph": "double",
        "sal": "double",
        "depth_m": "double",
        "lat": "double",
        "lon": "double",
        "coalition": "string",
        "obs_date": "date",
        "obs_ts": "timestamp_ntz",
    },
    headers={
        "location_name": "location",
        "temp_c": "TEMP",
        "do_mgl": "DO",
        "ph": "PH",
        "sal": "SAL",
        "depth_m": "depth",
        "lon": "long",
        "obs_date": "date",
        "obs_ts": "timestamp",
    },
    published_as="observations_tsv",
)

NWIS_CATALOG = Table(
    "nwis_catalog",
    {
        "row_id": "bigint",
        "site_no": "string",
        "station_nm": "string",
        "parm_cd": "string",
        "stat_cd": "string",
        "data_type_cd": "string",
        "huc": "string",
        "loc_web_ds": "string",
        "begin_date": "date",
        "end_date": "date",
        "dec_lat_va": "double",
        "dec_long_va": "double",
    },
    headers={"huc": "huc_cd"},
)

NWIS_DAILY = Table(
    "nwis_daily",
    {
        "site_no": "string",
        "value_date": "date",
        "parm_cd": "string",
        "stat_cd": "string",
        "daily_value": "double",
        "approval_cd": "string",
        "retrieved_at": "timestamp_ntz",
    },
)

PARAMETER_DICTIONARY = Table(
    "parameter_dictionary", {"parameter_cd": "string", "parameter_nm": "string"}
)

FACILITY_SNAPSHOTS = Table(
    "facility_snapshots",
    {
        "row_id": "bigint",
        "snapshot_date": "date",
        "pgm_sys_id": "string",
        "primary_name": "string",
        "location_address": "string",
        "state_code": "string",
        "latitude": "double",
        "longitude": "double",
        "facility_url": "string",
    },
    optional=("row_id", "snapshot_date"),
)

LANDED_FILES = Table(
    "landed_files",
    {
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "body_text": "string",
        "body_bytes": "binary",
    },
    optional=("landed_at",),
)

STATION_REQUESTS = Table(
    "station_requests", {"stn_id": "string", "first_day": "date", "last_day": "date"}
)
