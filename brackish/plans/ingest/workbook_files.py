"""Ingest Excel workbooks: volunteer samples and reference data for the Rhode Island results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from brackish import study
from brackish.functions.dates import parse_spreadsheet_time
from brackish.functions.text import code_suffix, label_prefix
from brackish.operators.columns import conform_schema
from brackish.operators.joins import null_safe_join
from brackish.operators.screening import filter_accepted
from brackish.plans.curation import buzzards
from brackish.schemas import OBSERVATION, RIDOH_RESULTS
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.landing import open_landing
from brackish.sources.tables import read_table
from brackish.sources.workbooks import Sheet, Workbooks

SAMPLE_WORKBOOK_PATTERN = "buzzards_*.xlsx"
SAMPLES_SHEET = Sheet(
    2,
    (
        "STN_ID",
        "SAMP_DATE",
        "TIME",
        "TOTDEP_M",
        *(
            column.upper()
            for column in (*buzzards.READINGS.values(), *buzzards.ALL_FLAGS)
        ),
    ),
)
SAMPLE_STATIONS_SHEET = Sheet(
    6, ("STN_ID", "WQI_Area", "Town", "LATITUDE", "LONGITUDE"), skip=1
)

SUPPORTING_WORKBOOK_PATTERN = "ridoh_*.xlsx"
PARAMETERS_SHEET = Sheet(2, ("ParameterName",))
SITES_SHEET = Sheet(5, ("WW_Station", "Site_DESCR", "Town", "LAT_DD", "LON_DD"))


def read_sample_observations(workbooks: Workbooks) -> DataFrame:
    """Read the samples that pass all five QC flags, joined to stations from the same workbook."""
    samples = workbooks.rows(SAMPLES_SHEET).select(
        "file_name",
        SAMPLES_SHEET.text("STN_ID").alias("stn_id"),
        *(
            SAMPLES_SHEET.number(column.upper()).alias(measure)
            for measure, column in buzzards.READINGS.items()
        ),
        *(
            SAMPLES_SHEET.number(flag.upper()).alias(flag)
            for flag in buzzards.ALL_FLAGS
        ),
        SAMPLES_SHEET.number("TOTDEP_M").alias("depth"),
        *parse_spreadsheet_time(
            SAMPLES_SHEET.serial("SAMP_DATE"), SAMPLES_SHEET.serial("TIME")
        ),
    )
    stations = workbooks.rows(SAMPLE_STATIONS_SHEET).select(
        "file_name",
        SAMPLE_STATIONS_SHEET.text("STN_ID").alias("stn_id"),
        SAMPLE_STATIONS_SHEET.text("WQI_Area").alias("location"),
        SAMPLE_STATIONS_SHEET.text("Town").alias("town"),
        SAMPLE_STATIONS_SHEET.number("LATITUDE").alias("lat"),
        SAMPLE_STATIONS_SHEET.number("LONGITUDE").alias("long"),
    )
    accepted_samples = filter_accepted(samples, buzzards.rules(buzzards.ALL_FLAGS))
    return conform_schema(
        null_safe_join(accepted_samples, stations, ["file_name", "stn_id"]),
        {"file_name": "string", **OBSERVATION},
        coalition=lit(study.BUZZARDS),
    )


def curate_buzzards_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate volunteer samples directly from the landed workbooks, also applying the time QC flag.

    Damaged and incomplete workbooks are skipped and listed in `unusable_sample_workbooks`.
    """
    contents = open_landing(spark, data_dir).contents(SAMPLE_WORKBOOK_PATTERN)
    workbooks = Workbooks(contents, [SAMPLE_STATIONS_SHEET, SAMPLES_SHEET])
    output = Output(spark, output_dir)
    curated, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "workbook_observations", read_sample_observations(workbooks)
        ),
        lambda: output.report("unusable_sample_workbooks", workbooks.unusable()),
    )
    return curated


def read_site_sheets(workbooks: Workbooks) -> DataFrame:
    """Read all station sheet rows with their file name and row number, keeping duplicates."""
    return workbooks.rows(SITES_SHEET).select(
        "file_name",
        "sheet_row",
        SITES_SHEET.text("WW_Station").alias("station_id"),
        SITES_SHEET.text("Site_DESCR").alias("site_name"),
        SITES_SHEET.text("Town").alias("town"),
        SITES_SHEET.number("LAT_DD").alias("latitude"),
        SITES_SHEET.number("LON_DD").alias("longitude"),
    )


def ingest_site_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the station sheets of all supporting workbooks into one station table.

    Damaged and incomplete workbooks are skipped and listed in `unusable_site_workbooks`.
    """
    contents = open_landing(spark, data_dir).contents(SUPPORTING_WORKBOOK_PATTERN)
    workbooks = Workbooks(contents, [SITES_SHEET])
    output = Output(spark, output_dir)
    sites, _ = run_concurrently(
        spark,
        lambda: output.publish("workbook_sites", read_site_sheets(workbooks)),
        lambda: output.report("unusable_site_workbooks", workbooks.unusable()),
    )
    return sites


def parse_parameter_labels(workbooks: Workbooks, results: DataFrame) -> DataFrame:
    """Split each distinct parameter name into `label` and `code`, and count its results."""
    names = workbooks.rows(PARAMETERS_SHEET).select(
        PARAMETERS_SHEET.text("ParameterName").alias("name")
    )
    result_counts = results.groupBy("parameter_label").agg(count("*").alias("n"))
    return null_safe_join(
        names.dropna().distinct(), result_counts, {"name": "parameter_label"}
    ).select(
        col("name").alias("parameter_name"),
        label_prefix("name").alias("label"),
        code_suffix("name").alias("code"),
        zeroifnull("n").alias("n_results"),
    )


def ridoh_parameter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parameter list from the supporting workbooks, with a result count per parameter."""
    contents = open_landing(spark, data_dir).contents(SUPPORTING_WORKBOOK_PATTERN)
    results = read_table(spark, data_dir, RIDOH_RESULTS, numbered=False)
    return parse_parameter_labels(Workbooks(contents, [PARAMETERS_SHEET]), results)
