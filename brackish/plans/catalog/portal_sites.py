"""Queries on the portal's station catalogue and the results its stations report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from brackish import study
from brackish.functions.cells import present, to_text
from brackish.functions.text import strip_token
from brackish.operators.columns import blank_to_null
from brackish.operators.joins import null_safe_join
from brackish.operators.ordered import number_rows
from brackish.plans.curation import wqp
from brackish.plans.curation.wqp import STATION
from brackish.schemas import WQP_RESULTS, WQP_SITES
from brackish.sources.datasets import Output
from brackish.sources.formats import CSV
from brackish.sources.tables import read_table


def filter_by_states(
    sites: DataFrame, states: Sequence[str] = study.PORTAL_STATES
) -> DataFrame:
    """Filter the catalogue to the given state codes."""
    return sites.where(col("statecode").isin(*states))


def filter_coded_results(
    results: DataFrame,
    sites: DataFrame | None = None,
    parameters: Sequence[str] = study.DOWNLOAD_PARAMETERS,
) -> DataFrame:
    """Keep results with a station ID and a code in `parameters`, restricted to `sites` if given."""
    matched = results.where(col("parameter_cd").isin(*parameters) & present(STATION))
    return (
        matched
        if sites is None
        else null_safe_join(matched, sites.select(STATION), STATION, "semi")
    )


def results_for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select portal results with a target parameter code from stations in the study states."""
    sites = filter_by_states(read_table(spark, data_dir, WQP_SITES, numbered=False))
    results = filter_coded_results(read_table(spark, data_dir, WQP_RESULTS), sites)
    return blank_to_null(results, always_filled=["source_file"])


def with_result_counts(sites: DataFrame, results: DataFrame) -> DataFrame:
    """Return each catalogue entry with its count of results that pass `filter_coded_results`."""
    counts = filter_coded_results(results).groupBy(STATION).agg(count("*").alias("n"))
    return null_safe_join(sites, counts, STATION).select(
        "row_id",
        strip_token("statecode", "US:").alias("state"),
        to_text(STATION).alias("site"),
        to_text("monitoring_location_name").alias("site_name"),
        zeroifnull("n").alias("n_results"),
    )


def sites_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List portal stations in the study states, with result counts for the target parameters."""
    sites = filter_by_states(read_table(spark, data_dir, WQP_SITES))
    return with_result_counts(
        sites, read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    )


def filter_reporting_sites(sites: DataFrame, results: DataFrame) -> DataFrame:
    """Filter the catalogue to stations that report any target characteristic."""
    station_ids = (
        results.where(wqp.is_target_characteristic() & present(STATION))
        .select(STATION)
        .distinct()
    )
    return blank_to_null(null_safe_join(sites, station_ids, STATION, "semi"))


def export_site_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export catalogue entries to CSV for stations that report a target characteristic."""
    results = read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    sites = filter_reporting_sites(read_table(spark, data_dir, WQP_SITES), results)
    return Output(spark, output_dir).publish("site_metadata", sites, CSV)


def get_latest_report_times(results: DataFrame) -> DataFrame:
    """Return each site's latest parseable timestamp for a target characteristic, as `end_date`."""
    _, timestamp = wqp.parse_date_and_timestamp()
    report_times = results.where(wqp.is_target_characteristic()).select(
        to_text(STATION).alias("site"), timestamp
    )
    return report_times.groupBy("site").agg(F.max("timestamp").alias("end_date"))


def site_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last time each portal station reported a target characteristic."""
    return get_latest_report_times(
        read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    )


def number_results_by_station(results: DataFrame) -> DataFrame:
    """Assign `row_no` within each station, and add the station's row count and latest timestamp."""
    _, timestamp = wqp.parse_date_and_timestamp()
    rows = results.select("row_id", to_text(STATION).alias("stn_id"), timestamp)
    numbered = number_rows(
        rows, ["stn_id"], ["row_id"], maxima={"latest_ts": col("timestamp")}
    )
    return numbered.selectExpr(
        "row_id", "stn_id", "row_no", "group_rows AS station_rows", "latest_ts"
    )


def station_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number portal results within each station, and add its row count and latest timestamp."""
    return number_results_by_station(read_table(spark, data_dir, WQP_RESULTS))
