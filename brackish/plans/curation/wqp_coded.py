"""Filter WQP results by state and parameter code, and curate by station-day rather than visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from brackish import study
from brackish.functions.cells import to_number, to_text
from brackish.functions.dates import YMD, parse_date
from brackish.functions.text import before_comma
from brackish.operators.columns import conform_schema
from brackish.operators.joins import null_safe_join
from brackish.operators.ordered import fill_updown
from brackish.operators.ranking import first_per_key
from brackish.operators.reshape import pivot_first, pivot_sparse
from brackish.plans.catalog.portal_sites import filter_coded_results, filter_by_states
from brackish.plans.curation.stations import select_portal_details
from brackish.plans.curation.wqp import STATION
from brackish.schemas import OBSERVATION, WQP_RESULTS, WQP_SITES
from brackish.sources.tables import read_table

_STATION_DAY_KEY = ("stn_id", "date")


def build_first_value_observations(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Build one canonical observation per station and day from the sites' coded results.

    Takes the first non-missing value of each `kind`. This is equivalent to backfilling each day's
    rows and keeping the first one, but needs only a single aggregation.
    """
    readings = _select_daily_readings(filter_coded_results(results, sites)).withColumns(
        {
            "kind": when(col("text").isNotNull(), col("kind")),
            "value": to_number("text"),
        }
    )
    daily_df = pivot_first(
        readings, _STATION_DAY_KEY, "kind", "value", study.WQP_KINDS, order="row_id"
    )
    enriched_df = null_safe_join(
        daily_df, select_portal_details(first_per_key(sites, [STATION])), "stn_id"
    )
    return conform_schema(
        enriched_df, OBSERVATION, coalition=lit(study.WQP), timestamp=col("date")
    )


def curate_wqp_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the study states' coded WQP results into one row per station and day.

    Temperature, oxygen and pH each take the day's first value in input order, regardless of unit.
    """
    sites = filter_by_states(read_table(spark, data_dir, WQP_SITES))
    return build_first_value_observations(
        read_table(spark, data_dir, WQP_RESULTS), sites
    )


def fill_from_nearest_results(results: DataFrame) -> DataFrame:
    """Backfill, then forward-fill, `temperature`, `oxygen` and `ph` strings per station and day."""
    column_map = {kind: kind.lower() for kind in study.WQP_KINDS}
    sparse_df = _select_daily_readings(results).select(
        "row_id", *_STATION_DAY_KEY, *pivot_sparse("kind", "text", column_map)
    )
    return fill_updown(
        sparse_df, _STATION_DAY_KEY, [*column_map.values()], order="row_id"
    )


def fill_results_updown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each WQP result's temperature, oxygen and pH from rows of the same station and day.

    The next non-null value takes precedence over the previous one. Values remain strings.
    """
    return fill_from_nearest_results(read_table(spark, data_dir, WQP_RESULTS))


def _select_daily_readings(results: DataFrame) -> DataFrame:
    return results.select(
        "row_id",
        to_text(STATION).alias("stn_id"),
        parse_date("activity_start_date", YMD).alias("date"),
        before_comma("characteristic_name").alias("kind"),
        to_text("result_measure_value").alias("text"),
    )
