"""Daily gauge values: long series whose provisional values are revised up to a year later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, struct, zeroifnull

from brackish import study
from brackish.functions.aggregates import nulls_last_sort_fields
from brackish.functions.cells import finite, to_text
from brackish.functions.dates import wall_clock
from brackish.functions.text import concat_matching_names
from brackish.operators.columns import conform_schema, select_rename
from brackish.operators.joins import null_safe_join
from brackish.operators.reshape import pivot
from brackish.plans.catalog.gauges import available_gauges
from brackish.schemas import NWIS_DAILY, OBSERVATION
from brackish.sources.datasets import Output
from brackish.sources.files import materialize
from brackish.sources.tables import read_table

VALUE_KEY = ("site_no", "value_date", "parm_cd", "stat_cd")

_GAUGE_DETAILS = {
    "site_no": "site_no",
    "station_nm": "location",
    "dec_lat_va": "lat",
    "dec_long_va": "long",
}


def get_current_values(daily: DataFrame) -> DataFrame:
    """Deduplicate to the current revision per `VALUE_KEY`. `daily` may be a streaming DataFrame.

    Keeps the latest retrieval, even if its value is null. Ties are broken by the smallest approval
    code (approved before provisional), then by the largest value.
    """
    latest = daily.groupBy(*VALUE_KEY).agg(F.min(_revision_sort_key()).alias("row"))
    return latest.select(
        *VALUE_KEY, "row.daily_value", "row.approval_cd", "row.retrieved_at"
    )


def pivot_current_values(
    daily: DataFrame, pivot_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot current values to wide format, deduplicating within the pivot for a single shuffle."""
    revisions = daily.withColumn("row", _revision_sort_key())
    keys = ["site_no", "value_date"]
    return pivot(
        revisions,
        keys,
        pivot_col,
        "row",
        columns,
        lambda col: F.min(col)["daily_value"],
    )


def get_current_means(daily: DataFrame, parameter: str | None = None) -> DataFrame:
    """Return the current non-null daily means, optionally filtered to one parameter."""
    means = daily.where(F.col("stat_cd") == study.DAILY_MEAN)
    if parameter is not None:
        means = means.where(F.col("parm_cd") == parameter)
    return (
        get_current_values(means)
        .where("daily_value IS NOT NULL")
        .select("site_no", "parm_cd", "value_date", "daily_value")
    )


def select_series(
    daily: DataFrame,
    parameters: Sequence[str],
    statistics: Sequence[str] = (study.DAILY_MEAN,),
    period: tuple[date, date] = study.GAUGE_PERIOD,
) -> DataFrame:
    """Filter daily values to the given parameters, statistics and period."""
    return daily.where(
        F.col("parm_cd").isin(*parameters)
        & F.col("stat_cd").isin(*statistics)
        & F.col("value_date").between(*period)
    )


def pivot_series(
    daily: DataFrame,
    parameters: Sequence[str] = study.GAUGE_PARAMETERS,
    statistics: Sequence[str] = study.DAILY_STATISTICS,
    period: tuple[date, date] = study.GAUGE_PERIOD,
) -> DataFrame:
    """Pivot to one row per gauge and day, with an `x_<parameter>_<statistic>` column per series."""
    values = select_series(daily, parameters, statistics, period)
    values = values.withColumn("series", concat_ws("_", "parm_cd", "stat_cd"))
    columns = {f"{p}_{s}": f"x_{p}_{s}" for p in parameters for s in statistics}
    return pivot_current_values(values, "series", columns)


def gauge_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gauge's current daily values for the study period in wide format."""
    return pivot_series(read_table(spark, data_dir, NWIS_DAILY))


def with_missing_parameters(gauges: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `undelivered`, a comma-separated list of required parameters with no daily mean rows."""
    count_cols = {parameter: f"_rows_{parameter}" for parameter in study.NWIS_MEASURES}
    means = select_series(daily, [*count_cols])
    row_counts = pivot(means, ["site_no"], "parm_cd", "parm_cd", count_cols, count)
    missing = concat_matching_names(
        {p: zeroifnull(col) == 0 for p, col in count_cols.items()}
    )
    joined = null_safe_join(gauges, row_counts, "site_no")
    return joined.select(*gauges.columns, missing.alias("undelivered"))


def build_observations(daily: DataFrame, gauges: DataFrame) -> DataFrame:
    """Build one canonical row per gauge and day from the current daily means of `gauges`."""
    means = null_safe_join(
        select_series(daily, study.DOWNLOAD_PARAMETERS), gauges, "site_no", "semi"
    )
    pivoted = pivot_current_values(means, "parm_cd", study.NWIS_MEASURES)
    return conform_schema(
        null_safe_join(pivoted, select_rename(gauges, _GAUGE_DETAILS), "site_no"),
        OBSERVATION,
        stn_id=F.col("site_no"),
        coalition=lit(study.NWIS),
        date=F.col("value_date"),
        timestamp=F.col("value_date"),
    )


def curate_nwis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the daily means of the available gauges that report temperature, oxygen and pH.

    Some series listed in the catalogue have no data. Gauges excluded for that reason are reported
    in the `incomplete_gauges` dataset.
    """
    daily = read_table(spark, data_dir, NWIS_DAILY)
    gauges = materialize(
        with_missing_parameters(available_gauges(spark, data_dir), daily)
    )
    output = Output(spark, output_dir)
    output.report("incomplete_gauges", _select_incomplete_gauges(gauges))
    return output.publish(
        study.NWIS, build_observations(daily, gauges.where("undelivered = ''"))
    )


def incomplete_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available gauges excluded from curation, with their missing parameters."""
    daily = read_table(spark, data_dir, NWIS_DAILY)
    return _select_incomplete_gauges(
        with_missing_parameters(available_gauges(spark, data_dir), daily)
    )


def _revision_sort_key() -> Column:
    """Build a value, approval and retrieval time struct that sorts the current revision first."""
    value = finite("daily_value")
    approval = to_text("approval_cd")
    age = wall_clock(datetime.max) - F.col("retrieved_at")
    payload = (
        value.alias("daily_value"),
        approval.alias("approval_cd"),
        "retrieved_at",
    )
    return struct(age, *nulls_last_sort_fields(approval, -value), *payload)


def _select_incomplete_gauges(gauges: DataFrame) -> DataFrame:
    incomplete = gauges.where("undelivered != ''")
    return incomplete.select("site_no", "station_nm", "params", "undelivered")
