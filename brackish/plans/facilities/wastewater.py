"""Extract wastewater treatment facilities from the discharge permits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brackish import study
from brackish.operators.columns import blank_to_null
from brackish.schemas import FACILITY_SNAPSHOTS
from brackish.sources.datasets import Output
from brackish.sources.formats import TSV
from brackish.sources.tables import read_table


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows for the latest `snapshot_date`, or all rows if that column is absent."""
    if "snapshot_date" not in snapshots.columns:
        return snapshots
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return snapshots.where(col("snapshot_date") == latest_date).drop("snapshot_date")


def filter_facilities(
    permits: DataFrame,
    states: Sequence[str] = study.FACILITY_STATES,
    phrase: str = study.FACILITY_PHRASE,
) -> DataFrame:
    """Return permits in `states` whose name contains `phrase` (case- and whitespace-sensitive)."""
    is_target_facility = col("state_code").isin(*states) & col("primary_name").contains(
        phrase
    )
    return blank_to_null(permits.where(is_target_facility))


def read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of wastewater facilities from the latest snapshot in `data_dir`."""
    return filter_facilities(
        get_latest_snapshot(read_table(spark, data_dir, FACILITY_SNAPSHOTS))
    )


def wastewater_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the study states' wastewater treatment facilities from the latest permit snapshot."""
    facilities = read_facilities(spark, data_dir)
    return Output(spark, output_dir).publish("wastewater_facilities", facilities, TSV)
