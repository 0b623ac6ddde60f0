"""Per-station summary of mean measurements, sampling period, row count and location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnull,
    lit,
    min_by,
    nullifzero,
    struct,
    when,
)

from brackish import study
from brackish.functions.aggregates import ExactMean, nulls_last_sort_fields
from brackish.operators.columns import conform_schema, stack
from brackish.plans.curation import combined
from brackish.plans.curation.archive import read_archive
from brackish.plans.ingest.tab_files import hand_listed_sites
from brackish.schemas import MEASURES, STATION_SUMMARY
from brackish.sources.datasets import Output

_DETAIL_COLUMNS = ("location", "lat", "long", "coalition")
_MEANS = {f"avg_{measure.lower()}": ExactMean(measure) for measure in MEASURES}


def summarize_stations(
    observations: DataFrame,
    keys: Sequence[str] = ("stn_id",),
    min_rows: int = 2,
    skip_undated: bool = False,
) -> DataFrame:
    """Aggregate batch or streaming canonical observations by station.

    Location, coordinates and provider come from the station's first row: the lowest `row_id` if
    that column exists, otherwise the earliest row of the highest-priority provider. Providers that
    share a station ID are merged unless `keys` includes "coalition". Any null date makes the
    sampling period null, unless `skip_undated` is set.
    """
    detail_cols = [name for name in _DETAIL_COLUMNS if name not in keys]
    order_col = "row_id" if "row_id" in observations.columns else "timestamp"
    sum_terms = {"n": lit(1), "undated": isnull("date").cast("int")}
    for mean in _MEANS.values():
        sum_terms |= mean.terms()
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sum_terms),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]

    date_col = col("date")
    partials = observations.withColumns(
        {**sum_terms, "first_date": date_col, "last_date": date_col}
    )
    if not observations.isStreaming:
        # Aggregating strings forces a sort aggregate. Pre-aggregating by the detail columns lets a
        # hash aggregate reduce the input to a few rows per station. Streams allow one aggregation.
        partials = partials.groupBy(*keys, *detail_cols).agg(
            *agg_exprs, F.min(order_col).alias(order_col)
        )
    first_row = min_by(
        struct(*detail_cols),
        "row_id" if order_col == "row_id" else _provider_sort_key(),
    )
    stations = partials.groupBy(*keys).agg(*agg_exprs, first_row.alias("first_row"))

    is_period_known = lit(skip_undated) | (col("undated") == 0)
    return conform_schema(
        stations.where(col("n") >= min_rows).select("*", "first_row.*"),
        STATION_SUMMARY,
        **{name: mean.rounded(2) for name, mean in _MEANS.items()},
        begin_date=when(is_period_known, col("first_date")),
        end_date=when(is_period_known, col("last_date")),
    )


def _provider_sort_key() -> Column:
    rank = nullifzero(array_position(lit([*study.PROVIDERS]), col("coalition")))
    return struct(*nulls_last_sort_fields(rank, "timestamp", *_DETAIL_COLUMNS))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each archive station with multiple rows: means, period, row count and location."""
    return summarize_stations(read_archive(spark, data_dir))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually listed sites to the station summary, regardless of observation count."""
    return stack([station_summary(spark, data_dir), hand_listed_sites(spark, data_dir)])


def exports_to_station_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from the four raw exports to the station summary.

    The combined table is saved as `observations`, so an interrupted run can resume from it.
    """
    observations = combined.read_observations(spark, data_dir)
    output = Output(spark, output_dir)
    combined_df = output.refresh(
        combined.TABLE_NAME, observations, combined.PARQUET_BY_PROVIDER
    )
    return output.refresh("station_summary", summarize_stations(combined_df))
