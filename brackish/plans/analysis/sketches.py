"""Approximate profiling of raw exports in one pass and fixed memory, shuffling only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    xxhash64,
    year,
)

from brackish.functions.cells import present
from brackish.functions.dates import YMD, parse_date
from brackish.plans.curation import wqp
from brackish.plans.curation.providers import read_station_ids
from brackish.schemas import WQP_RESULTS
from brackish.sources.tables import read_table

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14
_SKETCH_BUCKETS = 512


def estimate_active_stations(results: DataFrame) -> DataFrame:
    """Estimate distinct stations and station days per characteristic and year.

    Rows with a null year are rollups over all years.
    """
    station_dates = results.where(
        present(wqp.STATION) & present("characteristic_name")
    ).select(
        col("characteristic_name").alias("characteristic"),
        wqp.STATION,
        parse_date("activity_start_date", YMD).alias("date"),
    )
    distinct_keys = {
        "n_stations": [wqp.STATION],
        "n_station_days": [wqp.STATION, "date"],
    }
    yearly_sketches = station_dates.groupBy(
        "characteristic", year("date").alias("year")
    ).agg(
        count("date").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*cols), _SKETCH_BITS).alias(name)
            for name, cols in distinct_keys.items()
        ),
    )
    # Drop null dates after aggregating: filtering on the date itself would parse it twice.
    grouping_sets = [["characteristic", "year"], ["characteristic"]]
    return (
        yearly_sketches.where("n_rows > 0")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of WQP stations and station days per characteristic and year."""
    return estimate_active_stations(
        read_table(spark, data_dir, WQP_RESULTS, numbered=False)
    )


def find_frequent_stations(station_ids: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every `stn_id` with at least `min_share` of the rows in its `coalition`.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows. It is sized
    to make that a quarter of `min_share`, and the reporting threshold is three quarters of
    `min_share`, so no station with less than half of `min_share` is returned.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    # Merge in two stages so that no single task receives every partition's sketch.
    bucketed = station_ids.dropna().withColumn(
        "bundle", spark_partition_id() % _SKETCH_BUCKETS
    )
    partial_sketches = bucketed.groupBy("coalition", "bundle").agg(
        expr(f"approx_top_k_accumulate(stn_id, {num_counters}) AS sketch"),
        count("*").alias("n"),
    )
    merged = partial_sketches.groupBy("coalition").agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    stations = merged.select(
        "coalition", top_items.alias("stn_id", "est_rows"), "total_rows"
    )
    return stations.where(col("est_rows") >= 0.75 * min_share * col("total_rows"))


def approx_busiest_stations(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent stations in each raw export using approximate counts."""
    return find_frequent_stations(read_station_ids(spark, data_dir), min_share)
