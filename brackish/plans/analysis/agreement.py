"""Agreement between providers' readings at the same location in the same month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, trunc

from brackish.functions.cells import snap_to_zero
from brackish.operators.joins import null_safe_join
from brackish.plans.analysis.proximity import colocated_station_groups
from brackish.plans.curation.archive import STATION, unpivot_readings, read_station_rows
from brackish.sources.files import materialize

LOCATION_KEYS = ("group_coalition", "group_stn_id")
_COMPARISON_KEYS = ("coalition_a", "coalition_b", "measure")


def monthly_differences(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the pairwise `difference` in provider means per measure, location and month."""
    colocated = materialize(
        groups.where("group_size > 1").select(*STATION, *LOCATION_KEYS)
    )
    dated = observations.where("date IS NOT NULL").withColumn(
        "month", trunc("date", "month")
    )
    match_keys = [*LOCATION_KEYS, "month"]
    means = (
        unpivot_readings(
            null_safe_join(dated, colocated, STATION, "inner"),
            [*match_keys, "coalition"],
        )
        .groupBy(*match_keys, "measure", "coalition")
        .agg(avg("value"))
    )
    # Each join key has at most one mean per provider, so the self-join stays small.
    a, b = (
        means.toDF(*match_keys, "measure", f"coalition_{side}", side) for side in "ab"
    )
    pairs = a.join(b, [*match_keys, "measure"]).where("coalition_a < coalition_b")
    return pairs.selectExpr(*_COMPARISON_KEYS, *LOCATION_KEYS, "a - b AS difference")


def provider_agreement(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Compare the readings of providers that sample the same location in the same month.

    Each provider pair and measure has one row per location, plus a rollup row with a null location.
    """
    groups = colocated_station_groups(spark, data_dir, radius_m)
    location_stats = (
        monthly_differences(read_station_rows(spark, data_dir), groups)
        .groupBy(*_COMPARISON_KEYS, *LOCATION_KEYS)
        .agg(
            count("*").alias("n"),
            F.sum("difference").alias("total"),
            F.sum(col("difference") ** 2).alias("squares"),
        )
    )
    grouping_sets = [[*_COMPARISON_KEYS, *LOCATION_KEYS], [*_COMPARISON_KEYS]]
    return location_stats.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n").alias("n_matches"),
        count("*").alias("n_places"),
        snap_to_zero(F.sum("total") / F.sum("n")).alias("bias"),
        snap_to_zero(sqrt(F.sum("squares") / F.sum("n"))).alias("rms_difference"),
    )
