"""Station statistics that are robust to unflagged outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, struct

from brackish.operators.clipping import sigma_clipped_means
from brackish.plans.curation.archive import STATION, unpivot_readings, read_station_rows
from brackish.schemas import MEASURES

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_station_quantiles(
    observations: DataFrame, accuracy: int = 250
) -> DataFrame:
    """Estimate three quantiles per station and measure, with rank error at most `n / accuracy`.

    The sketches merge across tasks, so no station's readings need to be collected or sorted.
    """

    def build_quantile_agg(measure: str) -> Column:
        quantiles = percentile_approx(measure, [*_QUANTILES.values()], accuracy)
        return struct(count(measure).alias("n"), quantiles.alias("quantiles")).alias(
            measure
        )

    station_stats = observations.groupBy(*STATION).agg(
        *map(build_quantile_agg, MEASURES)
    )
    quantiles = [
        col("value.quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return (
        unpivot_readings(station_stats, STATION)
        .select(*STATION, "measure", "value.n", *quantiles)
        .where("n > 0")
    )


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles per station and measure."""
    return compute_station_quantiles(read_station_rows(spark, data_dir))


def clipped_station_means(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped station means, iteratively removing outliers until none remain."""
    readings = unpivot_readings(read_station_rows(spark, data_dir), STATION)
    return sigma_clipped_means(readings, [*STATION, "measure"], sigmas)
