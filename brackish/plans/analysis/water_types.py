"""Water types: clusters of stations with similar mean conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, percentile_approx, stddev_pop

from brackish.functions.cells import ZERO_TOLERANCE
from brackish.operators.kmeans import refine_clusters
from brackish.plans.curation.archive import STATION, read_station_rows
from brackish.schemas import MEASURES
from brackish.sources.files import materialize

_MEANS = {f"mean_{measure.lower()}": measure for measure in MEASURES}


def cluster_water_types(observations: DataFrame, k: int) -> DataFrame:
    """Return the means and `water_type` of each station that has readings for all four measures.

    Water types are k-means clusters of the standardised means. Clusters are initialised from `k`
    equal-frequency salinity bins, the usual way to classify estuarine water, so the result fits
    the stations at least as well as those bins.
    """
    stations = observations.groupBy(*STATION).agg(
        *(avg(m).alias(n) for n, m in _MEANS.items())
    )
    stations = materialize(stations.dropna(subset=[*_MEANS]))

    stats = stations.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in _MEANS),
        percentile_approx("mean_sal", [i / k for i in range(1, k)]).alias(
            "salinity_cuts"
        ),
    ).first()
    z_scores = {}
    for name in _MEANS:
        mean, stddev = stats[name]
        has_variance = stddev is not None and stddev > ZERO_TOLERANCE
        z_scores[f"z_{name}"] = (
            (col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    bin_edges = stats.salinity_cuts or []
    salinity_bin = sum(
        ((col("mean_sal") > edge).cast("int") for edge in bin_edges), lit(0)
    )

    features = stations.withColumns(z_scores)
    water_type = refine_clusters(features, [*z_scores], salinity_bin, k)
    return features.select(*stations.columns, water_type.alias("water_type"))


def station_water_types(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster stations into `k` water types by mean temperature, oxygen, pH and salinity."""
    return cluster_water_types(read_station_rows(spark, data_dir), k)
