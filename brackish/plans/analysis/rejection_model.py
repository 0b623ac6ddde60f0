"""Ranking volunteer samples by how likely quality control is to reject them."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    rint,
    stddev_samp,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import finite
from brackish.operators.screening import has_no_excluded_flags
from brackish.plans.curation import buzzards
from brackish.schemas import BUZZARDS_SAMPLES, MEASURES
from brackish.sources.datasets import Output
from brackish.sources.files import materialize
from brackish.sources.tables import read_table

log = logging.getLogger(__name__)

# Absolute z-scores are capped at this value, and rounded to multiples of `_STEP` for training.
_MAX_DEVIATION = 4.0
_STEP = 0.25
# Scores are ranked within this many equal-width buckets to avoid a single-partition sort.
_SCORE_BUCKETS = 100_000


def label_samples(samples: DataFrame) -> DataFrame:
    """Return each sample's `row_id`, `date`, four measures and `rejected` label."""
    sample_date, _ = buzzards.parse_date_and_timestamp()
    return samples.select(
        "row_id",
        sample_date,
        *(
            finite(column).alias(measure)
            for measure, column in buzzards.READINGS.items()
        ),
        (~has_no_excluded_flags(buzzards.MEASURE_FLAGS, study.EXCLUDED_QC_CODES)).alias(
            "rejected"
        ),
    )


def fit_rejection_score(train_df: DataFrame) -> Column:
    """Return the rejection probability as an expression over the four measures only.

    Fits a logistic regression on features derived from the readings' absolute z-scores. If the
    training data does not contain both classes, the score is based on the largest z-score.
    """
    stats = train_df.agg(
        *(
            array(avg(measure), stddev_samp(measure)).alias(measure)
            for measure in MEASURES
        ),
        (F.min("rejected") != F.max("rejected")).alias("has_both"),
    ).first()
    z_scores = []
    for measure in MEASURES:
        mean, stddev = stats[measure]
        z_score = finite(F.abs(col(measure) - mean) / stddev) if stddev else lit(0.0)
        z_scores.append(zeroifnull(z_score))
    if not stats.has_both:
        return 1 - 1 / (1 + greatest(*z_scores))

    # Aggregate samples into a bounded number of bins, so the solver never rescans the table.
    bins = [rint(least(z, lit(_MAX_DEVIATION)) / _STEP) * _STEP for z in z_scores]
    bin_counts = train_df.groupBy(
        *(b.alias(m) for b, m in zip(bins, MEASURES)), "rejected"
    ).count()
    examples = materialize(bin_counts).select(
        array_to_vector(array(*_features([*map(col, MEASURES)]))).alias("features"),
        col("rejected").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(examples)
    # Keep weights positive so a larger z-score never lowers the score, even with sparse data.
    weights = [max(float(weight), 0.01) for weight in model.coefficients]
    log_odds = sum(
        (w * feature for w, feature in zip(weights, _features(z_scores))),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))


def _features(z_scores: list[Column]) -> list[Column]:
    """Return the capped, scaled z-scores, cubed to downweight ordinary noise, and their maximum."""
    outlier_scores = [
        (least(z_score, lit(_MAX_DEVIATION)) / _MAX_DEVIATION) ** 3
        for z_score in z_scores
    ]
    return [*outlier_scores, greatest(*outlier_scores)]


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Return one row with both class counts and the area under the ROC curve of `score`."""
    score_counts = scored.groupBy("score").agg(
        count_if("rejected").alias("bad"), count_if(~col("rejected")).alias("good")
    )
    score_counts = score_counts.withColumn(
        "bucket", floor(col("score") * _SCORE_BUCKETS)
    )
    buckets = score_counts.groupBy("bucket").agg(F.sum("good").alias("good"))
    # Scores lie between 0 and 1, so this unpartitioned window holds a bounded number of buckets.
    bucket_offset = F.sum("good").over(Window.orderBy("bucket")) - col("good")
    rank_in_bucket = (
        F.sum("good").over(Window.partitionBy("bucket").orderBy("score"))
        - col("good") / 2
    )
    ranked = score_counts.join(
        buckets.select("bucket", bucket_offset.alias("earlier")), "bucket"
    )
    return ranked.withColumn("good_below", col("earlier") + rank_in_bucket).selectExpr(
        "coalesce(sum(bad), 0) AS n_rejected",
        "coalesce(sum(good), 0) AS n_accepted",
        "try_divide(sum(bad * good_below), double(sum(bad)) * sum(good)) AS area_under_roc",
    )


def predict_qc_rejection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = study.HOLDOUT_START,
) -> DataFrame:
    """Train on QC codes before `holdout_start` and score every volunteer sample in the holdout.

    The holdout ROC AUC is logged and published to `ranking_quality`.
    """
    samples = label_samples(read_table(spark, data_dir, BUZZARDS_SAMPLES))
    score = fit_rejection_score(samples.where(col("date") < holdout_start))
    holdout_df = samples.where(col("date") >= holdout_start)

    output = Output(spark, output_dir)
    scored = holdout_df.select("row_id", "rejected", score.alias("score"))
    scored = output.publish("rejection_scores", scored)
    metrics = output.publish("ranking_quality", ranking_quality(scored))
    log.info("rejection model on the held-out years: %s", metrics.first().asDict())
    return scored
