"""Prediction of dissolved oxygen from the other readings.

Warm and salty water holds less oxygen, which a regression over all stations captures.
Station-specific deviations, which are largest in summer, are fitted as per-station offsets.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    dayofyear,
    isnotnull,
    lit,
    month,
    regr_intercept,
    regr_slope,
    sin,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import clamp
from brackish.operators.joins import null_safe_join
from brackish.plans.curation.archive import STATION, read_archive
from brackish.sources.datasets import Output

log = logging.getLogger(__name__)

# Readings outside these ranges come from faulty sensors.
_TEMPERATURE_RANGE = (-3.0, 35.0)
_SALINITY_RANGE = (0.0, 42.0)
_OXYGEN_RANGE = (0.0, 20.0)
# Residuals are clipped to this many mg/L to limit one reading's effect on its station's offset.
_MAX_RESIDUAL = 3.0
# Shrink each offset towards zero with this many pseudo-observations of zero residual.
_PRIOR_READINGS = 2
_SUMMER_MONTHS = (6, 9)


@dataclass(frozen=True)
class OxygenModel:
    """Fitted model: the regression expression `expected`, plus `offsets` per station and season."""

    expected: Column
    offsets: DataFrame

    def estimate(self, observations: DataFrame) -> DataFrame:
        """Add `predicted_do` to observations that have a date and a temperature."""
        with_offsets = null_safe_join(
            _with_season(observations), self.offsets, [*STATION, "summer"]
        )
        predicted = clamp(self.expected + zeroifnull("offset"), *_OXYGEN_RANGE)
        return with_offsets.select(
            *observations.columns, predicted.alias("predicted_do")
        )


def fit_oxygen_model(train_df: DataFrame) -> OxygenModel:
    """Fit on rows with a date, temperature and oxygen. Empty input yields null predictions."""
    features = _features()
    expected = lit(None).cast("double")
    if not train_df.isEmpty():
        examples = train_df.select(
            array_to_vector(array(*features)).alias("features"),
            clamp("DO", *_OXYGEN_RANGE).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
        terms = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        )
        expected = sum(terms, lit(model.intercept))

    residual = clamp(col("DO") - expected, -_MAX_RESIDUAL, _MAX_RESIDUAL)
    offsets = (
        _with_season(train_df.where("stn_id IS NOT NULL"))
        .groupBy(*STATION, "summer")
        .agg((F.sum(residual) / (count("*") + _PRIOR_READINGS)).alias("offset"))
    )
    return OxygenModel(expected, offsets)


def _with_season(observations: DataFrame) -> DataFrame:
    return observations.withColumn("summer", month("date").between(*_SUMMER_MONTHS))


def _features() -> list[Column]:
    has_temp = col("TEMP").between(*_TEMPERATURE_RANGE).cast("double")
    has_sal = zeroifnull(col("SAL").between(*_SALINITY_RANGE).cast("double"))
    temp = has_temp * col("TEMP")
    sal = has_sal * zeroifnull("SAL")
    angle = dayofyear("date") * (2 * math.pi / 365.25)
    seasonal_terms = [cos(angle), sin(angle)]
    # Use seasonality as a proxy when the temperature reading is out of range.
    temp_proxy_terms = [(1 - has_temp) * term for term in seasonal_terms]
    salinity_terms = [has_sal, has_sal * temp, sal, sal * temp]
    return [
        has_temp,
        temp,
        temp * temp,
        *salinity_terms,
        *seasonal_terms,
        *temp_proxy_terms,
    ]


def compute_holdout_error(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and of a temperature-only linear baseline."""
    baseline_fit = train_df.agg(regr_slope("DO", "TEMP"), regr_intercept("DO", "TEMP"))
    slope, intercept = baseline_fit.first()
    baseline = lit(intercept).cast("double") + lit(slope).cast("double") * col("TEMP")
    return predictions.agg(
        count("DO").alias("n_observed"),
        avg(F.abs(col("DO") - col("predicted_do"))).alias("model_error"),
        avg(F.abs(col("DO") - baseline)).alias("line_error"),
    )


def predict_dissolved_oxygen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = study.HOLDOUT_START,
) -> DataFrame:
    """Train on data before `holdout_start` and predict oxygen for holdout rows with a temperature.

    The holdout error is logged and published to `oxygen_model_error`.
    """
    observations = read_archive(spark, data_dir).where(isnotnull("TEMP"))
    train_df = observations.where((col("date") < holdout_start) & isnotnull("DO"))
    predictions = fit_oxygen_model(train_df).estimate(
        observations.where(col("date") >= holdout_start)
    )

    output = Output(spark, output_dir)
    predictions = predictions.select("row_id", "TEMP", "DO", "predicted_do")
    predictions = output.publish("oxygen_estimates", predictions)
    metrics = output.publish(
        "oxygen_model_error", compute_holdout_error(train_df, predictions)
    )
    log.info("oxygen model on the held-out years: %s", metrics.first().asDict())
    return predictions.select("row_id", col("DO").alias("observed_do"), "predicted_do")
