"""Least-squares fits of many short time series, one series per row."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_YEAR = 365.25
_RESULT_FIELDS = ("trend_per_year", "amplitude", "rmse")


def fit_seasonal_trend(days: Column, values: Column) -> Column:
    """Fit a + b t + c cos(2 pi t) + d sin(2 pi t), with t in years, to arrays of dates and values.

    Returns a struct of `trend_per_year` (b), the seasonal `amplitude`, and `rmse`. Using the normal
    equations would square the condition number, which is already poor for a station that samples
    only in summer, so the UDF solves directly from the observations.
    """
    result_schema = ", ".join(f"{name} double" for name in _RESULT_FIELDS)
    return arrow_udf(_fit_series, result_schema)(days, values)


def _fit_series(days: pa.Array, values: pa.Array) -> pa.Array:
    offsets = np.cumsum(days.value_lengths().to_numpy())
    years = np.split(
        days.flatten().cast(pa.int32()).to_numpy() / _DAYS_PER_YEAR, offsets
    )[:-1]
    fits = [
        _fit(t, y)
        for t, y in zip(years, np.split(values.flatten().to_numpy(), offsets))
    ]
    return pa.StructArray.from_arrays(
        [*np.reshape(fits, (-1, len(_RESULT_FIELDS))).T], _RESULT_FIELDS
    )


def _fit(years: np.ndarray, values: np.ndarray) -> tuple[float, float, float]:
    # Mean-centring the times and values does not change the trend, amplitude or RMSE.
    t = years - years.mean()
    y = values - values.mean()
    design = np.column_stack(
        [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
    )
    coeffs = np.linalg.lstsq(design, y, rcond=None)[0]
    residuals = y - design @ coeffs
    return coeffs[1], np.hypot(*coeffs[2:]), np.sqrt(residuals @ residuals / len(y))
