"""Prediction error metrics. The aggregates ignore rows with a null prediction or null stars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt


def prediction_error(prediction: str = "prediction") -> Column:
    """Return the signed error of each row: predicted minus actual stars."""
    return col(prediction) - col("stars")


def squared_error(prediction: str = "prediction") -> Column:
    """Return the sum of squared errors."""
    return F.sum(prediction_error(prediction) * prediction_error(prediction))


def rmse(prediction: str = "prediction") -> Column:
    """Return the root mean squared error, or null for empty input."""
    return sqrt(avg(prediction_error(prediction) * prediction_error(prediction)))


def mae(prediction: str = "prediction") -> Column:
    """Return the mean absolute error, or null for empty input."""
    return avg(F.abs(prediction_error(prediction)))
