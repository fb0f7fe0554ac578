"""Estimate perceived quality (PESQ) from noise and reverberation for rows the quality model did not score."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
)

from vocalog.functions.numbers import present
from vocalog.models.linear import LinearModel, fit_regression
from vocalog.operators.cleaning import is_complete

LOWEST_PESQ, HIGHEST_PESQ = 1.0, 4.6
# Ranges in decibels. Outside them, changes in noise and reverberation no longer affect perceived quality.
INPUT_RANGES = {"snr": (-10.0, 90.0), "c50": (0.0, 60.0)}
_POLYNOMIAL_DEGREE = 3

Ranges = Mapping[str, tuple[float, float]]


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _polynomial_features(ranges: Ranges) -> dict[str, Column]:
    """Build polynomial terms of `snr` and `c50`, each clamped and scaled to [-1, 1] so outliers cannot dominate."""
    snr, c50 = (
        (_clamp(col(name), low, high) - (low + high) / 2) / ((high - low) / 2)
        for name, (low, high) in (("snr", ranges["snr"]), ("c50", ranges["c50"]))
    )
    powers = [
        (i, j)
        for i in range(_POLYNOMIAL_DEGREE + 1)
        for j in range(_POLYNOMIAL_DEGREE + 1 - i)
        if i + j
    ]
    return {f"_term_{i}_{j}": snr**i * c50**j for i, j in powers}


def filter_valid_inputs(df: DataFrame) -> DataFrame:
    """Keep rows that have both `snr` and `c50`, and replace NaN `pesq` values with null."""
    return df.filter(is_complete(df, ["snr", "c50"])).withColumn(
        "pesq", present("pesq")
    )


def fit_pesq(df: DataFrame, ranges: Ranges = INPUT_RANGES) -> LinearModel:
    """Fit a polynomial regression on the inputs, clamped to `ranges`.

    Rows within a shard are correlated, so folds are grouped by shard.
    """
    terms = _polynomial_features(ranges)
    return fit_regression(
        filter_valid_inputs(df).withColumns(terms), list(terms), "pesq", "shard"
    )


def predict_pesq(
    df: DataFrame,
    model: LinearModel,
    held_out: bool = False,
    ranges: Ranges = INPUT_RANGES,
) -> DataFrame:
    """Add `predicted_pesq` to the rows that have both inputs. An untrained model predicts the scale's midpoint."""
    terms = _polynomial_features(ranges)
    prediction = coalesce(
        model.scores("shard" if held_out else None)[0],
        lit((LOWEST_PESQ + HIGHEST_PESQ) / 2),
    )
    features = filter_valid_inputs(df).withColumns(terms)
    return features.withColumn(
        "predicted_pesq", _clamp(prediction, LOWEST_PESQ, HIGHEST_PESQ)
    ).drop(*terms)


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE, along with the standard deviation as the baseline error of predicting the mean."""
    error = col("predicted_pesq") - col("pesq")
    return predictions.agg(
        count("pesq").alias("n"),
        sqrt(avg(error * error)).alias("rmse"),
        stddev_pop("pesq").alias("std"),
    )
