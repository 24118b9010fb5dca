"""Fitting linear models and handing them back as plain column expressions.

A model in that form scores batches and streams alike, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A slight ridge penalty keeps a fit solvable when features are constant or move together.
_RIDGE = 1e-3


def feature_vector(features: Sequence[Column]) -> Column:
    """Features, which must not be null, as the vector column that MLlib expects."""
    values = F.array(*(feature.cast("double") for feature in features))
    return array_to_vector(values).alias("features")


def fit_regression(
    training: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """The least-squares prediction of `target`, without an intercept. 0 if nothing can be learnt.

    Make the target the error of a naive forecast, so that 0 falls back on that forecast.
    """
    examples = training.select(
        feature_vector(features), target.cast("double").alias("label")
    )
    if not _has_both_classes(examples):
        return F.lit(0.0)
    model = LinearRegression(regParam=_RIDGE, fitIntercept=False, solver="normal").fit(
        examples
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_classifier(
    training: DataFrame, features: Sequence[Column], is_positive: Column
) -> Column:
    """The probability of `is_positive` by logistic regression. 0.5 unless both outcomes occur."""
    examples = training.select(
        feature_vector(features), is_positive.cast("double").alias("label")
    )
    if not _has_both_classes(examples):
        return F.lit(0.5)
    model = LogisticRegression(regParam=_RIDGE, maxIter=50, tol=1e-4).fit(examples)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], start: float
) -> Column:
    return sum(
        (feature * float(w) for feature, w in zip(features, weights)), F.lit(start)
    )
