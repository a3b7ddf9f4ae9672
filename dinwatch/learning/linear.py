"""Linear models fitted with MLlib and applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients are rounded so that results do not depend on task completion order.
_DECIMALS = 6


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add feature columns, filling missing values with 0."""
    return df.withColumns(dict(features)).fillna(0.0, list(features))


def fit_linear(train_df: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit a ridge regression of ``target`` on non-null ``features`` and return its prediction.

    The model has no intercept, so it predicts 0 where all features are 0. Returns a constant 0 if
    the training set is empty or the target has no variance.
    """
    assembled_df = _assemble_features(
        train_df.select(*features, target.alias("label")), features
    )
    if not assembled_df.agg(F.stddev_pop("label")).first()[0]:
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=0.01, fitIntercept=False).fit(
        assembled_df
    )
    return _weighted_sum(features, model.coefficients, 0.0)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str, weight_col: str
) -> Column:
    """Fit a logistic regression of a Boolean label on non-null ``features``; return its probability."""
    classes = train_df.agg(F.collect_set(label_col)).first()[0]
    if len(classes) < 2:
        return F.lit(float(any(classes)))
    labelled_df = train_df.select(
        *features, F.col(label_col).cast("double").alias("label"), weight_col
    )
    estimator = LogisticRegression(
        weightCol=weight_col, regParam=1e-6, maxIter=40, tol=1e-5
    )
    model = estimator.fit(_assemble_features(labelled_df, features))
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    total = F.lit(round(intercept, _DECIMALS))
    for name, weight in zip(features, weights):
        total += F.col(name) * round(float(weight), _DECIMALS)
    return total
