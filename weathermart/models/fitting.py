"""Fit MLlib estimators on feature expressions, falling back to a default prediction if the training set is empty.

Input DataFrames have a ``label`` column and an ``is_training`` flag. Estimators are fitted on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import global_aggregate
from weathermart.sources.scratch import materialize
from weathermart.sources.sizing import limit_task_size

# Light regularisation keeps the fit stable when features are constant or duplicated.
_REGULARISATION = 1e-3

# The loss is strictly convex, so the convergence tolerance is the only stopping criterion needed.
_TOLERANCE = 1e-4
_UNLIMITED = 2**31 - 1


def is_before_holdout(date_col: Column, df: DataFrame, holdout_days: int) -> Column:
    """Return whether ``date_col`` precedes the holdout period, the last ``holdout_days`` calendar days of ``df``."""
    return date_col <= F.date_sub(global_aggregate(df, F.max(date_col)), holdout_days)


def value_with_missing_indicator(value: Column) -> list[Column]:
    """Return two features for a nullable value: the zero-imputed value and a missing indicator."""
    return [F.zeroifnull(value), value.isNull()]


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Assemble the feature expressions, which must be non-null, into a ``features`` vector column."""
    feature_cols = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)


def predict_linear(examples: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return the non-training rows with a linear regression ``prediction`` (0 if there is no training data)."""
    estimator = LinearRegression(solver="normal", regParam=_REGULARISATION)
    return _fit_and_score(examples, features, estimator).withColumnRenamed(
        "score", "prediction"
    )


def predict_logistic(examples: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return the non-training rows with ``chance``, the probability of label 1 (0.5 if there is no training data)."""
    estimator = LogisticRegression(
        family="binomial", regParam=_REGULARISATION, tol=_TOLERANCE, maxIter=_UNLIMITED
    )
    return _fit_and_score(examples, features, estimator).withColumn(
        "chance", 1 / (1 + F.exp(-F.col("score")))
    )


def _fit_and_score(
    examples: DataFrame,
    features: Sequence[Column],
    estimator: LinearRegression | LogisticRegression,
) -> DataFrame:
    with limit_task_size(examples.sparkSession):
        examples = materialize(examples)
    train_df = examples.filter(F.col("is_training"))
    holdout_df = examples.filter(~F.col("is_training"))
    if train_df.isEmpty():
        return holdout_df.withColumn("score", F.lit(0.0))
    model = estimator.fit(with_features(train_df, features))
    # Avoid ``model.transform``: it serialises the training summary, which references the session, and Spark 4.1
    # cannot serialise a session that has observed a write. A column expression is also faster.
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return holdout_df.withColumn("score", sum(terms, F.lit(model.intercept)))
