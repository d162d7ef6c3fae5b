"""Impute missing install counts and categories in the catalogue from its other fields.

Both models train on earlier loads and also score the latest load as a holdout set, so predictions can be evaluated
against known values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.text import ascii_upper
from weathermart.models.fitting import (
    is_before_holdout,
    predict_linear,
    value_with_missing_indicator,
)
from weathermart.models.naive_bayes import predict_labels
from weathermart.operators.apps import clean_category
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize

# Upper bound on log10 of any count that fits in a bigint.
_MAX_LOG_INSTALLS = 19.0


def estimated_installs(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Predict ``estimated_installs`` from reviews, rating and price using linear regression on a log scale."""
    reviews = F.col("reviews")
    rating = F.col("rating")
    known_installs = F.col("known_installs")
    examples = _build_examples(
        listings, "known_installs", F.when(F.col("installs") > 0, F.col("installs"))
    ).select(
        "id",
        "app",
        known_installs,
        "is_training",
        F.log10(known_installs).alias("label"),
        reviews,
        rating,
        "type",
        "price",
    )
    features = [
        *value_with_missing_indicator(F.log1p(F.when(reviews >= 0, reviews))),
        reviews.eqNullSafe(0),
        *value_with_missing_indicator(
            F.when(rating.between(*settings.rating_range), rating)
        ),
        ((ascii_upper(F.trim("type")) == "PAID") | (F.col("price") > 0)).eqNullSafe(
            True
        ),
    ]
    log_installs = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_INSTALLS)
    )
    return predict_linear(examples, features).select(
        "id",
        "app",
        known_installs,
        F.pow(F.lit(10.0), log_installs).alias("estimated_installs"),
    )


def predict_categories(listings: DataFrame) -> DataFrame:
    """Compute ``predicted_category`` from app name tokens and genres using naive Bayes."""
    words = _extract_terms(F.col("app"), r"[^\p{L}\p{N}]+", "word")
    genres = _extract_terms(F.coalesce("genres", F.lit("")), r"\s*;\s*", "genre")
    examples = materialize(
        _build_examples(
            listings,
            "known_category",
            F.nullif(clean_category(F.col("category")), F.lit("")),
        ).select(
            "id",
            "app",
            "known_category",
            "is_training",
            F.concat(words, genres).alias("terms"),
        )
    )
    training_df = examples.filter(F.col("is_training"))
    scoring_df = examples.filter(~F.col("is_training"))
    labels = predict_labels(
        training_df.select(F.col("known_category").alias("label"), "terms"), scoring_df
    )
    return scoring_df.join(labels, "id", "left").selectExpr(
        "id", "app", "known_category", "label AS predicted_category"
    )


def _build_examples(listings: DataFrame, label_name: str, label: Column) -> DataFrame:
    """Keep listings with an app name, adding the nullable label as ``label_name`` and an ``is_training`` flag."""
    is_earlier_load = is_before_holdout(F.col("ingested_at").cast("date"), listings, 1)
    return listings.filter(F.col("app") != "").withColumns(
        {label_name: label, "is_training": label.isNotNull() & is_earlier_load}
    )


def _extract_terms(text: Column, separator: str, prefix: str) -> Column:
    """Split text into lowercase tokens tagged with ``prefix``. Uppercasing first makes 'ß' match 'SS'."""
    tokens = F.split(F.trim(F.lower(F.upper(text))), separator)
    return F.transform(
        F.array_remove(tokens, ""), lambda token: F.concat(F.lit(f"{prefix}:"), token)
    )
