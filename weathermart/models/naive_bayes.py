"""Naive Bayes classifier that stores its term-label counts in a DataFrame to support any vocabulary size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import skew_join, global_aggregate
from weathermart.sources.scratch import materialize

# Sentinel term added to every row. It counts the rows per label and makes every label a candidate for every row.
_PRIOR_TERM = ""


def predict_labels(
    train_df: DataFrame, inference_df: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Train on the ``terms`` and ``label`` of ``train_df`` and predict a ``label`` per ``id`` in ``inference_df``.

    Terms are deduplicated within each row and out-of-vocabulary terms are ignored. Ties resolve to the lowest label.
    The result is empty if there is no training data.
    """
    term = F.explode(F.array_union("terms", F.array(F.lit(_PRIOR_TERM)))).alias("term")
    count = F.col("count")
    is_feature = F.col("term") != _PRIOR_TERM
    counts = materialize(
        train_df.select("label", term).groupBy("term", "label").count()
    )
    vocab_size = global_aggregate(counts, F.count_distinct("term"))
    labels = counts.groupBy("label").agg(
        F.sum(count).alias("uses"), F.max(F.when(~is_feature, count)).alias("rows")
    )
    unseen_log_prob = F.log(smoothing / (F.col("uses") + smoothing * vocab_size))
    labels = labels.select(
        "label",
        _to_fixed_point(F.log("rows")).alias("prior"),
        _to_fixed_point(unseen_log_prob).alias("if_unseen"),
    )

    # Score each known term as ``if_unseen``, then correct it, so only term-label pairs seen in training are joined.
    matches = materialize(skew_join(inference_df.select("id", term), counts, ["term"]))
    known_counts = matches.groupBy("id").agg(
        F.count_distinct(F.when(is_feature, F.col("term"))).alias("known_terms")
    )
    gain = F.when(is_feature, _to_fixed_point(F.log1p(count / smoothing))).otherwise(0)
    gains = (
        matches.groupBy("id", "label")
        .agg(F.sum(gain).alias("gain"))
        .join(known_counts, "id")
    )
    score = F.col("prior") + F.col("known_terms") * F.col("if_unseen") + F.col("gain")
    return (
        skew_join(gains, labels, ["label"])
        .groupBy("id")
        .agg(F.min(F.struct(-score, "label"))["label"].alias("label"))
    )


def _to_fixed_point(log_value: Column) -> Column:
    """Scale by 1e9 and round to an integer so that sums do not depend on summation order."""
    return F.round(log_value * 1e9).cast("bigint")
