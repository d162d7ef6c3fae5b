"""Forecasting, label imputation and climate clustering models trained on the weather history."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.clock import value_on_adjacent_date
from weathermart.functions.decimals import exact_mean
from weathermart.functions.labels import CODE_LABELS, code_label
from weathermart.models.fitting import (
    is_before_holdout,
    predict_linear,
    predict_logistic,
    value_with_missing_indicator,
    with_features,
)
from weathermart.operators.days import (
    aggregate_daily_temperatures,
    aggregate_daily_weather,
)
from weathermart.operators.hours import plausible_temperature
from weathermart.schemas import DAY_KEY
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize

# Lookback window for each city's trailing mean.
_TRAILING_MEAN_DAYS = 28


def predict_rain(
    hours: DataFrame, holdout_days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict ``rain_chance`` per holdout city-day from the previous day's weather and the trailing rain frequency."""
    lag_cols = (
        "is_rainy",
        "is_sunny",
        "avg_cloudcover",
        "avg_windspeed",
        "total_precip_mm",
    )
    examples = (
        aggregate_daily_weather(hours, settings)
        .select(
            *DAY_KEY,
            F.col("is_rainy").alias("label"),
            value_on_adjacent_date(F.struct(*lag_cols), -1).alias("eve"),
            _trailing_mean("is_rainy").alias("rain_share"),
        )
        .filter(F.col("eve").isNotNull())
        .withColumn(
            "is_training", is_before_holdout(F.col("date"), hours, holdout_days)
        )
    )
    prev_day = F.col("eve")
    features = [
        prev_day["is_rainy"],
        prev_day["is_sunny"],
        F.col("rain_share"),
        *value_with_missing_indicator(_clamp(prev_day["avg_cloudcover"], 0, 100)),
        *value_with_missing_indicator(_clamp(prev_day["avg_windspeed"], 0, 100)),
        *value_with_missing_indicator(
            F.log1p(_clamp(prev_day["total_precip_mm"], 0, 100))
        ),
    ]
    return predict_logistic(examples, features).select(
        *DAY_KEY, F.col("label").alias("is_rainy"), F.col("chance").alias("rain_chance")
    )


def forecast_temperature(
    hours: DataFrame, holdout_days: int = 14, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict ``forecast_c`` for each city-day in the holdout period.

    The model learns the rate of mean reversion from the previous day's temperature to the city's trailing mean.
    """
    prev_temp = F.col("previous_c")
    examples = (
        aggregate_daily_temperatures(hours, settings)
        .select(
            *DAY_KEY,
            F.col("temp_c").alias("actual_c"),
            value_on_adjacent_date("temp_c", -1).alias("previous_c"),
            _trailing_mean("temp_c").alias("normal_c"),
        )
        .filter(prev_temp.isNotNull())
        .withColumn("label", F.col("actual_c") - prev_temp)
        .withColumn(
            "is_training", is_before_holdout(F.col("date"), hours, holdout_days)
        )
    )
    return predict_linear(examples, [F.col("normal_c") - prev_temp]).select(
        *DAY_KEY,
        "actual_c",
        prev_temp,
        (prev_temp + F.col("prediction")).alias("forecast_c"),
    )


def impute_labels(
    hours: DataFrame, holdout_days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer ``predicted_label`` from the readings alone, for holdout rows and rows without a valid weather code.

    The readings are binned, and a decision tree is trained on the distinct bin combinations weighted by row count.
    This keeps the training set small regardless of the length of the history.
    """
    bins = {
        "temperature_band": F.floor(plausible_temperature(settings) / 2),
        "precipitation_band": F.ceil(
            F.log2(1 + 2 * _clamp(F.col("precipitation_mm"), 0, 30))
        ),
        "wind_band": F.floor(F.sqrt(_clamp(F.col("windspeed_kmh"), 0, 100)) * 2),
        "cloud_band": F.floor(_clamp(F.col("cloudcover_pct"), 0, 100) / 5),
    }
    missing_bin = -1000
    known_label = F.col("known_label")
    labels = F.lit(list(CODE_LABELS))
    binned = hours.select(
        "id",
        "date",
        code_label("weathercode").alias("known_label"),
        *(
            F.coalesce(bin_expr, F.lit(missing_bin)).alias(name)
            for name, bin_expr in bins.items()
        ),
    )
    is_training = known_label.isNotNull() & is_before_holdout(
        F.col("date"), hours, holdout_days
    )
    label_index = (F.array_position(labels, known_label) - 1).alias("label")
    counts = materialize(binned.filter(is_training).groupBy(label_index, *bins).count())
    features = [F.col(name) for name in bins]
    inference_df = with_features(binned.filter(~is_training), features)
    if counts.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0))
    else:
        # With this maxBins, MLlib computes splits from all rows instead of a sample, so the tree is deterministic.
        tree = DecisionTreeClassifier(weightCol="count", maxDepth=7, maxBins=512)
        predictions = tree.fit(with_features(counts, features)).transform(inference_df)
    return predictions.select(
        "id",
        known_label,
        labels[F.col("prediction").cast("int")].alias("predicted_label"),
    )


def cluster_climates(
    hours: DataFrame, num_clusters: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's mean temperature, wind, cloud cover and wet-hour share, and its k-means ``climate``."""
    features = {
        "temp_c": plausible_temperature(settings),
        "wind_kmh": F.col("windspeed_kmh"),
        "cloud_pct": F.col("cloudcover_pct"),
        "wet_share": (F.col("precipitation_mm") > 0).cast("double"),
    }
    means = (exact_mean(name).alias(name) for name in features)
    cities = materialize(
        hours.withColumns(features).groupBy("city").agg(*means).dropna()
    )
    stddevs = cities.agg(*map(F.stddev_pop, features)).first()
    if not any(stddevs):
        return cities.withColumn("climate", F.lit(0))
    # K-means is translation invariant, so the features need scaling but not centring.
    scaled = with_features(
        cities,
        [F.col(name) / (std or 1) for name, std in zip(features, stddevs, strict=True)],
    )
    model = KMeans(
        k=num_clusters,
        predictionCol="climate",
        solver="row",
        maxIter=100,
        tol=0.01,
        seed=0,
    ).fit(scaled)
    return model.transform(scaled).drop("features")


def _trailing_mean(name: str) -> Column:
    """Return a column's trailing mean per city, excluding the current date."""
    return F.avg(name).over(
        Window.partitionBy("city")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-_TRAILING_MEAN_DAYS, -1)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` so that a faulty reading cannot dominate a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
