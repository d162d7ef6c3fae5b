"""Queries for statistical analysis, approximate aggregations and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathermart.models import catalogue, weather
from weathermart.operators import effects, estimates
from weathermart.operators.mart import get_top_categories_by_city
from weathermart.queries._inputs import load_history_apps, new_warehouse
from weathermart.schemas import APP_HISTORY, FACT_HISTORY, WEATHER_HISTORY, TableSpec
from weathermart.sources.dataset import load

LOAD_SKETCHES = TableSpec(
    "load_sketches",
    {"load_date": "date", "load_rows": "bigint", "sketch": "binary"},
    key=("load_date",),
)


def category_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install index lift per category and weather label, relative to the category mean."""
    return effects.compute_weather_lift(load(spark, data_dir, FACT_HISTORY))


def city_weather_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three categories for each city and weather label."""
    return get_top_categories_by_city(load(spark, data_dir, FACT_HISTORY))


def weather_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's install index with daily temperature and precipitation."""
    return effects.compute_index_correlations(load(spark, data_dir, FACT_HISTORY))


def city_adjusted_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of weather on each category's install index, controlling for city."""
    return effects.fit_city_adjusted_effects(load(spark, data_dir, FACT_HISTORY))


def fit_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each category's install index on temperature and precipitation jointly."""
    return effects.compute_weather_sensitivity(load(spark, data_dir, FACT_HISTORY))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of each reading per date for drift monitoring."""
    return estimates.estimate_reading_quantiles(load(spark, data_dir, WEATHER_HISTORY))


def approx_median_install_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's install index from medians instead of means."""
    return estimates.median_index(load_history_apps(spark, data_dir))


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per load and use the sketches to estimate the history's distinct hour count."""
    sketch_table = new_warehouse(spark).table(LOAD_SKETCHES)
    sketch_table.upsert(
        estimates.build_load_sketches(load(spark, data_dir, WEATHER_HISTORY))
    )
    return estimates.estimate_history_growth(sketch_table.read())


def sampled_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% stratified sample of the facts, oversampling rare groups, and estimate the mart from it."""
    sample_table = new_warehouse(spark).table(
        FACT_HISTORY.variant("sampled_facts", record_count="bigint")
    )
    sample_table.replace(
        estimates.stratified_sample(load(spark, data_dir, FACT_HISTORY))
    )
    return estimates.estimate_mart_from_sample(sample_table.read())


def predict_next_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of each city's next-day rain probability and score the last two weeks."""
    return weather.predict_rain(load(spark, data_dir, WEATHER_HISTORY))


def forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of each city's next-day mean temperature and score the last two weeks."""
    return weather.forecast_temperature(load(spark, data_dir, WEATHER_HISTORY))


def impute_weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on hourly readings and impute labels for hours without a usable weather code."""
    return weather.impute_labels(load(spark, data_dir, WEATHER_HISTORY))


def cluster_city_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cities into five climate clusters."""
    return weather.cluster_climates(load(spark, data_dir, WEATHER_HISTORY))


def estimate_missing_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate installs for listings that staging drops because the install count is missing."""
    return catalogue.estimated_installs(load(spark, data_dir, APP_HISTORY))


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing listing categories from the app name and genres."""
    return catalogue.predict_categories(load(spark, data_dir, APP_HISTORY))
