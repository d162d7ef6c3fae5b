"""Queries that stage daily weather per city and analyse its trends and spatial patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.operators import spatial, trends
from weathermart.operators.days import (
    aggregate_daily_temperatures,
    days_as_first_loaded,
)
from weathermart.plans.stages import stage_days
from weathermart.plans.upkeep import restate_days
from weathermart.queries._inputs import load_history_days, new_warehouse
from weathermart.schemas import DAY_COLUMNS, WEATHER_HISTORY, LOCATIONS, STAGED_WEATHER
from weathermart.sources.dataset import load
from weathermart.sources.tables import IncrementalBatch


def stage_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly history into labelled city-days and write them to the staging table."""
    staging_table = new_warehouse(spark).table(STAGED_WEATHER)
    stage_days(IncrementalBatch(load(spark, data_dir, WEATHER_HISTORY)), staging_table)
    return staging_table.read().select(*DAY_COLUMNS)


def stage_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily incremental runs by staging each day from its first load only and counting late-arriving rows."""
    staging_table = new_warehouse(spark).table(
        STAGED_WEATHER.variant(staged_on="date", late_rows="bigint")
    )
    staging_table.insert_missing(
        days_as_first_loaded(load(spark, data_dir, WEATHER_HISTORY))
    )
    return staging_table.read().select(
        *DAY_COLUMNS, "staged_on", F.col("hourly_rows").alias("used_rows"), "late_rows"
    )


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate staged days that have late-arriving hourly rows and return the corrections."""
    history_df = load(spark, data_dir, WEATHER_HISTORY)
    staging_table = new_warehouse(spark).table(STAGED_WEATHER)
    staging_table.seed(days_as_first_loaded(history_df))
    return restate_days(history_df, staging_table).select(
        *DAY_COLUMNS, "old_weather_label", "late_rows"
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive days with the same weather label."""
    return trends.find_weather_spells(load_history_days(spark, data_dir))


def rolling_weather_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day temperature, precipitation, and rainy and sunny day counts for each city-day."""
    return trends.aggregate_trailing_week(load_history_days(spark, data_dir))


def monthly_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather by city and month, with subtotals and a grand total."""
    return trends.build_monthly_cube(load_history_days(spark, data_dir))


def weather_label_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's weather label probabilities for the next seven days."""
    return trends.forecast_label_probabilities(load_history_days(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag city-days whose temperature is an outlier relative to cities within 50 km."""
    temperatures_df = aggregate_daily_temperatures(
        load(spark, data_dir, WEATHER_HISTORY)
    )
    return spatial.compare_with_neighbours(
        temperatures_df, load(spark, data_dir, LOCATIONS)
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rainy city-days that are adjacent in space or time into weather systems."""
    return spatial.find_weather_systems(
        load_history_days(spark, data_dir), load(spark, data_dir, LOCATIONS)
    )
