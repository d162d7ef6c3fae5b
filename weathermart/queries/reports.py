"""Queries for the standard reports and for pipeline health metrics from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathermart.operators import audit, reports
from weathermart.operators.mart import compute_insights
from weathermart.queries._inputs import load_history_days
from weathermart.schemas import FACT_HISTORY, RUN_HISTORY
from weathermart.sources.dataset import load


def report_largest_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 (weather label, category) pairs that deviate most from the baseline."""
    return reports.get_largest_deviations(
        compute_insights(load(spark, data_dir, FACT_HISTORY))
    )


def report_rainy_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest install index on rainy days."""
    return reports.get_top_rainy_categories(
        compute_insights(load(spark, data_dir, FACT_HISTORY))
    )


def report_sunny_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest install index on sunny days."""
    return reports.get_top_sunny_categories(
        compute_insights(load(spark, data_dir, FACT_HISTORY))
    )


def report_insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 strongest insights with their display text."""
    return reports.summarize_insights(
        compute_insights(load(spark, data_dir, FACT_HISTORY))
    )


def report_category_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mart into a matrix of category by weather label."""
    return reports.build_category_heatmap(
        compute_insights(load(spark, data_dir, FACT_HISTORY))
    )


def report_weather_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per city and weather label, with their mean temperature and precipitation."""
    return reports.weather_distribution(load_history_days(spark, data_dir))


def report_daily_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage executions, loaded rows and failures per day."""
    return reports.compute_daily_run_trend(load(spark, data_dir, RUN_HISTORY))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, showing whether it stopped and at which stage."""
    return audit.summarize_runs(load(spark, data_dir, RUN_HISTORY))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's daily duration and throughput in rows per second."""
    return audit.compute_stage_timings(load(spark, data_dir, RUN_HISTORY))


def stage_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stage's streaks of consecutive failures and when it recovered."""
    return audit.find_failure_streaks(load(spark, data_dir, RUN_HISTORY))
