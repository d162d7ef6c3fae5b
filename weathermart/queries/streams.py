"""Queries that run the streaming jobs by replaying stored tables in their original arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.queries._inputs import restore_export_files, new_warehouse
from weathermart.schemas import (
    DAY_COLUMNS,
    FACT_HISTORY,
    WEATHER_HISTORY,
    HOUR_KEY,
    INSIGHT_COLUMNS,
    MART,
    MEASURES,
    PAYLOADS,
    RAW_WEATHER,
    RUN_HISTORY,
    STAGED_WEATHER,
)
from weathermart.sources.dataset import load
from weathermart.streaming import facts, payloads, runs, weather
from weathermart.streaming.replay import assign_range_buckets, replay, replay_payloads


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end refresh on each day's payloads as they arrive and return the final mart."""
    warehouse = new_warehouse(spark)
    exports = restore_export_files(spark, data_dir)
    payloads_df = load(spark, data_dir, PAYLOADS)
    fetch_date = F.col("fetched_at").cast("date")
    replay_payloads(
        payloads_df,
        fetch_date,
        lambda stream: payloads.build_warehouse_writer(stream, warehouse, exports),
    )
    return warehouse.read(MART).select(*INSIGHT_COLUMNS)


def stream_ingest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream overlapping payloads into the hourly table, keeping the first record for each hour."""
    warehouse = new_warehouse(spark)
    payloads_df = load(spark, data_dir, PAYLOADS)
    replay_payloads(
        payloads_df,
        assign_range_buckets(payloads_df, "fetched_at"),
        lambda stream: payloads.build_hourly_weather_writer(stream, warehouse),
    )
    return warehouse.read(RAW_WEATHER).select("payload_id", "pos", *HOUR_KEY, *MEASURES)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the staged daily weather from a stream of hourly rows, accepting data up to a week late."""
    warehouse = new_warehouse(spark)
    hourly_df = load(spark, data_dir, WEATHER_HISTORY)
    replay(
        hourly_df,
        assign_range_buckets(hourly_df, "ingested_at"),
        lambda stream: weather.build_daily_weather_writer(stream, warehouse),
    )
    return warehouse.read(STAGED_WEATHER).select(*DAY_COLUMNS, "hourly_rows")


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's precipitation episodes from a stream of hourly rows."""
    warehouse = new_warehouse(spark)
    hourly_df = _load_precipitation(spark, data_dir)
    replay(
        hourly_df,
        assign_range_buckets(hourly_df, "ingested_at"),
        lambda stream: weather.build_rain_episodes_writer(stream, warehouse),
    )
    return warehouse.read(weather.RAIN_EPISODES)


def stream_rainy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sliding 24-hour windows in which a city exceeds the rain threshold, from a stream of hourly rows."""
    warehouse = new_warehouse(spark)
    hourly_df = _load_precipitation(spark, data_dir)
    replay(
        hourly_df,
        assign_range_buckets(hourly_df, "ingested_at"),
        lambda stream: weather.build_rainy_windows_writer(stream, warehouse),
    )
    return warehouse.read(weather.RAINY_WINDOWS)


def stream_insights_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart from a stream of facts, filtering out invalid rows instead of failing."""
    warehouse = new_warehouse(spark)
    facts_df = load(spark, data_dir, FACT_HISTORY)
    replay(
        facts_df,
        assign_range_buckets(facts_df, "created_at"),
        lambda stream: facts.build_mart_writer(stream, warehouse),
    )
    return warehouse.read(MART).select(*INSIGHT_COLUMNS)


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return the runs that stopped logging without completing or failing."""
    warehouse = new_warehouse(spark)
    audit_log_df = load(spark, data_dir, RUN_HISTORY)
    replay(
        audit_log_df,
        assign_range_buckets(audit_log_df, "id"),
        lambda stream: runs.build_stalled_runs_writer(stream, warehouse),
    )
    return warehouse.read(runs.STALLED_RUNS)


def _load_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, WEATHER_HISTORY).select(
        *HOUR_KEY, "precipitation_mm", "ingested_at"
    )
