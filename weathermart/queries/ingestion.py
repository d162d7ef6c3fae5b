"""Queries that ingest weather service responses into the hourly table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.operators import coverage, hours, overlaps, payloads
from weathermart.operators.joins import fan_out_join
from weathermart.plans.fetch import fetch_recent_weather, fetch_weather
from weathermart.plans.stages import ingest_payloads
from weathermart.plans.upkeep import correct_hours
from weathermart.queries._inputs import load_landed_payloads, new_warehouse
from weathermart.schemas import (
    HOUR_COLUMNS,
    WEATHER_HISTORY,
    HOUR_KEY,
    LOCATIONS,
    MEASURES,
    PAYLOADS,
    REJECTED_PAYLOADS,
    TableSpec,
)
from weathermart.sources.dataset import load
from weathermart.sources.scratch import scratch_path
from weathermart.sources.service import PUBLIC_ENDPOINT, http_service, recorded_service

log = logging.getLogger(__name__)

ENDPOINT_SETTING = "spark.weathermart.endpoint"
_HISTORY_COPY = TableSpec("raw_weather", HOUR_COLUMNS, HOUR_KEY, "date")
_FETCH_REPORT_COLUMNS = (
    "run_date",
    "location_id",
    "city",
    "start_date",
    "end_date",
    "payload_id",
    "outcome",
    "body_chars",
)


def fetch_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the last eight days for each location over HTTP, land the responses and return each request's outcome.

    Set ``spark.weathermart.endpoint`` in the session config to override the public endpoint.
    """
    service = http_service(spark.conf.get(ENDPOINT_SETTING, PUBLIC_ENDPOINT))
    fetch_result = fetch_recent_weather(
        load(spark, data_dir, LOCATIONS), service, scratch_path(spark, "landing")
    )
    return fetch_result.outcomes.select(*_FETCH_REPORT_COLUMNS)


def fetch_weather_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch for each location and recorded run date, using recorded responses instead of the live service."""
    recorded_df = load(spark, data_dir, PAYLOADS)
    run_dates_df = recorded_df.select(
        F.col("fetched_at").cast("date").alias("run_date")
    ).distinct()
    windows_df = payloads.build_lookback_windows(
        fan_out_join(load(spark, data_dir, LOCATIONS), run_dates_df, ["location_id"])
    )
    fetch_result = fetch_weather(
        windows_df, recorded_service(recorded_df), scratch_path(spark, "landing")
    )
    return fetch_result.outcomes.select(*_FETCH_REPORT_COLUMNS)


def flatten_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays in the JSON payloads into typed hourly rows."""
    return payloads.explode_payload_hours(
        payloads.parse_payloads(load(spark, data_dir, PAYLOADS))
    )


def quarantine_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that cannot be loaded, including their bodies, and return each rejection reason."""
    rejected_table = new_warehouse(spark).table(REJECTED_PAYLOADS)
    rejected_table.insert_missing(
        payloads.get_rejected_payloads(
            payloads.parse_payloads(load(spark, data_dir, PAYLOADS))
        )
    )
    return rejected_table.read().select("payload_id", "city", "fetched_at", "reason")


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed payloads into a copy of the hourly history and return the new rows."""
    warehouse = new_warehouse(spark)
    hourly_table = warehouse.table(_HISTORY_COPY)
    hourly_table.seed(load(spark, data_dir, WEATHER_HISTORY))
    seed_version = hourly_table.version
    inserted_count = ingest_payloads(
        load_landed_payloads(spark, data_dir),
        hourly_table,
        warehouse.table(REJECTED_PAYLOADS),
    )
    log.info("Added %d hourly rows", inserted_count)
    return hourly_table.read(after=seed_version).select(*HOUR_COLUMNS)


def merge_corrected_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest fetched values into a deduplicated copy of the hourly history and return the changes."""
    history_df = load(spark, data_dir, WEATHER_HISTORY).filter(
        F.col("hour").isNotNull()
    )
    hourly_table = new_warehouse(spark).table(_HISTORY_COPY)
    hourly_table.seed(hours.deduplicate_hours(history_df))
    _, changes_df = correct_hours(load(spark, data_dir, PAYLOADS), hourly_table)
    return changes_df.select(
        *HOUR_KEY, "action", "payload_id", *MEASURES, "ingested_at"
    )


def dedupe_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the history, keeping the first row per hour and flagging conflicting duplicates."""
    spec = WEATHER_HISTORY.variant(
        "distinct_weather", copies="bigint", conflicting="boolean"
    )
    deduplicated_table = new_warehouse(spark).table(spec)
    deduplicated_table.replace(
        hours.deduplicate_hours(load(spark, data_dir, WEATHER_HISTORY))
    )
    return deduplicated_table.read().select(
        "id", *HOUR_KEY, *MEASURES, "copies", "conflicting"
    )


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each city's temperature across gaps of up to five hours."""
    return hours.interpolate_missing_hours(load(spark, data_dir, WEATHER_HISTORY))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error by lead time."""
    return overlaps.forecast_errors(load(spark, data_dir, PAYLOADS))


def plan_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date ranges needed to backfill gaps in each configured city's history."""
    return coverage.plan_backfill_windows(
        load(spark, data_dir, LOCATIONS), load(spark, data_dir, WEATHER_HISTORY)
    )


def city_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed freshness and the amount of late-arriving data per city."""
    return coverage.compute_feed_freshness(
        load(spark, data_dir, LOCATIONS), load(spark, data_dir, WEATHER_HISTORY)
    )


def site_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of usable responses and the latest fetch outcome per location."""
    parsed_df = payloads.parse_payloads(load(spark, data_dir, PAYLOADS))
    return coverage.compute_fetch_health(load(spark, data_dir, LOCATIONS), parsed_df)
