"""Fetch weather data into the landing directory."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.clock import utc_now
from weathermart.operators.coverage import plan_backfill_windows
from weathermart.operators.payloads import (
    build_lookback_windows,
    transport_failure_reason,
    build_weather_requests,
)
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.landing import land_payloads
from weathermart.sources.scratch import materialize
from weathermart.sources.service import WeatherService

LANDED = "landed"


class FetchResult(NamedTuple):
    """The path of the landed delivery, and one row per request with its ``outcome`` and ``body_chars``."""

    delivery: str
    outcomes: DataFrame


def fetch_recent_weather(
    locations: DataFrame,
    service: WeatherService,
    landing_dir: str,
    run_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> FetchResult:
    """Fetch each site's lookback window ending on ``run_date``, which defaults to today (UTC)."""
    dated_locations = locations.withColumn(
        "run_date", F.lit(run_date or utc_now().date())
    )
    return fetch_weather(
        build_lookback_windows(dated_locations, settings),
        service,
        landing_dir,
        settings,
    )


def fetch_missing_weather(
    locations: DataFrame,
    hours: DataFrame,
    service: WeatherService,
    landing_dir: str,
    settings: Settings = DEFAULTS,
) -> FetchResult:
    """Fetch backfill data for the dates on which a configured city's stored ``hours`` are incomplete."""
    windows = (
        plan_backfill_windows(locations, hours, settings)
        .drop("city")
        .join(locations, "location_id")
    )
    return fetch_weather(
        windows.withColumn("run_date", F.lit(utc_now().date())),
        service,
        landing_dir,
        settings,
    )


def fetch_weather(
    windows: DataFrame,
    service: WeatherService,
    landing_dir: str,
    settings: Settings = DEFAULTS,
) -> FetchResult:
    """Request a date range for each site and write the responses to the landing directory as one delivery.

    Failed sites are skipped without blocking the others.
    """
    outcome = F.coalesce(transport_failure_reason(F.col("http_status")), F.lit(LANDED))
    is_successful = F.col("outcome") == LANDED
    responses = materialize(
        service(build_weather_requests(windows, settings))
        .withColumn("outcome", outcome)
        .withColumn(
            "body_chars", F.when(is_successful, F.length("body")).cast("bigint")
        )
    )
    return FetchResult(
        land_payloads(responses.filter(is_successful), landing_dir),
        responses.drop("body"),
    )
