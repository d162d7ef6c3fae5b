"""Pipeline stages that load data from one layer into the next. Every stage is safe to rerun."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weathermart.operators.apps import compute_category_index, build_staged_apps
from weathermart.operators.days import aggregate_daily_weather
from weathermart.operators.facts import (
    build_facts,
    find_days_without_facts,
    deduplicate_days,
)
from weathermart.operators.joins import bloom_prefilter
from weathermart.operators.listings import deduplicate_listings, cast_listings
from weathermart.operators.mart import compute_insights
from weathermart.operators.overlaps import unseen_hours
from weathermart.operators.payloads import (
    parse_payloads,
    get_payload_days,
    get_rejected_payloads,
)
from weathermart.operators.quality import fact_checks
from weathermart.schemas import DAY_KEY
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.exports import read_export
from weathermart.sources.scratch import cached, materialize
from weathermart.sources.sizing import never_broadcast, limit_task_size
from weathermart.sources.tables import IncrementalBatch, Table

log = logging.getLogger(__name__)


class CityDays:
    """A set of (city, date) keys for pruning reads of a table with dates. Only the dates are collected to the driver."""

    def __init__(self, keys: DataFrame) -> None:
        observation = Observation()
        self._keys = materialize(
            keys.select(*DAY_KEY).observe(
                observation, F.collect_set("date").alias("dates")
            )
        )
        self.dates = frozenset(observation.get["dates"])

    def rows_around(self, table: Table) -> DataFrame:
        """Read matching rows through a Bloom filter, without a shuffle. May include other cities on the same dates."""
        return bloom_prefilter(table.read(self.dates), self._keys)

    def rows_of(self, table: Table) -> DataFrame:
        """Read exactly the rows that match these keys."""
        return self.own(self.rows_around(table))

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these keys with a semi-join."""
        return rows.join(never_broadcast(self._keys), list(DAY_KEY), "left_semi")


def ingest_payloads(payloads: DataFrame, hours: Table, rejects_table: Table) -> int:
    """Insert hours missing from the table and quarantine invalid payloads. Return the number of hours inserted."""
    with limit_task_size(payloads.sparkSession), cached(
        parse_payloads(payloads)
    ) as parsed:
        received_count, rejected_count = parsed.agg(
            F.count("*"), F.count("reason")
        ).first()
        if rejected_count:
            log.info("Setting aside %d of %d payloads", rejected_count, received_count)
            rejects_table.insert_missing(get_rejected_payloads(parsed))
        if rejected_count == received_count:
            return 0
        existing_hours = (
            hours.read()
            if hours.is_empty
            else CityDays(get_payload_days(parsed)).rows_around(hours)
        )
        return hours.append(hours.by_date(unseen_hours(parsed, existing_hours)))


def seed_catalogue(
    export_paths: Iterable[str], listings: Table, settings: Settings = DEFAULTS
) -> int:
    """Seed an empty catalogue from the first export that contains an app. Return the number of apps seeded."""
    if not listings.is_empty:
        return 0
    for path in export_paths:
        unique_listings = deduplicate_listings(
            cast_listings(read_export(listings.spark, path), settings)
        )
        if seeded_count := listings.seed(unique_listings):
            return seeded_count
    return 0


def stage_days(
    hours: IncrementalBatch, days: Table, settings: Settings = DEFAULTS
) -> int:
    """Aggregate hours into city-days and insert those not yet staged. Return the number inserted."""
    return days.insert_missing(
        aggregate_daily_weather(hours.rows, settings), hours.dates, hours.bookmarks
    )


def stage_catalogue(
    listings: DataFrame, apps: Table, settings: Settings = DEFAULTS
) -> int:
    """Populate an empty staging table with one cleaned row per app. Return the number of rows inserted."""
    return (
        apps.insert_missing(build_staged_apps(listings, settings))
        if apps.is_empty
        else 0
    )


def extend_facts(days: IncrementalBatch, apps: DataFrame, facts: Table) -> int:
    """Append facts for the days that have none, and return the number of facts appended.

    Key constraints are enforced on the days and categories, which avoids sorting or joining their much larger cross product.
    """
    pending_days = find_days_without_facts(
        deduplicate_days(days.rows), facts.read(days.dates)
    )
    categories = compute_category_index(apps).dropna(subset=["category"])
    return facts.append(build_facts(pending_days, categories), days.bookmarks)


def refresh_mart(
    facts: DataFrame,
    mart: Table,
    settings: Settings = DEFAULTS,
    **extra_columns: Column,
) -> int:
    """Upsert the insights computed from ``facts``, adding any ``extra_columns``. Other mart rows are unchanged."""
    return mart.upsert(compute_insights(facts, settings).withColumns(extra_columns))


def publish_mart(
    facts: DataFrame,
    mart: Table,
    check_log: Table,
    settings: Settings = DEFAULTS,
    **extra_columns: Column,
) -> bool:
    """Record all five quality checks on the facts and refresh the mart only if they pass. Return whether they passed."""
    passed = record_checks(
        fact_checks(facts, settings).withColumns(extra_columns), check_log
    )
    if passed:
        refresh_mart(facts, mart, settings, **extra_columns)
    return passed


def record_checks(results: DataFrame, check_log: Table) -> bool:
    """Append the five quality check results to the check log, and return whether all passed."""
    observation = Observation()
    failures = F.collect_list(
        F.when(~F.col("passed"), F.concat_ws(": ", "check_name", "detail"))
    ).alias("failures")
    check_log.append(results.observe(observation, failures))
    if observation.get["failures"]:
        log.warning(
            "The mart stays as it is, because checks failed: %s",
            "; ".join(observation.get["failures"]),
        )
    return not observation.get["failures"]
