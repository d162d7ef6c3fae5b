"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.operators.apps import build_staged_apps
from weathermart.operators.days import aggregate_daily_weather
from weathermart.operators.joins import global_aggregate
from weathermart.operators.listings import parse_csv_records
from weathermart.schemas import (
    APP_HISTORY,
    EXPORT_RECORDS,
    EXPORTS,
    FACT_HISTORY,
    WEATHER_HISTORY,
    PAYLOADS,
)
from weathermart.sources.dataset import load, ensure_min_partitions
from weathermart.sources.exports import write_exports
from weathermart.sources.landing import land_payloads, read_payloads
from weathermart.sources.scratch import scratch_path
from weathermart.sources.tables import Warehouse

log = logging.getLogger(__name__)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    log.info("Writing tables to %s", warehouse.root)
    return warehouse


def load_history_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly weather history and aggregate it into labelled city-days."""
    return aggregate_daily_weather(load(spark, data_dir, WEATHER_HISTORY))


def load_archived_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical city-days up to and including the latest date in the fact archive."""
    max_fact_date = global_aggregate(load(spark, data_dir, FACT_HISTORY), F.max("date"))
    return aggregate_daily_weather(
        load(spark, data_dir, WEATHER_HISTORY).filter(F.col("date") <= max_fact_date)
    )


def load_history_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored catalogue as one cleaned row per app."""
    return build_staged_apps(load(spark, data_dir, APP_HISTORY))


def load_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived export records and parse them into the catalogue's string columns."""
    return parse_csv_records(
        ensure_min_partitions(load(spark, data_dir, EXPORT_RECORDS)),
        load(spark, data_dir, EXPORTS),
    )


def restore_export_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the archived exports as CSV files and return their paths, oldest first."""
    exports = load(spark, data_dir, EXPORTS)
    records = load(spark, data_dir, EXPORT_RECORDS)
    return write_exports(exports, records, scratch_path(spark, "exports"))


def load_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived payloads to a landing directory as JSON and read them back."""
    return read_payloads(
        spark,
        land_payloads(load(spark, data_dir, PAYLOADS), scratch_path(spark, "landing")),
    )
