"""Queries that build the fact table and the insights mart."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.functions.clock import timestamp_literal
from weathermart.operators.apps import compute_category_index, clean_apps
from weathermart.operators.facts import build_facts_as_of_export
from weathermart.operators.listings import deduplicate_listings, cast_listings
from weathermart.operators.mart import compute_insights
from weathermart.plans.stages import extend_facts, publish_mart, refresh_mart
from weathermart.plans.upkeep import backfill_categories, restate_facts
from weathermart.queries._inputs import (
    load_archived_days,
    load_export_fields,
    load_history_apps,
    load_history_days,
    new_warehouse,
)
from weathermart.schemas import (
    CHECK_LOG,
    DAY_KEY,
    EXPORTS,
    FACT_COLUMNS,
    FACT_HISTORY,
    FACT_KEY,
    FACTS,
    INSIGHT_COLUMNS,
    MART,
    TableSpec,
)
from weathermart.settings import DEFAULTS
from weathermart.sources.dataset import load
from weathermart.sources.tables import IncrementalBatch

log = logging.getLogger(__name__)

# Default ``created_at`` cutoff for splitting the archive in queries that refresh the mart twice.
DEFAULT_CUTOFF = datetime(2024, 1, 1)


def build_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert facts for missing city-days into a copy of the fact archive and return the new rows."""
    fact_table = new_warehouse(spark).table(FACTS)
    fact_table.seed(load(spark, data_dir, FACT_HISTORY))
    seed_version = fact_table.version
    log.info(
        "Added %d facts",
        extend_facts(
            IncrementalBatch(load_history_days(spark, data_dir)),
            load_history_apps(spark, data_dir),
            fact_table,
        ),
    )
    return fact_table.read(after=seed_version).select(*FACT_COLUMNS)


def backfill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day's missing categories in a copy of the fact archive and return the new rows."""
    fact_table = new_warehouse(spark).table(FACTS.variant(id="bigint"))
    fact_table.seed(load(spark, data_dir, FACT_HISTORY))
    seed_version = fact_table.version
    log.info(
        "Added %d facts",
        backfill_categories(load_history_apps(spark, data_dir), fact_table, order="id"),
    )
    return fact_table.read(after=seed_version).select(*FACT_COLUMNS)


def restate_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the weather in a copy of the fact archive from the hourly history and return the updated rows."""
    fact_table = new_warehouse(spark).table(FACT_HISTORY)
    fact_table.seed(load(spark, data_dir, FACT_HISTORY))
    changes_df = restate_facts(load_archived_days(spark, data_dir), fact_table)
    return changes_df.select(
        "id",
        *FACT_KEY,
        "weather_label",
        "avg_temp_c",
        "total_precip_mm",
        "old_weather_label",
    )


def facts_as_of_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a point-in-time fact table using the categories from the export in effect on each date."""
    listings_df = cast_listings(load_export_fields(spark, data_dir)).drop(
        "content_rating", "genres"
    )
    categories_df = compute_category_index(
        clean_apps(deduplicate_listings(listings_df)), by=["export_id"]
    )
    rebuilt_df = build_facts_as_of_export(
        load_history_days(spark, data_dir),
        categories_df,
        load(spark, data_dir, EXPORTS),
    )
    fact_table = new_warehouse(spark).table(FACTS.variant(export_id="bigint"))
    fact_table.replace(rebuilt_df)
    return fact_table.read().select(*FACT_COLUMNS, "export_id")


def build_insights_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact archive by weather label and category, and write the result to the mart."""
    mart_table = new_warehouse(spark).table(MART)
    refresh_mart(load(spark, data_dir, FACT_HISTORY), mart_table)
    return mart_table.read().select(*INSIGHT_COLUMNS)


def tracked_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart and its baseline from the tracked categories only."""
    return compute_insights(
        load(spark, data_dir, FACT_HISTORY).filter(
            F.col("category").isin(*DEFAULTS.tracked_categories)
        )
    )


def upsert_insights_mart(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the mart from facts created before the cutoff, then upsert insights computed from the later facts."""
    facts_df = load(spark, data_dir, FACT_HISTORY)
    mart_table = new_warehouse(spark).table(MART.variant(refresh_no="int"))
    for refresh_no, period_filter in enumerate(
        [_created_before(cutoff), ~_created_before(cutoff)], start=1
    ):
        refresh_mart(
            facts_df.filter(period_filter), mart_table, refresh_no=F.lit(refresh_no)
        )
    return mart_table.read().select(*INSIGHT_COLUMNS, "refresh_no")


def publish_mart_gated(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Try to publish the mart as of the cutoff, then from all facts. A failed check leaves the mart unchanged."""
    facts_df = load(spark, data_dir, FACT_HISTORY)
    warehouse = new_warehouse(spark)
    mart_table = warehouse.table(MART.variant(attempt="int"))
    check_log_table = warehouse.table(CHECK_LOG.variant(attempt="int"))
    for attempt, snapshot_df in enumerate(
        [facts_df.filter(_created_before(cutoff)), facts_df], start=1
    ):
        published = publish_mart(
            snapshot_df, mart_table, check_log_table, attempt=F.lit(attempt)
        )
        log.info("Attempt %d %s", attempt, "succeeded" if published else "failed")
    return mart_table.read().select(*INSIGHT_COLUMNS, "attempt")


def enforce_table_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the pre-cutoff facts and then all facts, uncleaned, to three keyed tables and return their union.

    The write operations drop null keys and deduplicate by key. ``days`` and ``facts`` keep the first row per key;
    ``facts_upsert`` keeps the last.
    """
    column_types = {
        name: FACT_HISTORY.columns[name]
        for name in ("id", *FACT_KEY, "weather_label", "install_index")
    }
    table_keys = {"days": DAY_KEY, "facts": FACT_KEY, "facts_upsert": FACT_KEY}
    warehouse = new_warehouse(spark)
    archive_df = load(spark, data_dir, FACT_HISTORY)
    tables = [
        warehouse.table(
            TableSpec(name, column_types | {"batch_no": "int"}, key, "date")
        )
        for name, key in table_keys.items()
    ]
    day_table, fact_table, upsert_table = tables
    for batch_no, source_df in enumerate(
        [archive_df.filter(_created_before(cutoff)), archive_df], start=1
    ):
        batch_df = source_df.select(*column_types, F.lit(batch_no).alias("batch_no"))
        days_df = batch_df.withColumns(
            {
                name: F.lit(None).cast(column_types[name])
                for name in ("category", "install_index")
            }
        )
        written_counts = (
            day_table.insert_missing(days_df, order=["id"]),
            fact_table.insert_missing(batch_df, order=["id"]),
            upsert_table.upsert(batch_df, order=[F.desc("id")]),
        )
        log.info(
            "Batch %d stored %d days, %d facts and %d upserts",
            batch_no,
            *written_counts,
        )
    table_dfs = (
        table.read().select(F.lit(table.spec.name).alias("target"), "*")
        for table in tables
    )
    return reduce(DataFrame.unionByName, table_dfs)


def _created_before(cutoff: datetime) -> Column:
    return F.col("created_at") < timestamp_literal(cutoff)
