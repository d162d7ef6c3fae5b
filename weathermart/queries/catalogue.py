"""Queries that load CSV exports into the staged app catalogue and compute category metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.operators import apps, listings
from weathermart.plans.stages import seed_catalogue, stage_catalogue
from weathermart.plans.upkeep import merge_exports
from weathermart.queries._inputs import (
    load_export_fields,
    restore_export_files,
    load_history_apps,
    new_warehouse,
)
from weathermart.schemas import (
    APP_COLUMNS,
    APP_HISTORY,
    EXPORTS,
    LISTING_COLUMNS,
    RAW_APPS,
    STAGED_APPS,
    TableSpec,
)
from weathermart.sources.dataset import load

log = logging.getLogger(__name__)

LISTING_VERSIONS = TableSpec(
    "listing_versions",
    {
        "app": "string",
        "version_no": "int",
        "category": "string",
        "rating": "double",
        "installs": "bigint",
        "type": "string",
        "price": "double",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    key=("app", "version_no"),
)


def type_catalogue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export's records using its own header and cast the fields to their column types."""
    return listings.cast_listings(load_export_fields(spark, data_dir))


def catalogue_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric values in each export that are lost or altered by casting."""
    return listings.count_parse_outcomes(load_export_fields(spark, data_dir))


def seed_app_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the raw app table from the oldest CSV export containing apps, keeping the first record per app name."""
    raw_table = new_warehouse(spark).table(RAW_APPS)
    log.info(
        "Seeded %d apps",
        seed_catalogue(restore_export_files(spark, data_dir), raw_table),
    )
    return raw_table.read().select(*LISTING_COLUMNS)


def stage_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per app to the staging table."""
    staging_table = new_warehouse(spark).table(STAGED_APPS)
    stage_catalogue(load(spark, data_dir, APP_HISTORY), staging_table)
    return staging_table.read().select(*APP_COLUMNS)


def merge_catalogue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the staged catalogue. ``export_id`` identifies the export that last wrote each row."""
    staging_table = new_warehouse(spark).table(STAGED_APPS.variant(export_id="bigint"))
    staging_table.seed(
        load_history_apps(spark, data_dir).withColumn("export_id", F.lit(None))
    )
    merge_exports(
        type_catalogue_records(spark, data_dir),
        load(spark, data_dir, EXPORTS),
        staging_table,
    )
    return staging_table.read().select(*APP_COLUMNS, "export_id")


def catalogue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each app listing, with a validity period per version."""
    history_table = new_warehouse(spark).table(LISTING_VERSIONS)
    history_table.replace(
        listings.build_listing_history(
            type_catalogue_records(spark, data_dir), load(spark, data_dir, EXPORTS)
        )
    )
    return history_table.read()


def category_install_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's rating, installs and install index relative to the whole catalogue."""
    return apps.compute_category_index(load_history_apps(spark, data_dir))


def genre_install_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the install index by genre. An app can belong to multiple genres."""
    return apps.compute_genre_index(load(spark, data_dir, APP_HISTORY))


def free_paid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare free and paid apps within each category."""
    return apps.compute_pricing_profile(load_history_apps(spark, data_dir))


def top_apps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten apps per category, with their share of the category's installs."""
    return apps.get_top_apps(load_history_apps(spark, data_dir))


def app_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate apps whose names differ only in case or whitespace."""
    return apps.find_name_variants(load_history_apps(spark, data_dir))
