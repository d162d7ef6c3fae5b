"""Queries that run data quality checks on stored tables and quarantine failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.operators import quality
from weathermart.operators.facts import find_stale_fact_days
from weathermart.operators.hours import find_stuck_readings
from weathermart.operators.listings import count_record_shapes
from weathermart.plans import screening
from weathermart.queries._inputs import (
    load_archived_days,
    load_history_apps,
    new_warehouse,
)
from weathermart.schemas import (
    APP_HISTORY,
    EXPORT_RECORDS,
    EXPORTS,
    FACT_HISTORY,
    FACT_KEY,
    WEATHER_HISTORY,
    LISTING_COLUMNS,
    LOCATIONS,
    MEASURES,
    PAYLOADS,
)
from weathermart.sources.dataset import load


def check_fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart's five quality gate checks on the entire fact archive."""
    return quality.fact_checks(load(spark, data_dir, FACT_HISTORY))


def check_raw_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate per column and load in the two raw tables."""
    weather_rates_df, app_rates_df = (
        quality.null_rates(load(spark, data_dir, spec), columns).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec, columns in [
            (WEATHER_HISTORY, ["hour", *MEASURES]),
            (APP_HISTORY, list(LISTING_COLUMNS)),
        ]
    )
    return weather_rates_df.unionByName(app_rates_df)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each layer's orphaned rows, which have no match in the upstream layer or configuration."""
    return quality.layer_links(
        locations=load(spark, data_dir, LOCATIONS),
        payloads=load(spark, data_dir, PAYLOADS),
        hours=load(spark, data_dir, WEATHER_HISTORY),
        apps=load_history_apps(spark, data_dir),
        facts=load(spark, data_dir, FACT_HISTORY),
    )


def check_weather_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days with out-of-range temperature or precipitation and copy their hourly rows to quarantine."""
    quarantine_table = new_warehouse(spark).table(
        WEATHER_HISTORY.variant("quarantined_hours")
    )
    return screening.quarantine_implausible_days(
        load(spark, data_dir, WEATHER_HISTORY), quarantine_table
    )


def gate_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality checks on each daily fact load, and accept or quarantine the entire load."""
    warehouse = new_warehouse(spark)
    accepted_table = warehouse.table(FACT_HISTORY.variant("accepted_facts"))
    quarantine_table = warehouse.table(FACT_HISTORY.variant("quarantined_loads"))
    return screening.validate_and_route_loads(
        load(spark, data_dir, FACT_HISTORY), accepted_table, quarantine_table
    )


def repair_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid, deduplicated facts and quarantined facts, and return each row's verdict."""
    warehouse = new_warehouse(spark)
    valid_table = warehouse.table(FACT_HISTORY.variant("repaired_facts"))
    quarantine_table = warehouse.table(
        FACT_HISTORY.variant("quarantined_facts", verdict="string", kept_id="bigint")
    )
    screening.repair_facts(
        load(spark, data_dir, FACT_HISTORY), valid_table, quarantine_table
    )
    valid_df = valid_table.read().withColumns(
        {"verdict": F.lit("kept"), "kept_id": F.col("id")}
    )
    return valid_df.unionByName(quarantine_table.read()).select(
        "id", *FACT_KEY, "verdict", "kept_id"
    )


def check_stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive dates on which a city reported the same temperature all day."""
    return find_stuck_readings(load(spark, data_dir, WEATHER_HISTORY))


def check_export_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each export whose field count does not match the header."""
    return count_record_shapes(
        load(spark, data_dir, EXPORT_RECORDS), load(spark, data_dir, EXPORTS)
    )


def check_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days whose stored facts differ from the weather recomputed from the hourly history."""
    return find_stale_fact_days(
        load(spark, data_dir, FACT_HISTORY), load_archived_days(spark, data_dir)
    )
