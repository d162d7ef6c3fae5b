"""Build and validate the fact table, whose grain is one row per city, date and app category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    global_aggregate,
)
from weathermart.operators.picking import first_per_key
from weathermart.schemas import DAY_KEY, FACT_COLUMNS, FACT_KEY
from weathermart.sources.sizing import never_broadcast

_WEATHER_COLUMNS = ("weather_label", "avg_temp_c", "total_precip_mm")
_FACT_DAY_COLUMNS = (*DAY_KEY, *_WEATHER_COLUMNS)


def build_facts(days: DataFrame, categories: DataFrame) -> DataFrame:
    """Build facts by cross joining daily weather with category metrics, range-partitioned by date and city."""
    return fan_out_join(
        days.select(*_FACT_DAY_COLUMNS), categories, ["date", "city"]
    ).select(*FACT_COLUMNS)


def deduplicate_days(days: DataFrame) -> DataFrame:
    """Return one row of fact weather columns per non-null city and date, breaking ties by the weather values."""
    valid_days = days.select(*_FACT_DAY_COLUMNS).dropna(subset=list(DAY_KEY))
    return first_per_key(valid_days, DAY_KEY, [F.struct(*_WEATHER_COLUMNS)])


def find_days_without_facts(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the days that have no facts. A day with a fact in any category counts as processed."""
    return days.join(
        never_broadcast(facts.select(*DAY_KEY).distinct()), list(DAY_KEY), "left_anti"
    )


def build_missing_facts(
    facts: DataFrame, categories: DataFrame, order_col: str
) -> DataFrame:
    """Build facts for the categories missing from stored days, copying the weather from each day's first fact."""
    days = first_per_key(
        facts.select(order_col, *_FACT_DAY_COLUMNS), DAY_KEY, [order_col]
    )
    return build_facts(days, categories).join(
        facts.select(*FACT_KEY).distinct(), list(FACT_KEY), "left_anti"
    )


def build_facts_as_of_export(
    days: DataFrame, categories: DataFrame, exports: DataFrame
) -> DataFrame:
    """Build facts by joining each day to the categories of the latest export on or before that day.

    ``categories`` must have an ``export_id``. The as-of join is an equi-join against a calendar that maps each date
    to its effective export. The calendar ends at the last export, and later days are clamped to that date.
    """
    # The unpartitioned window processes only one row per export date.
    next_date = F.lead("export_date").over(Window.orderBy("export_date"))
    calendar = (
        exports.groupBy(F.col("exported_at").cast("date").alias("export_date"))
        .agg(
            F.max_by("export_id", F.struct("exported_at", "export_id")).alias(
                "export_id"
            )
        )
        .withColumn(
            "in_force_until", F.coalesce(F.date_sub(next_date, 1), "export_date")
        )
        .select(
            "export_id",
            F.explode(F.sequence("export_date", "in_force_until")).alias("as_of"),
        )
    )
    as_of = F.least(
        F.col("date"), global_aggregate(exports, F.max("exported_at").cast("date"))
    )
    days_with_export = days.select(*_FACT_DAY_COLUMNS, as_of.alias("as_of")).join(
        broadcast_if_small(calendar), "as_of"
    )
    return fan_out_join(
        days_with_export, categories, ["date", "city"], on=["export_id"]
    ).select(*FACT_COLUMNS, "export_id")


def find_stale_fact_days(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Return the days whose current weather differs from that of their facts, with a count of stale facts for each.

    Facts snapshot the daily weather when they are built, so they miss late-arriving or corrected hours.
    """
    snapshots = (
        facts.groupBy(*_FACT_DAY_COLUMNS)
        .count()
        .select(*DAY_KEY, F.struct(*_WEATHER_COLUMNS).alias("recorded"), "count")
    )
    stale_count = F.when(
        ~F.struct(*_WEATHER_COLUMNS).eqNullSafe(F.col("recorded")), F.col("count")
    )
    return (
        days.join(never_broadcast(snapshots), list(DAY_KEY))
        .groupBy(*_FACT_DAY_COLUMNS)
        .agg(F.sum("count").alias("facts"), F.sum(stale_count).alias("outdated_facts"))
        .filter(F.col("outdated_facts") > 0)
    )


def restated_facts(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Return the stale facts updated with the current weather, keeping the previous label in ``old_weather_label``."""
    updates = find_stale_fact_days(facts, days).select(
        *DAY_KEY, *(F.col(name).alias(f"new_{name}") for name in _WEATHER_COLUMNS)
    )
    new_weather = {name: F.col(f"new_{name}") for name in _WEATHER_COLUMNS}
    return (
        facts.join(broadcast_if_small(updates), list(DAY_KEY))
        .filter(
            ~F.struct(*_WEATHER_COLUMNS).eqNullSafe(F.struct(*new_weather.values()))
        )
        .withColumns({"old_weather_label": F.col("weather_label"), **new_weather})
        .select(*facts.columns, "old_weather_label")
    )


def fact_rejection_reason() -> Column:
    """Return the reason a fact fails row-level validation, or null if it passes."""
    return F.when(F.col("category").isNull(), "null_category").when(
        F.col("install_index") < 0, "negative_index"
    )


def validate_facts(facts: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every fact, along with ``kept_id``, the id of the first valid fact with the same key.

    Only the few duplicate keys are joined back, which normally avoids shuffling the wide fact rows.
    """
    id_if_valid = F.when(fact_rejection_reason().isNull(), F.col("id"))
    duplicate_keys = (
        facts.filter(F.col("category").isNotNull())
        .groupBy(*FACT_KEY)
        .agg(F.min(id_if_valid).alias("kept_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    dedup_status = F.when(F.col("id") == F.col("kept_id"), "kept").otherwise(
        "duplicate"
    )
    return (
        facts.join(broadcast_if_small(duplicate_keys), list(FACT_KEY), "left")
        .withColumn("kept_id", F.coalesce("kept_id", id_if_valid))
        .withColumn("verdict", F.coalesce(fact_rejection_reason(), dedup_status))
    )


def get_valid_facts(facts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key, install index and ``extra_cols`` of the first valid fact per key.

    A valid fact has a category and a non-negative install index.
    """
    valid_facts = facts.filter(
        F.col("category").isNotNull() & (F.col("install_index") >= 0)
    )
    return first_per_key(
        valid_facts.select("id", *FACT_KEY, "install_index", *extra_cols),
        FACT_KEY,
        ["id"],
    ).drop("id")
