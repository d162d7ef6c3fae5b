"""Completeness and freshness of each city's weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.clock import HOURS_PER_DAY
from weathermart.operators.hours import compute_hour_coverage
from weathermart.operators.joins import global_aggregate
from weathermart.schemas import DAY_KEY
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize


def plan_backfill_windows(
    locations: DataFrame, hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return date ranges to backfill, covering each incomplete date of each configured city exactly once.

    Completeness is checked over the hourly table's full date range. No window is longer than a regular fetch.
    """
    coverage = materialize(compute_hour_coverage(hours).drop("rows"))
    expected_days = (
        locations.groupBy(F.col("name").alias("city"))
        .agg(F.min("location_id").alias("location_id"))
        .withColumn(
            "period",
            global_aggregate(
                coverage, F.min("date").alias("first"), F.max("date").alias("last")
            ),
        )
        .select(
            "city",
            "location_id",
            F.explode(F.sequence("period.first", "period.last")).alias("date"),
        )
    )
    incomplete_days = (
        expected_days.join(coverage, list(DAY_KEY), "left")
        .withColumn(
            "missing_hours", HOURS_PER_DAY - F.zeroifnull(F.bit_count("present"))
        )
        .filter(F.col("missing_hours") > 0)
    )
    city_window = Window.partitionBy("city").orderBy("date")
    is_gap_start = ~F.lag("date").over(city_window).eqNullSafe(F.date_sub("date", 1))
    window_index = F.floor(
        F.datediff("date", "gap_start") / (settings.lookback_days + 1)
    )
    return (
        incomplete_days.withColumn(
            "gap_start", F.max(F.when(is_gap_start, F.col("date"))).over(city_window)
        )
        .groupBy("city", "location_id", "gap_start", window_index)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("missing_hours").alias("missing_hours"),
        )
        .select("city", "start_date", "end_date", "location_id", "missing_hours")
    )


def compute_feed_freshness(
    locations: DataFrame, hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each configured or stored city's lag behind the freshest feed and its count of late-arriving rows.

    A lagging feed is ``behind`` if the next regular fetch's lookback window covers the lag, and ``stale`` otherwise.
    """
    site_counts = locations.groupBy(F.col("name").alias("city")).agg(
        F.count("*").alias("sites")
    )
    feed_stats = materialize(
        hours.groupBy("city").agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.col("ingested_at").cast("date") > F.col("date")).alias(
                "late_rows"
            ),
            F.max("date").alias("last_date"),
        )
    )
    days_behind = F.col("days_behind")
    state = (
        F.when(F.col("sites") == 0, "unconfigured")
        .when(F.col("stored_rows") == 0, "never_loaded")
        .when(days_behind == 0, "current")
        .when(days_behind <= settings.lookback_days, "behind")
        .otherwise("stale")
    )
    return (
        site_counts.join(feed_stats, "city", "full")
        .fillna(0, ["sites", "stored_rows", "late_rows"])
        .withColumn(
            "days_behind",
            F.datediff(global_aggregate(feed_stats, F.max("last_date")), "last_date"),
        )
        .withColumn("feed_state", state)
    )


def compute_fetch_health(locations: DataFrame, parsed_payloads: DataFrame) -> DataFrame:
    """Return each location's payload counts by outcome, latest outcome and latest valid, non-empty fetch time."""
    is_rejected = F.col("reason").isNotNull()
    has_hours = ~is_rejected & (F.zeroifnull(F.array_size("times")) > 0)
    counts = {
        "loaded_payloads": F.count_if(has_hours),
        "empty_payloads": F.count_if(~is_rejected & ~has_hours),
        "rejected_payloads": F.count_if(is_rejected),
    }
    outcome = F.coalesce("reason", F.when(has_hours, "loaded").otherwise("empty"))
    fetch_stats = parsed_payloads.groupBy("location_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(F.when(has_hours, F.col("fetched_at"))).alias("last_loaded_at"),
        F.max_by(outcome, F.struct("fetched_at", "payload_id")).alias("last_outcome"),
    )
    return (
        locations.select("location_id", F.col("name").alias("city"))
        .join(fetch_stats, "location_id", "left")
        .fillna({**dict.fromkeys(counts, 0), "last_outcome": "never_fetched"})
    )
