"""Hourly precipitation aggregated across calendar-day boundaries: episodes (session windows) and sliding windows.

Duplicate hours are deduplicated by taking the highest plausible amount. ``get_wet_hours`` and ``build_rain_blocks``
produce partial aggregates of hourly rows, which can be unioned across batches before the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.clock import (
    HOURS_PER_DAY,
    hour_start,
    hours_interval,
    is_valid_hour,
)
from weathermart.functions.decimals import as_double, exact_sum, exact_total, exceeds
from weathermart.settings import DEFAULTS, Settings

EPISODE_GAP_HOURS = 3
WINDOW_HOURS = HOURS_PER_DAY
BLOCK_HOURS = 6

_BLOCK_AMOUNT_COLUMNS = tuple(f"hour_{offset}_mm" for offset in range(BLOCK_HOURS))
WET_HOUR_COLUMNS = {
    "city": "string",
    "starts_at": "timestamp_ntz",
    "amount_mm": "double",
}
BLOCK_COLUMNS = {
    "city": "string",
    "starts_at": "timestamp_ntz",
    **dict.fromkeys(_BLOCK_AMOUNT_COLUMNS, "double"),
}


def get_wet_hours(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per city and hour with precipitation, with its ``starts_at`` and ``amount_mm``."""
    return (
        _filter_plausible_hours(hours, settings)
        .filter(F.col("precipitation_mm") > 0)
        .groupBy("city", hour_start(F.col("date"), F.col("hour")).alias("starts_at"))
        .agg(F.max("precipitation_mm").alias("amount_mm"))
    )


def sessionize_wet_hours(wet_hours: DataFrame) -> DataFrame:
    """Sessionize each city's wet hours into episodes whose consecutive hours start at most three hours apart."""
    # Timestamps fall on the hour, so the extra 30 minutes only make the gap limit inclusive.
    session = F.session_window("starts_at", f"{EPISODE_GAP_HOURS} hours 30 minutes")
    return (
        wet_hours.groupBy("city", "starts_at")
        .agg(F.max("amount_mm").alias("amount_mm"))
        .groupBy("city", session)
        .agg(
            F.min("starts_at").alias("started_at"),
            (F.max("starts_at") + hours_interval(1)).alias("ended_at"),
            F.count("*").alias("wet_hours"),
            exact_sum("amount_mm").alias("total_mm"),
            F.max("amount_mm").alias("peak_mm"),
        )
        .drop("session_window")
    )


def build_rain_blocks(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot hourly precipitation into one row per city and six-hour block. Missing hours are null."""
    hour = F.col("hour")
    amount_columns = (
        F.max(F.when(hour % BLOCK_HOURS == offset, F.col("precipitation_mm"))).alias(
            name
        )
        for offset, name in enumerate(_BLOCK_AMOUNT_COLUMNS)
    )
    return (
        _filter_plausible_hours(hours, settings)
        .groupBy("city", "date", (hour - hour % BLOCK_HOURS).alias("first_hour"))
        .agg(*amount_columns)
        .select(
            "city",
            hour_start(F.col("date"), F.col("first_hour")).alias("starts_at"),
            *_BLOCK_AMOUNT_COLUMNS,
        )
    )


def find_rainy_windows(blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each city's 24-hour windows, sliding by one block, whose total exceeds the rain threshold."""
    return (
        blocks.groupBy("city", "starts_at")
        .agg(*(F.max(name).alias(name) for name in _BLOCK_AMOUNT_COLUMNS))
        .select(
            "city",
            "starts_at",
            F.explode(F.array(*_BLOCK_AMOUNT_COLUMNS)).alias("amount_mm"),
        )
        .groupBy(
            "city",
            F.window("starts_at", f"{WINDOW_HOURS} hours", f"{BLOCK_HOURS} hours"),
        )
        .agg(
            F.count("amount_mm").alias("hours_seen"),
            exact_total("amount_mm").alias("total_mm"),
        )
        .filter(exceeds("total_mm", settings.rain_threshold_mm))
        .withColumn("total_mm", as_double("total_mm"))
        .selectExpr(
            "city",
            "window.start AS window_start",
            "window.end AS window_end",
            "hours_seen",
            "total_mm",
        )
    )


def _filter_plausible_hours(hours: DataFrame, settings: Settings) -> DataFrame:
    is_in_range = F.col("precipitation_mm").between(0, settings.max_precipitation_mm)
    return hours.filter(is_valid_hour(F.col("hour")) & is_in_range)
