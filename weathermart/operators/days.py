"""Aggregate hourly weather into labelled daily rows per city.

The aggregation has two steps. ``aggregate_by_weather_code`` computes partial aggregates per day and weather code,
which can be stored and merged. ``days_from_totals`` then computes the final daily values. Both steps are hash
aggregations, so the most frequent code is found without collecting a day's hourly rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import (
    TOTAL_TYPE,
    add_totals,
    exact_mean,
    exact_total,
    rounded_mean,
)
from weathermart.functions.labels import day_label, is_rainy, is_sunny
from weathermart.schemas import DAY_COLUMNS, DAY_KEY, READINGS
from weathermart.settings import DEFAULTS, Settings

_DAILY_MEANS = {
    "avg_temp_c": "temperature_c",
    "avg_windspeed": "windspeed_kmh",
    "avg_cloudcover": "cloudcover_pct",
}

_TOTALS_KEY = (*DAY_KEY, "weathercode")
TOTAL_COLUMNS = {
    "city": "string",
    "date": "date",
    "weathercode": "int",
    "hourly_rows": "bigint",
    **{f"{name}_sum": TOTAL_TYPE for name in READINGS},
    **{f"{name}_count": "bigint" for name in _DAILY_MEANS.values()},
}


def aggregate_daily_weather(
    hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one labelled row per city and date. All input rows are included and counted in ``hourly_rows``."""
    return days_from_totals(aggregate_by_weather_code(hours), settings)


def aggregate_by_weather_code(hours: DataFrame, *also_by: Column) -> DataFrame:
    """Sum and count the readings per city, date and weather code."""
    return hours.groupBy(*_TOTALS_KEY, *also_by).agg(
        F.count("*").alias("hourly_rows"),
        *(exact_total(name).alias(f"{name}_sum") for name in READINGS),
        *(F.count(name).alias(f"{name}_count") for name in _DAILY_MEANS.values()),
    )


def days_from_totals(
    totals: DataFrame, settings: Settings = DEFAULTS, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily weather from partial aggregates that have one row per day and weather code.

    Measures are rounded half-even to two decimal places, but the label is derived from unrounded precipitation.
    """
    code = F.col("weathercode")
    label = F.col("weather_label")
    # Rank by frequency, then lowest code, using one numeric key; a struct would force a sort-based aggregate.
    sort_key = F.col("hourly_rows").cast("decimal(20, 0)") * 2**32 - code
    means = {
        name: rounded_mean(f"{reading}_sum", f"{reading}_count", 2, half_even=True)
        for name, reading in _DAILY_MEANS.items()
    }
    return (
        totals.groupBy(*DAY_KEY, *also_by)
        .agg(F.max_by(code, sort_key).alias("dominant_code"), *_merge_aggregates())
        .withColumns(
            {
                **means,
                "total_precip_mm": rounded_mean(
                    "precipitation_mm_sum", "1", 2, half_even=True
                ),
                "weather_label": day_label(
                    "dominant_code", "precipitation_mm_sum", settings.rain_threshold_mm
                ),
            }
        )
        .withColumns({"is_rainy": is_rainy(label), "is_sunny": is_sunny(label)})
        .select(*DAY_COLUMNS, "hourly_rows", *also_by)
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple batches into one row per day and weather code."""
    return totals.groupBy(*_TOTALS_KEY).agg(*_merge_aggregates())


def days_as_first_loaded(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconstruct the output of daily staging: a snapshot of each city-day as of ``staged_on``, its first load date.

    ``late_rows`` counts hourly rows ingested after that date. All loads are processed in one pass, without a replay.
    """
    day_window = Window.partitionBy(*DAY_KEY)
    first_loads = (
        aggregate_by_weather_code(
            hours, F.col("ingested_at").cast("date").alias("load_date")
        )
        .withColumns(
            {
                "staged_on": F.min("load_date").over(day_window),
                "all_rows": F.sum("hourly_rows").over(day_window),
            }
        )
        .filter(F.col("load_date") == F.col("staged_on"))
    )
    return (
        days_from_totals(first_loads, settings, also_by=["staged_on", "all_rows"])
        .withColumn("late_rows", F.col("all_rows") - F.col("hourly_rows"))
        .drop("all_rows")
    )


def find_changed_days(days: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the ``days`` that differ from their staged row, with the staged label and the late-arriving row count."""
    values = F.struct(*(name for name in DAY_COLUMNS if name not in DAY_KEY))
    staged_values = staged.select(
        *DAY_KEY, values.alias("old"), F.col("hourly_rows").alias("old_rows")
    )
    return (
        days.join(staged_values, list(DAY_KEY))
        .filter(~values.eqNullSafe(F.col("old")))
        .select(
            *days.columns,
            F.col("old.weather_label").alias("old_weather_label"),
            (F.col("hourly_rows") - F.col("old_rows")).alias("late_rows"),
        )
    )


def aggregate_daily_temperatures(
    hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the unrounded mean ``temp_c`` of in-range readings per city-day. Days with none are omitted."""
    return (
        hours.filter(F.col("temperature_c").between(*settings.temperature_range_c))
        .groupBy(*DAY_KEY)
        .agg(exact_mean("temperature_c").alias("temp_c"))
    )


def _merge_aggregates() -> list[Column]:
    return [
        (add_totals(name) if data_type == TOTAL_TYPE else F.sum(name)).alias(name)
        for name, data_type in TOTAL_COLUMNS.items()
        if name not in _TOTALS_KEY
    ]
