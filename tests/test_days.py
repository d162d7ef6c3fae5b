"""Test daily weather aggregation and weather labels."""

from pyspark.sql import functions as F

from tests.rows import DAY, day, hours, values
from weathermart.functions.decimals import weighted_total
from weathermart.operators.days import (
    aggregate_by_weather_code,
    aggregate_daily_weather,
    days_from_totals,
)
from weathermart.plans.stages import stage_days
from weathermart.settings import Settings


def test_labels_use_weather_code_with_precipitation_fallback(spark):
    cases = [
        (0, 0, "Sunny", 0, 1),
        (0, 50, "Sunny", 0, 1),
        (61, 5.0, "Rainy", 1, 0),
        (82, 0, "Rainy", 1, 0),
        (95, 10.0, "Stormy", 1, 0),
        (71, 0, "Snowy", 0, 0),
        (86, 9.0, "Snowy", 0, 0),
        (49, 9.0, "Foggy", 0, 0),
        (None, 5.0, "Rainy", 1, 0),
        (None, 0, "Sunny", 0, 1),
        (2, 0, "Sunny", 0, 1),
        (2, 0.004, "Cloudy", 0, 0),
        (2, -0.1, "Cloudy", 0, 0),
        (2, 2.0, "Cloudy", 0, 0),
        (2, 2.01, "Rainy", 1, 0),
        (2, None, "Partly Cloudy", 0, 0),
        *(
            (code, None, "Unknown", 0, 0)
            for code in (None, -1, 4, 44, 50, 68, 70, 78, 79, 83, 84, 87, 94, 100, 999)
        ),
    ]
    rows = [
        {"date": day(n), "weathercode": case[0], "precipitation_mm": case[1]}
        for n, case in enumerate(cases)
    ]
    assert values(
        aggregate_daily_weather(hours(spark, rows)),
        "date",
        "weather_label",
        "is_rainy",
        "is_sunny",
    ) == [(day(n), *case[2:]) for n, case in enumerate(cases)]


def test_full_day_aggregates_to_one_row_of_means_and_total(spark):
    rows = [
        {
            "hour": hour,
            "temperature_c": float(hour),
            "cloudcover_pct": 0.25 * (hour % 2),
        }
        for hour in range(24)
    ]
    hourly_df = hours(spark, rows, precipitation_mm=0.0, weathercode=0)
    assert values(aggregate_daily_weather(hourly_df)) == [
        ("Aston", DAY, 11.5, 0.0, None, 0.12, 0, "Sunny", 0, 1, 24)
    ]


def test_dominant_code_is_lowest_non_null_mode(spark):
    rows = [{"weathercode": code} for code in (61, 61, 3, 3, 0, None, None, None)]
    assert values(aggregate_daily_weather(hours(spark, rows)), "dominant_code") == [3]


def test_rain_threshold_uses_decimal_arithmetic_and_is_configurable(spark):
    drizzle_df = hours(spark, [{"precipitation_mm": 0.1}] * 20).coalesce(1)
    assert values(aggregate_daily_weather(drizzle_df), "weather_label") == ["Cloudy"]
    assert values(
        aggregate_daily_weather(drizzle_df, Settings(rain_threshold_mm=1.9)),
        "weather_label",
    ) == ["Rainy"]


def test_precipitation_sum_preserves_precision_at_extreme_magnitudes(spark):
    cases = [
        ([0.30000000000000004, 1.7], 2.0, "Rainy"),
        ([1e-13], 0.0, "Cloudy"),
        ([0.12500000000000003], 0.13, "Cloudy"),
        ([-1e305], -1e305, "Cloudy"),
        ([2.0, 1e-300], 2.0, "Rainy"),
        ([1e305, 12345.675, -1e305], 12345.68, "Rainy"),
        ([1e16, 0.1, -1e16, -0.1], 0.0, "Sunny"),
    ]
    rows = [
        {"date": day(n), "precipitation_mm": amount}
        for n, case in enumerate(cases)
        for amount in case[0]
    ]
    assert values(
        aggregate_daily_weather(hours(spark, rows, weathercode=2)),
        "date",
        "total_precip_mm",
        "weather_label",
    ) == [(day(n), *case[1:]) for n, case in enumerate(cases)]


def test_daily_aggregation_handles_row_counts_beyond_int32(spark):
    totals_df = aggregate_by_weather_code(
        hours(
            spark, [{"weathercode": code} for code in (61, 61, 3)], temperature_c=20.125
        )
    )
    scaled_df = totals_df.withColumns(
        {
            "hourly_rows": F.col("hourly_rows") * 2**31,
            "temperature_c_count": F.col("temperature_c_count") * 2**31,
            "temperature_c_sum": weighted_total(("temperature_c_sum", str(2**31))),
        }
    )
    assert values(
        days_from_totals(scaled_df), "dominant_code", "avg_temp_c", "hourly_rows"
    ) == [(61, 20.12, 3 * 2**31)]
