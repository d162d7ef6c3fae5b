"""Weather trends from staged days. A city has one row per date, so window sizes are bounded by the number of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.clock import value_on_adjacent_date
from weathermart.functions.decimals import exact_mean, exact_sum
from weathermart.functions.linear import iterate_linear_recurrence
from weathermart.schemas import DAY_KEY


def find_weather_spells(days: DataFrame) -> DataFrame:
    """Return each city's spells of consecutive dates with the same label, along with the following date's label."""
    city_window = Window.partitionBy("city").orderBy("date")
    is_spell_start = ~value_on_adjacent_date("weather_label", -1).eqNullSafe(
        F.col("weather_label")
    )
    return (
        days.withColumns(
            {
                "opened_on": F.when(is_spell_start, F.col("date")),
                "next_label": value_on_adjacent_date("weather_label", 1),
            }
        )
        .withColumn("start_date", F.max("opened_on").over(city_window))
        .groupBy("city", "start_date", "weather_label")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            exact_sum("total_precip_mm").alias("total_precip_mm"),
            F.max_by("next_label", "date").alias("next_label"),
        )
        .select(
            "city",
            "start_date",
            "end_date",
            "weather_label",
            "days",
            "total_precip_mm",
            "next_label",
        )
    )


def aggregate_trailing_week(days: DataFrame) -> DataFrame:
    """Aggregate weather over a rolling window of seven calendar days ending on each city-day."""
    week_window = "PARTITION BY city ORDER BY date RANGE 6 PRECEDING"

    def aggregate_over_week(aggregate_sql: str) -> Column:
        return F.expr(f"{aggregate_sql} OVER ({week_window})")

    return days.select(
        *DAY_KEY,
        aggregate_over_week("count(*)").alias("days_present"),
        F.try_divide(
            exact_sum("avg_temp_c", over=week_window),
            aggregate_over_week("count(avg_temp_c)"),
        ).alias("week_temp_c"),
        exact_sum("total_precip_mm", over=week_window).alias("week_precip_mm"),
        aggregate_over_week("sum(is_rainy)").alias("rainy_days"),
        aggregate_over_week("sum(is_sunny)").alias("sunny_days"),
    )


def build_monthly_cube(days: DataFrame) -> DataFrame:
    """Aggregate weather by city and month, with subtotals and a grand total. ``grain`` is the aggregation level."""
    grain = F.array(*map(F.lit, ("city_month", "city", "month", "all")))[
        F.grouping_id().cast("int")
    ]
    measures = {
        "city_days": F.count("*"),
        "rainy_days": F.sum("is_rainy"),
        "sunny_days": F.sum("is_sunny"),
        "avg_temp_c": exact_mean("avg_temp_c"),
        "min_temp_c": F.min("avg_temp_c"),
        "max_temp_c": F.max("avg_temp_c"),
        "avg_precip_mm": exact_mean("total_precip_mm"),
    }
    return (
        days.withColumn("month_start", F.trunc("date", "month"))
        .cube("city", "month_start")
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "city", "month_start", *measures)
    )


def forecast_label_probabilities(days: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast each city's weather label probabilities for the ``horizon`` days after its latest date.

    Each city's daily transitions form a Markov chain, where a label with no outgoing transition is an absorbing state.
    A chain has at most 64 transitions, so it is evaluated within a single row per city.
    """
    source, target = F.col("source"), F.col("target")
    # A day with no following day becomes a zero-count self-transition, which only registers its label as a state.
    transitions = (
        days.select(
            *DAY_KEY,
            F.col("weather_label").alias("source"),
            value_on_adjacent_date("weather_label", 1).alias("next_label"),
        )
        .groupBy("city", source, F.coalesce("next_label", source).alias("target"))
        .agg(F.count("next_label").alias("steps"), F.max("date").alias("date"))
    )
    transition_probability = F.try_divide(
        "steps", F.sum("steps").over(Window.partitionBy("city", source))
    )
    chains = (
        transitions.withColumn("weight", F.coalesce(transition_probability, F.lit(1.0)))
        .groupBy("city")
        .agg(
            F.collect_list(F.struct(source, target, "weight")).alias("weights"),
            F.max(F.struct("date", source)).alias("latest"),
        )
    )
    labels = F.array_distinct("weights.source")
    initial_probabilities = F.transform(
        labels, lambda label: (label == F.col("latest.source")).cast("double")
    )
    distributions = iterate_linear_recurrence(
        F.map_from_arrays(labels, initial_probabilities), F.col("weights"), horizon
    )
    return (
        chains.select(
            "city",
            "latest.date",
            F.posexplode(distributions).alias("days_ahead", "chances"),
        )
        .filter(F.col("days_ahead") > 0)
        .select("*", F.explode("chances").alias("weather_label", "chance"))
        .select(
            "city",
            "days_ahead",
            "weather_label",
            F.date_add("date", "days_ahead").alias("date"),
            "chance",
        )
    )
