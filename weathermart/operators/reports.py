"""Standard reports over the mart, the staged weather and the audit log.

In a mart built by the refresh, a category has the same install index for every weather label. Ties are therefore
common, and every ranking uses the name as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import exact_total, integer_sum, rounded_mean
from weathermart.operators.ordering import with_rank, top_n_with_rank
from weathermart.schemas import MART_KEY

HEATMAP_LABELS = ("Sunny", "Rainy", "Cloudy", "Snowy", "Stormy")


def get_largest_deviations(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the weather label and category pairs with the largest absolute deviation from the baseline."""
    return _top_by_deviation(mart, limit).select(
        "rank_no",
        *MART_KEY,
        "avg_rating",
        _rounded_install_index(),
        integer_sum(F.col("pct_vs_baseline")).alias("vs_baseline"),
        "insight_label",
    )


def get_top_categories(
    mart: DataFrame, weather_label: str, limit: int = 10
) -> DataFrame:
    """Return the top categories by ``pct_vs_baseline`` for one weather label."""
    label_rows = mart.filter(F.col("weather_label") == weather_label)
    return top_n_with_rank(
        label_rows, [F.desc("pct_vs_baseline"), "category"], limit
    ).select(
        "rank_no", "category", "avg_rating", _rounded_install_index(), "pct_vs_baseline"
    )


def get_top_rainy_categories(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories on rainy days, excluding stormy days."""
    return get_top_categories(mart, "Rainy", limit).withColumnRenamed(
        "pct_vs_baseline", "pct_above_baseline"
    )


def get_top_sunny_categories(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories on sunny days."""
    return get_top_categories(mart, "Sunny", limit)


def summarize_insights(mart: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top insights by absolute deviation, with rating and percentage formatted for display."""
    rating = F.col("avg_rating")
    pct = F.col("pct_vs_baseline")
    return _top_by_deviation(mart, limit).select(
        "rank_no",
        *MART_KEY,
        rating,
        "avg_install_index",
        pct,
        "insight_label",
        F.when(rating != 0, rating.cast("string"))
        .otherwise("N/A")
        .alias("rating_text"),
        F.concat(F.when(pct > 0, "+").otherwise(""), integer_sum(pct)).alias(
            "pct_text"
        ),
    )


def build_category_heatmap(mart: DataFrame) -> DataFrame:
    """Pivot ``pct_vs_baseline`` into one row per category and one column per heatmap label, ranked by ``rainy_pct``."""
    column_names = {label: f"{label.lower()}_pct" for label in HEATMAP_LABELS}
    pivot_columns = (
        F.max(F.when(F.col("weather_label") == label, F.col("pct_vs_baseline"))).alias(
            name
        )
        for label, name in column_names.items()
    )
    heatmap = with_rank(
        mart.groupBy("category").agg(*pivot_columns),
        [F.desc_nulls_last("rainy_pct"), "category"],
    )
    return heatmap.select("category", "rank_no", *column_names.values())


def weather_distribution(days: DataFrame) -> DataFrame:
    """Return the day count, average temperature and average precipitation per city and weather label."""
    frequency_window = Window.partitionBy("city").orderBy(
        F.desc("days"), "weather_label"
    )
    return (
        days.groupBy("city", "weather_label")
        .agg(
            F.count("*").alias("days"),
            exact_total("avg_temp_c").alias("temp_sum"),
            F.count("avg_temp_c").alias("temp_count"),
            exact_total("total_precip_mm").alias("precip_sum"),
            F.count("total_precip_mm").alias("precip_count"),
        )
        .withColumn("avg_temp_c", rounded_mean("temp_sum", "temp_count", 1))
        .withColumn("avg_precip_mm", rounded_mean("precip_sum", "precip_count", 2))
        .withColumn("rank_no", F.row_number().over(frequency_window))
        .select(
            "city", "weather_label", "rank_no", "days", "avg_temp_c", "avg_precip_mm"
        )
    )


def compute_daily_run_trend(audit_log: DataFrame) -> DataFrame:
    """Count stage runs, rows and failures per day, newest first. The unpartitioned window has only one row per date."""
    return (
        audit_log.groupBy(F.col("completed_at").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("stage_runs"),
            F.sum("rows_processed").alias("total_rows"),
            F.count_if(F.col("status") == "success").alias("successful_stages"),
            F.count_if(F.col("status") == "failed").alias("failed_stages"),
        )
        .withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("run_date"))))
        .select(
            "run_date",
            "rank_no",
            "stage_runs",
            "total_rows",
            "successful_stages",
            "failed_stages",
        )
    )


def _top_by_deviation(mart: DataFrame, limit: int) -> DataFrame:
    return top_n_with_rank(mart, [F.abs("pct_vs_baseline").desc(), *MART_KEY], limit)


def _rounded_install_index() -> Column:
    return F.round("avg_install_index", 3).alias("install_index")
