"""Build the insights mart, which compares the install index per category and weather label to the mean of all facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import (
    WIDE_TOTAL_TYPE,
    MeanRatio,
    add_totals,
    as_double,
    exact_total,
    integer_sum,
    rounded_mean,
    to_total,
)
from weathermart.operators.joins import global_aggregate
from weathermart.schemas import MART_KEY
from weathermart.settings import DEFAULTS, Settings

TOTAL_COLUMNS = {
    "weather_label": "string",
    "category": "string",
    "record_count": "bigint",
    "index_sum": WIDE_TOTAL_TYPE,
    "index_count": "bigint",
    "rating_sum": WIDE_TOTAL_TYPE,
    "rating_count": "bigint",
}


def compute_insights(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one mart row per weather label and category that has enough facts with a non-null install index."""
    return insights_from_totals(aggregate_fact_totals(facts), settings)


def aggregate_fact_totals(
    facts: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute sums and counts per weather label and category for facts with a non-null install index.

    The totals are additive across batches. Facts with a null label or category count towards the baseline, but
    their ``record_count`` is 0.
    """
    is_complete = F.col("weather_label").isNotNull() & F.col("category").isNotNull()
    return (
        facts.filter(F.col("install_index").isNotNull())
        .groupBy(*extra_group_cols, *MART_KEY)
        .agg(
            F.count_if(is_complete).alias("record_count"),
            exact_total("install_index").cast(WIDE_TOTAL_TYPE).alias("index_sum"),
            F.count("*").alias("index_count"),
            exact_total("category_avg_rating")
            .cast(WIDE_TOTAL_TYPE)
            .alias("rating_sum"),
            F.count("category_avg_rating").alias("rating_count"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine totals from several batches into one row per label and category."""
    return totals.groupBy(*MART_KEY).agg(*_merge_aggregates())


def insights_from_totals(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the mart rows from the aggregated totals of all facts."""
    # The baseline reads the same columns as the groups, so Spark reuses one scan and one shuffle for both.
    return _compare_to_baseline(
        totals.withColumn("baseline", global_aggregate(totals, *_merge_aggregates())),
        (),
        settings,
    )


def get_top_categories_by_city(
    facts: DataFrame, limit: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ``limit`` categories per city and weather label, relative to that city's own baseline."""
    baseline = F.struct(
        add_totals("index_sum", over="PARTITION BY city").alias("index_sum"),
        F.sum("index_count").over(Window.partitionBy("city")).alias("index_count"),
    )
    rank_window = Window.partitionBy("city", "weather_label").orderBy(
        F.desc("pct_vs_baseline"), "category"
    )
    return (
        _compare_to_baseline(
            aggregate_fact_totals(facts, ["city"]).withColumn("baseline", baseline),
            ["city"],
            settings,
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= limit)
        .select(
            "city",
            "weather_label",
            "rank_no",
            "category",
            "record_count",
            "avg_install_index",
            "pct_vs_baseline",
        )
    )


def _merge_aggregates() -> list[Column]:
    return [
        (add_totals(name) if dtype == WIDE_TOTAL_TYPE else F.sum(name)).alias(name)
        for name, dtype in TOTAL_COLUMNS.items()
        if name not in MART_KEY
    ]


def _compare_to_baseline(
    totals: DataFrame, extra_group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute mart metrics for groups that meet the minimum size, using the ``baseline`` totals on each row."""
    # Treat a baseline of 0 as 1 to avoid division by zero.
    is_zero = as_double("baseline.index_sum") == 0
    baseline = F.struct(
        F.when(is_zero, to_total("1D").cast(WIDE_TOTAL_TYPE))
        .otherwise(F.col("baseline.index_sum"))
        .alias("base_sum"),
        F.when(is_zero, 1).otherwise(F.col("baseline.index_count")).alias("base_count"),
    )
    # A generator prevents Spark from inlining the baseline expression into each of its many references.
    eligible_totals = totals.filter(
        F.col("record_count") >= max(settings.min_group_rows, 1)
    )
    groups = eligible_totals.select("*", F.inline(F.array(baseline)))

    ratio = MeanRatio("index_sum", "index_count", "base_sum", "base_count")
    (low, high), rounded_pct = settings.baseline_band, integer_sum(
        ratio.deviation_pct(0)
    )
    deviation_label = (
        F.when(ratio.side_of(high) > 0, F.concat(F.lit("+"), rounded_pct))
        .when(ratio.side_of(low) < 0, rounded_pct)
        .otherwise("baseline")
    )
    return groups.select(
        *extra_group_cols,
        *MART_KEY,
        rounded_mean("rating_sum", "rating_count", 2).alias("avg_rating"),
        rounded_mean("index_sum", "index_count", 4).alias("avg_install_index"),
        "record_count",
        ratio.deviation_pct(1).alias("pct_vs_baseline"),
        F.format_string(
            "%s days → %s %s", "weather_label", deviation_label, "category"
        ).alias("insight_label"),
    )
