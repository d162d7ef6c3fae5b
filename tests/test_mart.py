"""Tests for the fact table, the insights mart and its reports."""

from pyspark.sql import functions as F

from tests.rows import day, make_facts_df, values
from weathermart.functions.decimals import weighted_total
from weathermart.operators import reports
from weathermart.operators.mart import (
    aggregate_fact_totals,
    compute_insights,
    insights_from_totals,
)
from weathermart.plans.stages import extend_facts, refresh_mart
from weathermart.schemas import FACTS, MART


def make_category_rows(category, index, num_rows=3, **overrides):
    return [{"category": category, "install_index": index, **overrides}] * num_rows


def test_baseline_band_boundaries_are_inclusive(spark):
    indexes = {"A": 0.1, "B": 0.27, "C": 0.33, "D": 0.3315, "E": 0.4685}
    rows = [
        row
        for category, index in indexes.items()
        for row in make_category_rows(category, index)
    ]
    assert values(
        compute_insights(make_facts_df(spark, rows)), "pct_vs_baseline", "insight_label"
    ) == [
        (-66.7, "Sunny days → -67.0% A"),
        (-10.0, "Sunny days → baseline B"),
        (10.0, "Sunny days → baseline C"),
        (10.5, "Sunny days → +11.0% D"),
        (56.2, "Sunny days → +56.0% E"),
    ]


def test_baseline_includes_facts_excluded_from_mart(spark):
    rows = make_category_rows("A", 4.0) + make_category_rows("A", None)
    rows += (
        make_category_rows("Rare", 1.0, 2)
        + make_category_rows(None, 1.0)
        + make_category_rows("A", 1.0, weather_label=None)
    )
    assert values(
        compute_insights(make_facts_df(spark, rows)),
        "category",
        "record_count",
        "pct_vs_baseline",
    ) == [("A", 3, 120.0)]


def test_zero_baseline_falls_back_to_one(spark):
    rows = (
        make_category_rows("A", 0.1)
        + make_category_rows("B", 0.2)
        + make_category_rows("C", -0.3)
    )
    assert values(compute_insights(make_facts_df(spark, rows)), "pct_vs_baseline") == [
        -130.0,
        -90.0,
        -80.0,
    ]


def test_insights_handle_very_large_and_very_small_indexes(spark):
    columns = "avg_install_index", "pct_vs_baseline", "insight_label"
    assert values(
        compute_insights(
            make_facts_df(
                spark,
                make_category_rows("A", 1.0)
                + make_category_rows("B", 1e16, 1)
                + make_category_rows("B", 1.0),
            )
        ),
        *columns
    ) == [
        (1.0, -100.0, "Sunny days → -100.0% A"),
        (2500000000000001.0, 75.0, "Sunny days → +75.0% B"),
    ]
    assert values(
        compute_insights(
            make_facts_df(
                spark, make_category_rows("A", 1e-11) + make_category_rows("B", 3e-11)
            )
        ),
        *columns
    ) == [
        (0.0, -50.0, "Sunny days → -50.0% A"),
        (0.0, 50.0, "Sunny days → +50.0% B"),
    ]


def test_rounding_and_threshold_ties_stay_exact_over_ten_trillion_facts(spark):
    indexes = {
        "A": 0.9,
        "B": 1.1,
        "C": 1.0005,
        "D": 0.9995,
        "E": 1.1000000000000003,
        "F": 0.8999999999999997,
    }
    totals_df = aggregate_fact_totals(
        make_facts_df(
            spark,
            [
                row
                for category, index in indexes.items()
                for row in make_category_rows(category, index)
            ],
        )
    )
    scaled_counts = {
        name: F.col(name) * 10**12 for name in ("record_count", "index_count")
    }
    scaled_totals_df = totals_df.withColumns(
        {**scaled_counts, "index_sum": weighted_total(("index_sum", str(10**12)))}
    )
    assert values(
        insights_from_totals(scaled_totals_df),
        "category",
        "pct_vs_baseline",
        "insight_label",
    ) == [
        ("A", -10.0, "Sunny days → baseline A"),
        ("B", 10.0, "Sunny days → baseline B"),
        ("C", 0.1, "Sunny days → baseline C"),
        ("D", -0.1, "Sunny days → baseline D"),
        ("E", 10.0, "Sunny days → +10.0% E"),
        ("F", -10.0, "Sunny days → -10.0% F"),
    ]


def test_refresh_upserts_and_timestamps_only_incoming_rows(spark, warehouse):
    mart_table = warehouse.table(MART)
    refresh_mart(
        make_facts_df(
            spark,
            make_category_rows("A", 1.0, category_avg_rating=4.0)
            + make_category_rows("B", 1.0),
        ),
        mart_table,
    )
    (first_refreshed_at,) = values(mart_table.read().select("refreshed_at").distinct())
    refresh_mart(
        make_facts_df(
            spark, make_category_rows("A", 2.0) + make_category_rows("C", 2.0)
        ),
        mart_table,
    )

    rows = mart_table.read().orderBy("category").collect()
    assert [
        (
            row.category,
            row.avg_rating,
            row.avg_install_index,
            row.refreshed_at > first_refreshed_at,
        )
        for row in rows
    ] == [
        ("A", None, 2.0, True),
        ("B", None, 1.0, False),
        ("C", None, 2.0, True),
    ]


def test_reports_rank_and_format_mart_rows(spark):
    rows = (
        make_category_rows("B", 1.5, weather_label="Rainy", category_avg_rating=4.0)
        + make_category_rows("A", 0.5, weather_label="Rainy", category_avg_rating=4.25)
        + make_category_rows("A", 1.0, weather_label="Stormy", category_avg_rating=0.0)
        + make_category_rows("C", 1.0, weather_label="Partly Cloudy")
    )
    mart_df = compute_insights(make_facts_df(spark, rows))

    assert values(
        reports.summarize_insights(mart_df),
        "rank_no",
        "category",
        "rating_text",
        "pct_text",
    ) == [
        (1, "A", "4.25", "-50.0%"),
        (2, "B", "4.0", "+50.0%"),
        (3, "C", "N/A", "0.0%"),
        (4, "A", "N/A", "0.0%"),
    ]
    assert values(
        reports.get_largest_deviations(mart_df, limit=2), "rank_no", "vs_baseline"
    ) == [(1, "-50.0%"), (2, "50.0%")]
    assert values(reports.get_top_rainy_categories(mart_df), "rank_no", "category") == [
        (1, "B"),
        (2, "A"),
    ]
    assert values(
        reports.build_category_heatmap(mart_df).filter(F.col("rank_no") > 1)
    ) == [
        ("A", 2, None, -50.0, None, None, 0.0),
        ("C", 3, None, None, None, None, None),
    ]
