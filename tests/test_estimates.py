"""Test sketch-based and sample-based estimates against exact results."""

import bisect
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.rows import make_facts_df, make_df_from_tuples, values
from weathermart.operators.estimates import median_index, stratified_sample
from weathermart.queries import analysis
from weathermart.queries.sql import statement


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_approx_quantile(estimate, ordered, quantile):
    """Return whether the estimate occurs in ``ordered`` within ``0.01 * len(ordered) + 1`` of the target rank."""
    min_rank = bisect.bisect_left(ordered, estimate) + 1
    max_rank = bisect.bisect_right(ordered, estimate)
    tolerance = 0.01 * len(ordered) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(ordered) <= max_rank + tolerance
    )


def test_weather_quantiles_are_within_rank_tolerance(spark, tables):
    sql = statement("_sorted_readings")
    exact = {
        (row["date"], row["measure"]): row["ordered"]
        for row in run_sql(sql, tables).to_pylist()
    }

    for row in analysis.approx_weather_quantiles(spark, tables).collect():
        ordered = exact.pop((row.date, row.measure))
        assert (row.readings, row.min_value, row.max_value) == (
            len(ordered),
            ordered[0],
            ordered[-1],
        )
        assert all(
            is_approx_quantile(row[f"p{percent:02d}"], ordered, percent / 100)
            for percent in (5, 50, 95)
        )
        assert row.p05 <= row.p50 <= row.p95
    assert not exact


def test_quantile_estimate_is_an_input_value_even_beyond_double_precision(spark):
    apps_df = make_df_from_tuples(
        spark, [("GAME", 2**53 + 1)], category="string", installs="bigint"
    )
    assert values(median_index(apps_df)) == [("GAME", 1, *[2**53 + 1] * 3, 1.0)]
    assert values(median_index(apps_df.where("installs < 0"))) == []


def test_median_installs_are_within_rank_tolerance(spark, tables):
    apps_pdf = (
        run_sql(statement("stage_apps"), tables)
        .to_pandas()
        .dropna(subset="installs")
        .sort_values("installs")
    )
    exact = {
        category: list(group.installs)
        for category, group in apps_pdf.groupby("category")
    }

    for row in analysis.approx_median_install_index(spark, tables).collect():
        ordered = exact.pop(row.category)
        assert row.apps == len(ordered)
        assert is_approx_quantile(row.median_installs, ordered, 0.5)
        assert is_approx_quantile(row.p90_installs, ordered, 0.9)
        assert is_approx_quantile(row.overall_median, list(apps_pdf.installs), 0.5)
        assert row.median_index == row.median_installs / row.overall_median
    assert not exact


def test_distinct_hours_are_within_five_percent(spark, tables):
    sql = statement("_load_hours")
    estimates = (
        analysis.approx_distinct_hours(spark, tables).orderBy("load_date").collect()
    )
    seen, total_rows = set(), 0

    for row, load in zip(estimates, run_sql(sql, tables).to_pylist(), strict=True):
        seen.update(load["keys"])
        total_rows += len(load["keys"])
        assert (row.load_date, row.load_rows, row.total_rows) == (
            load["load_date"],
            len(load["keys"]),
            total_rows,
        )
        assert (row.load_hours, row.total_hours) == pytest.approx(
            (len(set(load["keys"])), len(seen)), rel=0.05, abs=2
        )


def test_sampled_preview_is_within_expected_sampling_error(spark, tables):
    sql = statement("_group_indexes")
    exact = {
        (row["weather_label"], row["category"]): row["indexes"]
        for row in run_sql(sql, tables).to_pylist()
    }
    within_tolerance = []

    for row in analysis.sampled_mart_preview(spark, tables).collect():
        indexes = exact.pop((row.weather_label, row.category))
        size = len(indexes)
        assert (row.record_count, row.sample_rows) == (
            size,
            min(size, max(30, math.ceil(size / 10))),
        )
        tolerance = (
            4 * statistics.pstdev(indexes) / math.sqrt(row.sample_rows)
            if row.sample_rows < size
            else 0
        )
        within_tolerance.append(
            abs(row.est_install_index - statistics.fmean(indexes)) <= tolerance + 1e-12
        )
    assert not exact
    assert statistics.fmean(within_tolerance) >= 0.98


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    facts_df = make_facts_df(spark, [{}] * 20_001)
    sampled_ids = values(stratified_sample(facts_df), "id")

    assert len(set(sampled_ids)) == 2001
    assert statistics.quantiles(sampled_ids) == pytest.approx(
        [5000, 10_000, 15_000], abs=700
    )
    assert (
        values(
            stratified_sample(
                facts_df.repartition(3).sortWithinPartitions(F.desc("id"))
            ),
            "id",
        )
        == sampled_ids
    )
